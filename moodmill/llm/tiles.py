"""Exact pairwise comparison within groups of any size, split into tile pairs that can run in separate tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from moodmill.llm.passes import materialize_pass
from moodmill.operators.bounded import broadcast_if_small
from moodmill.sources.scratch import stored

# Called with the left tile, the right tile, and whether they are the same tile.
TileComparator = Callable[[pa.StructArray, pa.StructArray, bool], pa.RecordBatch]

_COPIES_PER_WAVE = 8
_LEFT_COLUMN_RENAMES = {
    "level": "left_level",
    "n_parts": "left_parts",
    "n_rows": "left_rows",
    "part": "left_part",
    "right": "left",
}


def _explode_range(first: Column, last: Column) -> Column:
    return explode(sequence(first, last))


def compare_in_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    max_level_diff: int,
    tile_rows: int,
    compare: TileComparator,
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every pair of tiles that could contain a match and return the combined output.

    ``df`` must have non-null ``group_cols``, an ``id``, and an integer ``level`` that differs by at most
    ``max_level_diff`` between matching rows. A tile is a list of about ``tile_rows`` rows from one group and level,
    with all their other columns. Large levels are split into as many tiles as needed, so no task holds a whole group.
    Any two rows of a group within ``max_level_diff`` appear together in exactly one tile pair. ``df`` is read twice.

    A tile is shuffled once for each tile it is paired with. Pairs are therefore processed in waves, each of which
    is materialized, so disk usage grows only with the row count and losing an executor costs only part of one wave.
    """
    cell_cols = [*group_cols, "level"]
    aggregations = count("*").alias("n_rows"), ceil(count("*") / tile_rows).alias(
        "n_parts"
    )
    cell_sizes = stored(df.groupBy(cell_cols).agg(*aggregations))
    n_cells, n_rows = cell_sizes.agg(count("*"), F.sum("n_rows")).first()
    tiles = stored(
        df.join(broadcast_if_small(cell_sizes, n_cells), cell_cols)
        .groupBy(*cell_cols, pmod(xxhash64("id"), "n_parts").alias("part"))
        .agg(
            collect_list(
                struct(*(name for name in df.columns if name not in cell_cols))
            ).alias("right")
        )
    ).hint("merge")

    cell_pairs = (
        cell_sizes.withColumnsRenamed(_LEFT_COLUMN_RENAMES)
        .withColumn(
            "level",
            _explode_range(F.col("left_level"), F.col("left_level") + max_level_diff),
        )
        .join(broadcast_if_small(cell_sizes, n_cells), cell_cols)
    )
    (n_replicated_rows,) = cell_pairs.agg(
        F.sum(F.col("left_rows") * F.col("n_parts"))
    ).first()
    n_waves = math.ceil(n_replicated_rows / n_rows / _COPIES_PER_WAVE) if n_rows else 1
    is_same_level = F.col("left_level") == F.col("level")
    tile_pairs = (
        cell_pairs.withColumn(
            "left_part", _explode_range(lit(0), F.col("left_parts") - 1)
        )
        .repartition(*group_cols, "left_level", "left_part")
        .withColumn(
            "part",
            _explode_range(
                when(is_same_level, F.col("left_part")).otherwise(0),
                F.col("n_parts") - 1,
            ),
        )
    )

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.columns))
        return filter(
            len,
            (
                compare(left.values, right.values, same_tile.as_py())
                for left, right, same_tile in pairs
            ),
        )

    def run_wave(wave_index: int) -> DataFrame:
        return materialize_pass(
            tile_pairs.filter(
                (F.col("left_part") + F.col("part")) % n_waves == wave_index
            )
            .join(
                tiles.withColumnsRenamed(_LEFT_COLUMN_RENAMES),
                [*group_cols, "left_level", "left_part"],
            )
            .join(tiles, [*cell_cols, "part"])
            .select(
                "left",
                "right",
                (is_same_level & (F.col("left_part") == F.col("part"))).alias("same"),
            )
            .mapInArrow(compare_pairs, schema)
        )

    return reduce(DataFrame.union, map(run_wave, range(n_waves)))


def iter_blocks(
    n_left: int, n_right: int, same_tile: bool, block_size: int
) -> Iterator[tuple[slice, slice]]:
    """Yield CPU-cache-sized square blocks covering a tile pair, or only its upper triangle if ``same_tile``."""
    for row in range(0, n_left, block_size):
        for col in range(row if same_tile else 0, n_right, block_size):
            yield slice(row, min(row + block_size, n_left)), slice(
                col, min(col + block_size, n_right)
            )
