"""Skew-resistant ordered computations over groups of any size.

A window partitioned by a key sends all of that key's rows to one task. Here each group is first split into
slices, which are contiguous ranges of the ordering column. Window functions run within each slice, and only one
summary row per slice is sorted across the group. Slice boundaries affect load balance but never results.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from moodmill.session import shuffle_width

SLICE = "slice"

_SLICES_PER_PARTITION = 8
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16


def sequence_slice(sequence_number: Column) -> Column:
    """Return the slice id for a dense, unique sequence number. Each slice holds at most 65,536 rows."""
    return shiftright(sequence_number, 16)


def compute_slice_boundaries(
    df: DataFrame, column: str, n_rows: int | None = None
) -> list[float]:
    """Compute boundaries that split a numeric column into slices of roughly equal size.

    As in Spark's range partitioning, they are estimated from a sample whose size does not grow with the row count.
    """
    n_slices = min(_SLICES_PER_PARTITION * shuffle_width(df.sparkSession), _MAX_SLICES)
    fraction = (
        _SAMPLES_PER_SLICE * n_slices / max(df.count() if n_rows is None else n_rows, 1)
    )
    sampled_rows = (
        df.select(col(column).cast("double"))
        .sample(min(fraction, 1.0), seed=0)
        .collect()
    )
    values = sorted(
        value + 0.0
        for (value,) in sampled_rows
        if value is not None and math.isfinite(value)
    )
    return sorted(set(values[:: max(len(values) // n_slices, 1)]))


def with_slices(df: DataFrame, column: str, boundaries: Sequence[float]) -> DataFrame:
    """Set the slice column. Each boundary is a slice's inclusive lower bound, and nulls go in the first slice."""
    splits = [-math.inf, *(boundaries or [0.0]), math.inf]
    # Adding zero normalizes -0.0 to 0.0; Bucketizer would otherwise treat them as different values.
    numeric_df = df.withColumn(
        "_number", coalesce(col(column).cast("double") + 0.0, lit(-math.inf))
    )
    sliced_df = Bucketizer(
        splits=splits, inputCol="_number", outputCol=SLICE
    ).transform(numeric_df.drop(SLICE))
    return sliced_df.withColumn(SLICE, coalesce(col(SLICE).cast("int"), lit(0))).drop(
        "_number"
    )


def with_running_totals(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add ``NAME_so_far`` (inclusive running total) and ``NAME_total`` (group total) for each named expression.

    ``sliced_df`` must have the slice column, non-null keys, and one row per group and value of ``order_col``.
    """
    group_window = Window.partitionBy(*keys).orderBy(SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    slice_totals_df = sliced_df.groupBy(*keys, SLICE).agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    offsets_df = slice_totals_df.select(
        *keys,
        SLICE,
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"{name}_so_far")
            for name in sum_exprs
        ),
        *(F.sum(name).over(total_window).alias(f"{name}_total") for name in sum_exprs),
    )
    return sliced_df.join(offsets_df, [*keys, SLICE]).withColumns(
        {
            f"{name}_so_far": col(f"{name}_so_far") + F.sum(expr).over(slice_window)
            for name, expr in sum_exprs.items()
        }
    )


def with_position(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``position``, a 1-based global row number ordered by a unique numeric column.

    That column is scanned several extra times, so ``df`` should ideally be a materialized table.
    """
    sliced_df = with_slices(df, order_col, compute_slice_boundaries(df, order_col))
    numbered_df = with_running_totals(sliced_df, [], order_col, {"rows": lit(1)})
    return numbered_df.select(*df.columns, col("rows_so_far").alias("position"))


def with_previous(
    sliced_df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order_col`` and ``value_cols``; null on a group's first row.

    ``sliced_df`` must have the slice column and one row per group and value of ``order_col``.
    """
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(order_col)
    lagged_df = sliced_df.select(
        *keys,
        order_col,
        *value_cols,
        lag(struct(order_col, *value_cols)).over(slice_window).alias("previous"),
    )

    slice_endpoints_df = sliced_df.groupBy(*keys, SLICE).agg(
        struct(
            F.min(order_col).alias(order_col),
            *(min_by(name, order_col).alias(name) for name in value_cols),
        ).alias("first"),
        struct(
            F.max(order_col).alias(order_col),
            *(max_by(name, order_col).alias(name) for name in value_cols),
        ).alias("last"),
    )
    group_window = Window.partitionBy(*keys).orderBy(SLICE)
    first_rows_df = slice_endpoints_df.select(
        *keys, "first.*", lag("last").over(group_window).alias("previous")
    )
    return lagged_df.filter(col("previous").isNotNull()).unionByName(first_rows_df)


def as_of_join(
    left_df: DataFrame, right_df: DataFrame, on: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add ``match``: the ``right_df`` row with the greatest ``on`` value less than or equal to the left row's.

    The last right row in each slice is carried forward to the following slices, then both sides are sorted
    together within each slice. ``on`` must be unique in ``right_df``, which is scanned twice.
    """
    entries_df = with_slices(right_df, on, boundaries).select(
        SLICE, on, struct(*right_df.columns).alias("entry")
    )
    next_slice = lead(SLICE, default=len(boundaries) + 2).over(Window.orderBy(SLICE))
    carried_forward_df = (
        entries_df.groupBy(SLICE)
        .agg(F.max(on).alias(on), max_by("entry", on).alias("entry"))
        .withColumn("next_slice", next_slice)
        .select(
            explode(sequence(col(SLICE) + 1, "next_slice")).alias(SLICE), on, "entry"
        )
    )
    combined_df = with_slices(left_df, on, boundaries).unionByName(
        entries_df.union(carried_forward_df), allowMissingColumns=True
    )
    is_left_row = col("entry").isNull()
    forward_fill_window = (
        Window.partitionBy(SLICE)
        .orderBy(on, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched_df = combined_df.withColumn(
        "match", last("entry", ignorenulls=True).over(forward_fill_window)
    )
    return matched_df.filter(is_left_row).select(*left_df.columns, "match")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1 in ``rank_col``. ``order_by`` must define a total order.

    For a small ``n``, Spark's window group limit optimization keeps only each task's top rows before the shuffle.
    It does not apply to a larger ``n``, so each group is first salted and reduced to the top ``n`` rows per salt.
    """

    def take_top_n(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        ranked_df = candidates_df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked_df.filter(col(rank_col) <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_n(
            df, *keys, pmod(xxhash64(*df.columns), lit(shuffle_width(spark)))
        )
    return take_top_n(df, *keys)


def build_size_histogram(
    df: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Count rows per group and size as ``n``, with the running totals required by :func:`percentile`.

    Lengths or counts that sum to N have at most sqrt(2 N) distinct values, so slicing is unnecessary.
    """
    group_window = Window.partitionBy(*keys)
    counts_df = df.groupBy(*keys, size_col).agg(count("*").alias("n"))
    return counts_df.withColumns(
        {
            "n_so_far": F.sum("n").over(group_window.orderBy(size_col)),
            "n_total": F.sum("n").over(group_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile, the value at position ceil(percent / 100 * n).

    Requires the ``n_so_far`` and ``n_total`` columns.
    """
    return F.min(
        when(col("n_so_far") * 100 >= col("n_total") * percent, col(value_col))
    )
