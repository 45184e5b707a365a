"""Near-duplicate vector detection by exact cosine similarity, with early pruning on principal components.

Rotating unit vectors onto their principal axes preserves cosine similarity and concentrates most of their norm in
the leading dimensions. The remaining dimensions contribute at most the product of their norms to a dot product
(Cauchy-Schwarz), so most pairs are pruned after a fraction of the dimensions, with no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    floor,
    forall,
    lit,
    size,
)

from moodmill.functions.columns import is_finite
from moodmill.llm.components import EDGES, UnionFind, connected_components
from moodmill.llm.salting import salted_join
from moodmill.llm.tiles import iter_blocks, compare_in_tiles
from moodmill.operators.vectors import sum_over_partitions
from moodmill.session import shuffle_width
from moodmill.sources.scratch import stored

_MAX_ROTATED_DIMENSIONS = 3072
_MAX_LEVEL_DISTANCE = 2
_BLOCK_SIZE = 512
# Upper bounds are computed in float32, so a pair is pruned only if it misses the threshold by this margin.
_PRUNING_TOLERANCE = 1e-3


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to float64 and scale each by a power of two (lossless) so that squaring cannot overflow."""
    matrix = _as_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    matrix = _rescale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _principal_axes(vectors_df: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the principal axes (as columns) and normalized eigenvalues of vectors of size ``dim``, largest first."""
    if not 0 < dim <= _MAX_ROTATED_DIMENSIONS:
        return np.empty((0, 0)), np.empty(0)

    def sum_second_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        normalized_batches = (_l2_normalize(batch["vector"]) for batch in batches)
        return sum(
            (matrix.T @ matrix for matrix in normalized_batches), np.zeros((dim, dim))
        ).ravel()

    same_dim_df = vectors_df.filter(size("vector") == dim).select("vector")
    moments = sum_over_partitions(
        same_dim_df,
        shuffle_width(vectors_df.sparkSession),
        dim * dim,
        sum_second_moments,
    )
    eigenvalues, axes = np.linalg.eigh(moments.reshape(dim, dim))
    return axes[:, ::-1].copy(), eigenvalues[::-1] / eigenvalues.sum()


def _rotate_vectors(vectors: pa.ListArray, axes: np.ndarray) -> pa.ListArray:
    """Normalize vectors and project them onto ``axes`` as float32. Vectors of another size are only normalized."""
    dims = pc.list_value_length(vectors).to_numpy()
    rotated = np.empty(dims.sum(), np.float32)
    for dim in np.unique(dims):
        normalized = _l2_normalize(vectors.filter(dims == dim))
        rotated[np.repeat(dims == dim, dims)] = (
            normalized @ axes if dim == len(axes) else normalized
        ).ravel()
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(dims)).astype(np.int32), rotated
    )


class _Tile:
    """The vectors of one tile, with the rotated coordinates split into segments of exponentially growing size."""

    def __init__(self, records: pa.StructArray, n_leading: int):
        self.ids = records.field("id").to_numpy()
        self.copies = records.field("copies").to_numpy()
        self.vectors = _rescale_vectors(records.field("vector"))
        self.norms = np.linalg.norm(self.vectors, axis=1)
        rotated = _as_matrix(records.field("rotated"))
        bounds = [0, n_leading]
        while bounds[-1] < rotated.shape[1]:
            bounds.append(2 * bounds[-1])
        self.stretches = [
            (rotated[:, a:b].copy(), np.linalg.norm(rotated[:, b:], axis=1))
            for a, b in pairwise(bounds)
        ]


def _find_similar_pairs(
    left: _Tile, right: _Tile, rows: slice, cols: slice, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of similar pairs in one block, pruning rows and columns once they have no candidates."""
    rows = np.arange(rows.start, rows.stop)
    cols = np.arange(cols.start, cols.stop)
    partial_dot = np.float32(0)
    for (left_segment, left_tail_norms), (right_segment, right_tail_norms) in zip(
        left.stretches, right.stretches
    ):
        partial_dot = partial_dot + left_segment[rows] @ right_segment[cols].T
        is_candidate = (
            partial_dot + np.outer(left_tail_norms[rows], right_tail_norms[cols])
            >= threshold - _PRUNING_TOLERANCE
        )
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        cols = cols[col_mask]
        partial_dot = partial_dot[row_mask][:, col_mask]
        if not len(rows):
            return rows, cols
    similarities = (
        left.vectors[rows]
        @ right.vectors[cols].T
        / np.outer(left.norms[rows], right.norms[cols])
    )
    i, j = np.nonzero(similarities >= threshold)
    return rows[i], cols[j]


def _compare_tiles(
    distinct_df: DataFrame, threshold: float, tile_bytes: int
) -> DataFrame:
    """Return ``n_links`` and the smallest reachable id (``parent``) for each linked ``node`` in each tile pair."""
    mode_row = (
        distinct_df.groupBy(size("vector").alias("width"))
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    dim = mode_row.width if mode_row else 0
    axes, energy_ratios = _principal_axes(distinct_df, dim)
    broadcast_axes = distinct_df.sparkSession.sparkContext.broadcast(axes)
    # To prune most dissimilar pairs early, the first segment must hold well over 1 - threshold of the squared norm.
    n_leading = int(np.searchsorted(np.cumsum(energy_ratios), 4 * (1 - threshold))) + 1

    @arrow_udf("array<float>")
    def rotate(vectors: pa.Array) -> pa.Array:
        return _rotate_vectors(vectors, broadcast_axes.value)

    def compare(
        left_records: pa.StructArray, right_records: pa.StructArray, is_same_tile: bool
    ) -> pa.RecordBatch:
        left = _Tile(left_records, n_leading)
        right = _Tile(right_records, n_leading)
        ids = np.concatenate([left.ids, right.ids])
        union_find = UnionFind(ids)
        n_links = np.zeros(len(ids), np.int64)
        for rows, cols in iter_blocks(
            len(left.ids), len(right.ids), is_same_tile, _BLOCK_SIZE
        ):
            i, j = _find_similar_pairs(left, right, rows, cols, threshold)
            if is_same_tile:
                i, j = i[i < j], j[i < j]
            np.add.at(n_links, i, right.copies[j])
            np.add.at(n_links, len(left.ids) + j, left.copies[i])
            union_find.link(i, len(left.ids) + j)
        return pa.record_batch(
            {"node": ids, "parent": union_find.smallest(), "n_links": n_links}
        ).filter(n_links > 0)

    # Upper bound on the distance between linked unit vectors, and therefore between their first coordinates.
    max_distance = math.sqrt(2 * (1 - threshold)) + _PRUNING_TOLERANCE
    level = floor(col("rotated")[0] * (_MAX_LEVEL_DISTANCE / max_distance))
    row_dim = size("vector")
    bucketed_df = stored(
        distinct_df.withColumn("rotated", rotate("vector")).withColumns(
            {"level": level, "width": row_dim}
        )
    )
    tile_rows = max(tile_bytes // (8 * max(dim, 1)), 1)
    return compare_in_tiles(
        bucketed_df,
        ["label", "width"],
        _MAX_LEVEL_DISTANCE,
        tile_rows,
        compare,
        f"{EDGES}, n_links long",
    )


def _is_finite_nonzero_vector(vector: Column) -> Column:
    return forall(vector, is_finite) & exists(vector, lambda x: x != 0)


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.93, tile_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id, embedding, label``.

    Two rows are linked if they have the same label and their float64 cosine similarity is at least ``threshold``.
    ``n_links`` is the number of directly linked rows, ``component_id`` is the smallest id in the connected
    component, and ``kept`` flags the row with that id. Identical vectors are deduplicated first, and the distinct
    vectors are compared in tiles of about ``tile_bytes``.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros, or contains a null
    or non-finite element. Vectors of different dimensions are never linked. Duplicate rows are all returned and
    count as links of each other. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine")
    vectors_df = embeddings.select(
        col("vec_id").cast("long"), "label", col("embedding").alias("vector")
    )
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & _is_finite_nonzero_vector(col("vector"))
    )
    distinct_df = stored(
        vectors_df.filter(is_valid)
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    )
    edges_df = _compare_tiles(distinct_df, threshold, tile_bytes)
    components_df = connected_components(
        edges_df.filter("parent < node").select("node", "parent")
    )
    degrees_df = edges_df.groupBy(col("node").alias("id")).agg(
        F.sum("n_links").alias("to_others")
    )
    linked_df = (
        distinct_df.join(degrees_df.join(components_df, "id", "left"), "id", "left")
        .withColumn("n_links", coalesce("to_others", lit(0)) + col("copies") - 1)
        .filter("n_links > 0")
        .select(
            "label", "vector", "n_links", coalesce("component_id", "id").alias("root")
        )
    )
    key_counts_df = distinct_df.withColumnRenamed("copies", "count")
    joined_df = salted_join(
        vectors_df.filter(is_valid),
        linked_df,
        ["label", "vector"],
        ["vec_id"],
        key_counts_df,
        "left",
    )
    invalid_df = vectors_df.filter(~coalesce(is_valid, lit(False)))
    component_id = coalesce("root", "vec_id")
    return joined_df.unionByName(invalid_df, allowMissingColumns=True).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
