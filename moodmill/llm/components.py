"""Distributed connected components, each identified by its smallest node id."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod, xxhash64

from moodmill.llm.salting import salted_join
from moodmill.session import get_parallelism
from moodmill.sources.scratch import stored

EDGES = "node long, parent long"

_EDGES_PER_BUCKET = 1_000_000


class UnionFind:
    """Union-find over the nodes in a single task. Nodes are addressed by their index in ``ids``."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._rank = np.unique(ids, return_inverse=True)
        self._root = np.arange(len(self._ids))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        left = self._root[self._rank[left]]
        right = self._root[self._rank[right]]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents
            left, right = self._root[left], self._root[right]

    def smallest(self) -> np.ndarray:
        """Return the smallest id in each node's component, in the order of ``ids``."""
        return self._ids[self._root[self._rank]]

    def edges(self) -> pa.RecordBatch:
        """Return one edge from each non-root node to its root (smallest id), preserving components in linear space."""
        non_roots = np.flatnonzero(self._root != np.arange(len(self._root)))
        return pa.record_batch(
            {"node": self._ids[non_roots], "parent": self._ids[self._root[non_roots]]}
        )


def _contract_edges(edges: pa.Table) -> pa.Table:
    union_find = UnionFind(
        np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    )
    union_find.link(*np.arange(2 * edges.num_rows).reshape(2, -1))
    return pa.Table.from_batches([union_find.edges()])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` for every node except the root (smallest node) of each component.

    ``edges`` is a materialized table linking each ``node`` to a smaller ``parent``, as in :meth:`UnionFind.edges`.
    Each iteration replaces parents with grandparents (pointer jumping) to halve all paths, then runs union-find per
    hash bucket of nodes to merge trees that share a node. Each task emits at most one edge per node. To avoid skew,
    edges to the root of a large component are distributed by member node, both in the buckets and in the grandparent
    join. Every iteration is materialized, so losing an executor only recomputes its part of the current one.
    """
    while True:
        parent_rows = edges.select(
            col("parent").alias("node"), lit(None).cast("long").alias("parent")
        )
        nodes = stored(
            edges.union(parent_rows)
            .groupBy(col("node").alias("id"))
            .agg(
                F.min("parent").alias("component_id"),
                (F.min("parent") != F.max("parent")).alias("has_several_parents"),
                count_if(col("parent").isNull()).alias("n_children"),
            )
        )
        non_roots = nodes.filter(col("component_id").isNotNull())
        if non_roots.filter("has_several_parents OR n_children > 0").isEmpty():
            return non_roots.select("id", "component_id")
        n_buckets = max(
            get_parallelism(edges.sparkSession), edges.count() // _EDGES_PER_BUCKET + 1
        )
        grandparents = non_roots.filter("n_children > 0").selectExpr(
            "id AS parent", "component_id"
        )
        child_counts = nodes.selectExpr("id AS parent", "n_children AS count")
        compressed_edges = salted_join(
            edges, grandparents, ["parent"], ["node"], child_counts, "left"
        ).select(
            "node",
            coalesce("component_id", "parent").alias("parent"),
            pmod(xxhash64("node"), lit(n_buckets)).alias("bucket"),
        )
        edges = stored(
            compressed_edges.groupBy("bucket").applyInArrow(_contract_edges, EDGES)
        )
