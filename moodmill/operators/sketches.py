"""Approximate aggregations using fixed-size sketches, where an exact result would need a full shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from moodmill.functions.text import term_word_count
from moodmill.operators.bounded import coalesce_scan
from moodmill.operators.terms import explode_terms

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch. Values are hashed first so empty strings are counted."""
    return hll_sketch_agg(xxhash64(value), _REGISTER_BITS)


def _merge_counters(tables: list[pa.Table], capacity: int) -> pa.Table:
    """Sum counters by item, keep the top ``capacity``, and subtract the largest evicted count from each."""
    summed = (
        pa.concat_tables(tables)
        .group_by("item", use_threads=False)
        .aggregate([("n", "sum")])
    )
    counters = pa.table({"item": summed["item"], "n": summed["n_sum"]})
    if counters.num_rows <= capacity:
        return counters
    ranked = counters.sort_by([("n", "descending")])
    top_counters = ranked.slice(0, capacity)
    return pa.table(
        {
            "item": top_counters["item"],
            "n": pc.subtract(top_counters["n"], ranked["n"][capacity]),
        }
    )


def estimate_frequent_items(items_df: DataFrame, capacity: int) -> DataFrame:
    """Estimate item frequencies in a column of non-null strings, using ``capacity`` counters per task.

    Uses merged Misra-Gries summaries (Agarwal et al., Mergeable Summaries, 2012). For ``n`` input rows,
    an ``item``'s ``estimate`` never overcounts and undercounts by at most ``n / (capacity + 1)``. Items
    missing from the result have an estimate of zero. The row with a null item holds the total ``n``.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_tables, n_counters, n_items = [], 0, 0
        for batch in batches:
            counts = batch.column(0).value_counts()
            pending_tables.append(
                pa.table({"item": counts.field("values"), "n": counts.field("counts")})
            )
            n_counters += len(counts)
            n_items += batch.num_rows
            if n_counters > 3 * capacity:
                pending_tables = [_merge_counters(pending_tables, capacity)]
                n_counters = pending_tables[0].num_rows
        if pending_tables:
            counters = _merge_counters(pending_tables, capacity)
            yield from counters.to_batches(max_chunksize=65_536)
            yield pa.record_batch(
                {"item": [None], "n": [n_items]}, schema=counters.schema
            )

    counters_df = coalesce_scan(items_df).mapInArrow(
        summarize_partition, "item string, n long"
    )
    return counters_df.groupBy("item").agg(
        greatest(F.sum("n"), lit(1)).alias("estimate")
    )


def estimate_frequent_terms(
    texts_df: DataFrame, max_terms: int, capacity: int = 1_000_000
) -> DataFrame:
    """Estimate the most frequent terms, undercounting each by at most ``1 / capacity`` of all term occurrences."""
    return (
        estimate_frequent_items(
            explode_terms(texts_df.select("text")), max(capacity, max_terms)
        )
        .filter(col("item").isNotNull())
        .orderBy(desc("estimate"), "item")
        .limit(max_terms)
        .toDF("term", "estimated_count")
    )


def estimate_vocabulary_sizes(posts_df: DataFrame) -> DataFrame:
    """Return total and approximate distinct counts of unigrams and bigrams, per label and overall (``all``)."""
    per_label_df = (
        explode_terms(posts_df.select("label", "text"))
        .groupBy("label", term_word_count(col("term")).alias("n_words"))
        .agg(count("*").alias("n"), distinct_sketch(col("term")).alias("sketch"))
    )
    return (
        per_label_df.withColumn(
            "scope", explode(array(col("label").cast("string"), lit("all")))
        )
        .groupBy("scope", "n_words")
        .agg(
            F.sum("n").alias("n_occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
        )
    )
