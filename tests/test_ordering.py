import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, floor, when

from moodmill.operators import bounded, ordering, splitting
from moodmill.operators.vectors import sum_over_partitions
from moodmill.plans.corpus import stratified_split
from moodmill.plans.inputs_sql import PROCESSED
from tests.support import frame, get_physical_plan, collect_sorted_rows, run_sql


def test_positions_follow_id_order_with_skewed_ids(spark):
    ids = [-(2**63), 2**63 - 1, 2**63 - 2, *range(500), *(2**i for i in range(10, 62))]
    df = frame(spark, "id long", [(i,) for i in ids]).repartition(5)
    assert dict(ordering.with_position(df, "id").collect()) == {
        i: n for n, i in enumerate(sorted(ids), start=1)
    }


def test_quantile_slices_are_balanced_on_clustered_values(spark):
    df = spark.range(20_000).select(
        when(col("id") == 0, 1e12).otherwise(50 + col("id") / 1e9).alias("x")
    )
    slice_sizes = (
        ordering.with_slices(df, "x", ordering.compute_slice_boundaries(df, "x"))
        .groupBy(ordering.SLICE)
        .count()
    )
    assert max(row["count"] for row in slice_sizes.collect()) < 20_000 / 10


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_lag_and_running_totals_are_independent_of_slice_width(spark, width):
    rng = random.Random(width)
    rows = sorted(
        (rng.choice("aaab"), t, rng.randint(-5, 5))
        for t in rng.sample(range(1000), 200)
    )
    sliced_df = frame(spark, "k string, t int, v int", rows).withColumn(
        ordering.SLICE, floor(col("t") / width)
    )
    previous = {
        (r.k, r.t): r.previous
        for r in ordering.with_previous(sliced_df, ["k"], "t", ["v"]).collect()
    }
    totals = {
        (r.k, r.t): r
        for r in ordering.with_running_totals(
            sliced_df, ["k"], "t", {"v": col("v")}
        ).collect()
    }
    assert len(previous) == len(totals) == len(rows)
    for key, group_rows in itertools.groupby(rows, lambda row: row[0]):
        group = [row[1:] for row in group_rows]
        for i, (t, _) in enumerate(group):
            assert previous[key, t] == (group[i - 1] if i else None)
            assert totals[key, t].v_so_far == sum(v for _, v in group[: i + 1])
            assert totals[key, t].v_total == sum(v for _, v in group)


@pytest.mark.parametrize(
    "cuts", [[], [5.0], [-3.0, 10.0, 11.0, 12.0, 40.0, 60.0, 70.0]]
)
def test_as_of_join_matches_across_empty_slices(spark, cuts):
    lookup_ids = [3, 10, 41, 42]
    lookup_df = frame(spark, "id long, square long", [(i, i * i) for i in lookup_ids])
    matches = dict(
        ordering.as_of_join(spark.range(-5, 80), lookup_df, "id", cuts)
        .select("id", "match.square")
        .collect()
    )
    assert matches == {
        i: max((k * k for k in lookup_ids if k <= i), default=None)
        for i in range(-5, 80)
    }


@pytest.mark.parametrize("n", [3, 1000, 1001])
def test_top_n_per_group_applies_partial_limit_before_final_ranking(spark, n):
    df = spark.range(9000).withColumn("k", col("id") % 9 == 0)
    top_df = ordering.top_n_per_group(df, ["k"], [desc("id")], n, "rank")
    expected_ids = {
        k: [i for i in reversed(range(9000)) if (i % 9 == 0) == k][:n]
        for k in (False, True)
    }
    assert sorted(top_df.collect()) == sorted(
        (i, k, rank)
        for k in expected_ids
        for rank, i in enumerate(expected_ids[k], start=1)
    )
    assert (f"{n}, Partial" if n <= 1000 else "xxhash64") in get_physical_plan(top_df)


def test_proportional_quotas_match_known_values():
    assert splitting.proportional_quotas({0: 7, 1: 5, 2: 3}) == {0: 1, 1: 1, 2: 1}
    assert splitting.proportional_quotas({4: 2, 1: 2}) == {1: 1, 4: 0}


@given(st.dictionaries(st.integers(0, 5), st.integers(2, 10**13), min_size=1))
def test_quotas_sum_to_holdout_size_and_are_within_one_of_exact_share(class_counts):
    quotas = splitting.proportional_quotas(class_counts)
    n = sum(class_counts.values())
    assert sum(quotas.values()) == (n + 4) // 5
    assert all(
        abs(quotas[label] * n - (n + 4) // 5 * count) < n
        for label, count in class_counts.items()
    )


def test_split_rejects_class_with_single_post(spark):
    with pytest.raises(ValueError, match="single"):
        splitting.with_holdout_flag(
            frame(spark, "post_id long, label int", [(1, 0), (2, 0), (3, 1)])
        )


def test_split_is_independent_of_partitioning_and_id_order(spark):
    posts = spark.range(50_000).select(
        col("id").alias("post_id"), (col("id") % 7 > 1).cast("int").alias("label")
    )
    holdout_ids = [
        sorted(
            row.post_id
            for row in splitting.with_holdout_flag(df).filter("held_out").collect()
        )
        for df in (posts, posts.repartition(3).sortWithinPartitions(desc("post_id")))
    ]
    assert holdout_ids[0] == holdout_ids[1] and len(holdout_ids[0]) == 10_000
    assert np.histogram(holdout_ids[0], 10)[0] == pytest.approx(1000, abs=120)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_stratified_split_meets_class_quotas(spark, request, folder):
    folder = request.getfixturevalue(folder)
    split_df = stratified_split(spark, folder)
    posts = run_sql(
        folder, f"SELECT post_id, label FROM {PROCESSED} WHERE label BETWEEN 0 AND 5"
    )
    assert collect_sorted_rows(split_df.drop("held_out")) == collect_sorted_rows(posts)
    class_counts, holdout_counts = (
        dict(df.groupBy("label").count().collect())
        for df in (split_df, split_df.filter("held_out"))
    )
    assert holdout_counts == splitting.proportional_quotas(class_counts)


def test_large_tables_are_neither_broadcast_nor_collected(spark):
    large_df = spark.range(10**9)
    keys_df = spark.range(10**7)
    assert "Broadcast" in get_physical_plan(
        large_df.join(bounded.broadcast_if_small(keys_df.filter("id < 9")), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        large_df.join(bounded.broadcast_if_small(keys_df), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        large_df.join(bounded.broadcast_summary(keys_df, 10), "id")
    )
    for collect in (bounded.collect_small, bounded.collect_table):
        with pytest.raises(ValueError, match="at most 10 keys"):
            collect(keys_df, "keys", 10)


@pytest.mark.parametrize("max_collected_bytes", [1, 10**9])
def test_vector_sums_with_and_without_a_shuffle(spark, max_collected_bytes):
    def summarize_partition(batches):
        return np.arange(10_000) * sum(batch.num_rows for batch in batches)

    total = sum_over_partitions(
        spark.range(0, 5, 1, 8), 8, 10_000, summarize_partition, max_collected_bytes
    )
    assert np.array_equal(total, np.arange(10_000) * 5)
