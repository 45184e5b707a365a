import pytest
from pyspark.sql.functions import spark_partition_id

from moodmill.llm import decontamination, queries, salting
from moodmill.llm.embedding_dedup import find_near_duplicate_vectors
from moodmill.llm.mixing import compute_sampling_decisions
from moodmill.llm.salting import salted_join
from moodmill.llm.simhash import find_near_duplicate_groups
from tests.support import assert_tables_equal, session_settings

# Force shuffle joins to simulate joining two large tables without adaptive query execution (AQE).
UNOPTIMIZED_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


def largest_task_share(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.fixture
def small_salts(monkeypatch):
    monkeypatch.setattr(salting, "_MIN_ROWS_PER_SALT", 1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, small_salts, how):
    left_df = spark.range(600).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN nullif(id % 10, 1) ELSE id END AS k",
    )
    right_df = spark.range(60).selectExpr("nullif(id % 40, 4) AS k", "id AS value")
    assert_tables_equal(
        salted_join(left_df, right_df, ["k"], ["id"], how=how),
        left_df.join(right_df, "k", how),
    )


def test_empty_input_returns_no_rows(spark):
    assert salted_join(spark.range(0), spark.range(3), ["id"], ["id"]).isEmpty()


def test_salted_join_spreads_hot_key_across_partitions(spark):
    left_df = spark.range(600_000).selectExpr("id", "if(id % 3 = 0, 0, id % 5000) AS k")
    right_df = spark.range(5000).toDF("k")
    with session_settings(spark, UNOPTIMIZED_SHUFFLE_SETTINGS):
        assert largest_task_share(left_df.join(right_df, "k")) > 1 / 3
        assert largest_task_share(salted_join(left_df, right_df, ["k"], ["id"])) < 1 / 8


def test_duplicate_texts_do_not_skew_partitions(spark, small_salts):
    docs_df = spark.range(900).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'the same text', string(id)) AS text"
    )
    with session_settings(spark, UNOPTIMIZED_SHUFFLE_SETTINGS):
        groups_df = find_near_duplicate_groups(docs_df)
        assert largest_task_share(groups_df) < 1 / 8
        assert (
            groups_df.filter("component_id = if(doc_id % 3 = 0, 0, doc_id)").count()
            == 900
        )


def test_dominant_source_does_not_skew_partitions(spark, small_salts, monkeypatch):
    monkeypatch.setattr(salting, "MAX_BROADCAST_ROWS", 0)
    columns = (
        "id AS doc_id",
        "'some words' AS text",
        "'en' AS lang",
        "if(id % 3 = 0, 'web', string(id)) AS source",
    )
    with session_settings(spark, UNOPTIMIZED_SHUFFLE_SETTINGS):
        assert (
            largest_task_share(
                compute_sampling_decisions(spark.range(900).selectExpr(*columns))
            )
            < 1 / 8
        )


def test_duplicate_and_zero_vectors_do_not_skew_partitions(spark, small_salts):
    signed_zero_expr = "float(if(id % 2 = 0, '0.0', '-0.0'))"
    vectors_df = spark.range(0, 900, numPartitions=8).selectExpr(
        "id AS vec_id",
        f"array(float(id % 3), {signed_zero_expr}) AS embedding",
        "if(id % 3 = 2, id, 0) AS label",
    )
    with session_settings(spark, UNOPTIMIZED_SHUFFLE_SETTINGS):
        result_df = find_near_duplicate_vectors(vectors_df)
        assert largest_task_share(result_df) < 1 / 8
        assert (
            result_df.filter(
                "if(vec_id % 3 = 1, n_links = 299 AND component_id = 1, n_links = 0)"
            ).count()
            == 900
        )


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.benchmark_contamination]
)
def test_salting_all_repeated_keys_preserves_results(
    spark, tiny_dir, monkeypatch, query
):
    unsalted = query(spark, tiny_dir).toArrow()
    monkeypatch.setattr(salting, "_MIN_ROWS_PER_SALT", 1)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 0)
    assert_tables_equal(query(spark, tiny_dir), unsalted)
