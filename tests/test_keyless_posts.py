"""No posts are lost from files with only text and label columns, regardless of file name or directory layout."""

import pytest

from moodmill.jobs import corpus, serving, training, workflows
from moodmill.models.registry import ModelRegistry
from moodmill.plans.corpus import stratified_split
from moodmill.plans.inputs import processed_posts
from moodmill.sources.tables import read_raw_posts, read_table
from tests.support import assert_tables_equal, write_parquet_file

KEYLESS_SCHEMA = "text string, label long"


def test_scores_every_post_in_corpus_partitioned_by_split(spark, odd_dir, tmp_path):
    raw_dir, processed_dir, predictions_dir = (
        str(tmp_path / name) for name in ("raw", "processed", "predictions")
    )
    read_table(spark, odd_dir, "raw_posts").drop("post_id").write.partitionBy(
        "split"
    ).parquet(raw_dir)
    result = corpus.preprocess(spark, raw_dir, processed_dir)
    expected_df = processed_posts(spark, odd_dir).drop("post_id")
    assert_tables_equal(result.posts.select(expected_df.columns), expected_df)
    scored_df = serving.score_posts(
        ModelRegistry(spark, catalog_dir=odd_dir),
        processed_dir,
        predictions_dir,
        "linear",
    )
    assert (
        scored_df.count()
        == scored_df.select("post_id").distinct().count()
        == result.n_processed
    )


def test_assigns_sequential_post_ids_across_nested_files(spark, tmp_path):
    for subdir, texts in [("b/deep", "de"), ("a", "abc"), ("c", ""), ("d", "f")]:
        write_parquet_file(
            tmp_path / subdir / "train-0.parquet",
            KEYLESS_SCHEMA,
            [(text, 0) for text in texts],
        )
    assert sorted(
        read_raw_posts(spark, str(tmp_path)).select("post_id", "text").collect()
    ) == list(enumerate("abcdef"))


def test_merge_keeps_both_deliveries_with_same_file_name(spark, tmp_path):
    for delivery in "ab":
        posts = [(f"post {delivery} {i}", i % 6) for i in range(100)]
        write_parquet_file(
            tmp_path / delivery / "train-00000-of-00001.parquet", KEYLESS_SCHEMA, posts
        )
    reports = corpus.merge_deliveries(
        spark, [f"{tmp_path}/a", f"{tmp_path}/b"], f"{tmp_path}/processed"
    )
    assert reports[-1].table_rows == 200
    assert (
        corpus.read_processed(spark, f"{tmp_path}/processed")
        .select("post_id")
        .distinct()
        .count()
        == 200
    )


def test_split_without_post_ids_is_exact_and_deterministic(spark, tmp_path):
    for subdir in "ab":
        write_parquet_file(
            tmp_path / subdir / "part.parquet",
            KEYLESS_SCHEMA,
            [("the same", i % 2) for i in range(50)],
        )
    first_df, second_df = (
        training.split_corpus(spark, str(tmp_path)) for _ in range(2)
    )
    split_sizes = sorted(first_df.groupBy("label", "held_out").count().collect())
    assert split_sizes == [(0, False, 40), (0, True, 10), (1, False, 40), (1, True, 10)]
    assert_tables_equal(first_df, second_df)


def test_split_raises_on_partially_null_post_ids(spark, tmp_path):
    write_parquet_file(
        tmp_path / "1.parquet",
        "processed_posts",
        [(1, "train", "glum", 0, 4), (None, "train", "glum", 0, 4)],
    )
    with pytest.raises(Exception, match="without a post_id"):
        training.split_corpus(spark, str(tmp_path))


def test_train_and_score_end_to_end_without_post_ids(spark, data_dir, tmp_path):
    raw_rows = (
        read_table(spark, data_dir, "raw_posts").select("text", "label").collect()
    )
    for i, subdir in enumerate(["raw", "raw/a", "raw/b/c"]):
        write_parquet_file(
            tmp_path / subdir / "part.parquet", KEYLESS_SCHEMA, raw_rows[i::3]
        )
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    result = workflows.train_and_score(
        registry, *(str(tmp_path / name) for name in ("raw", "processed", "model"))
    )

    expected_df = processed_posts(spark, data_dir)
    assert (result.n_raw, result.n_processed) == (len(raw_rows), expected_df.count())
    assert spark.read.parquet(f"{tmp_path}/processed").columns == [
        "text",
        "label",
        "text_length",
    ]
    valid_df = expected_df.where("label BETWEEN 0 AND 5").selectExpr(
        "text", "int(label) AS label"
    )
    assert_tables_equal(result.predictions.select("text", "label"), valid_df)
    split_dfs = result.predictions, stratified_split(spark, data_dir)
    assert_tables_equal(*(df.groupBy("label", "held_out").count() for df in split_dfs))
    held_out_pdf = result.predictions.where("held_out").toPandas()
    logged_accuracy = registry.runs().where("key = 'accuracy'").first().value
    assert (held_out_pdf.label == held_out_pdf.prediction).mean() == pytest.approx(
        logged_accuracy
    ) and logged_accuracy >= 0.68
