import json

import pytest
from pyspark.errors import AnalysisException

from moodmill.jobs import corpus, messages
from moodmill.operators.corpus import process_posts
from moodmill.plans import steps
from moodmill.sources.tables import read_raw_posts, read_table, table_path
from tests.odd_tables import EDGE_CASE_MESSAGES
from tests.support import (
    assert_tables_equal,
    at,
    frame,
    collect_sorted_rows,
    write_parquet_file,
)


def test_export_overwrites_previous_output_and_preserves_values(
    spark, odd_dir, tmp_path
):
    export_dir = str(tmp_path / "export")
    corpus.export_splits(spark, table_path(odd_dir, "raw_posts"), export_dir)
    raw_df = read_table(spark, odd_dir, "raw_posts")
    assert_tables_equal(
        spark.read.parquet(f"{export_dir}/split=test"),
        raw_df.filter("split = 'test'").drop("split"),
    )
    assert_tables_equal(
        read_raw_posts(spark, export_dir).select(raw_df.columns),
        raw_df.filter("split <> 'Train'"),
    )

    single_row_path = write_parquet_file(
        tmp_path / "raw.parquet", "raw_posts", [(1, "train", None, None)]
    )
    report = collect_sorted_rows(
        corpus.export_splits(spark, single_row_path, export_dir)
    )
    assert report == [
        ("test", 0, 0, 0, 0),
        ("train", 1, 0, 0, 0),
        ("validation", 0, 0, 0, 0),
    ]


def test_files_named_by_split_do_not_require_post_ids(spark, tmp_path):
    write_parquet_file(
        tmp_path / "raw/train-00000-of-00002.parquet",
        "text string, label int",
        [("So glum!", 0)] * 2,
    )
    write_parquet_file(
        tmp_path / "raw/train-00001-of-00002.parquet",
        "text string, label long",
        [("So glum!", 7)],
    )
    write_parquet_file(
        tmp_path / "raw/test-00000-of-00001.parquet",
        "text string, label long",
        [("unlabelled", None)],
    )
    (tmp_path / "raw/notes.txt").write_text("not a table")

    report = corpus.check_splits(spark, str(tmp_path / "raw"))
    assert (report.columns, report.missing) == (
        {"train": ["text", "label"], "test": ["text", "label"]},
        ["validation"],
    )
    assert collect_sorted_rows(report.distribution) == [
        ("test", None, None, None, 0, 1),
        ("train", 0, "sadness", 1, 2, 3),
        ("train", 7, "empty", 2, 1, 3),
        ("validation", None, None, None, 0, 0),
    ]
    result = corpus.preprocess(
        spark, str(tmp_path / "raw"), str(tmp_path / "processed")
    )
    assert (
        result.n_raw,
        result.n_processed,
        result.posts.select("post_id").distinct().count(),
    ) == (4, 3, 3)


def test_preprocess_overwrites_table_and_preserves_extra_columns(spark, tmp_path):
    schema = "post_id long, split string, text string, label long, lang string"
    for post_id in (1, 2):
        raw_path = write_parquet_file(
            tmp_path / f"{post_id}.parquet",
            schema,
            [(post_id, "train", "So glum!", 0, "en")],
        )
        posts_df = corpus.preprocess(spark, raw_path, str(tmp_path / "processed")).posts
    assert posts_df.collect() == [(2, "train", "so glum", 0, "en", 7)]


def test_training_corpus_reads_nested_directories_with_int_and_long_labels(
    spark, tmp_path
):
    write_parquet_file(
        tmp_path / "processed/a/b/1.parquet",
        "processed_posts",
        [(1, "train", "glum", 0, 4)],
    )
    write_parquet_file(
        tmp_path / "streamed/1.parquet", "label int, text string", [(1, "so")] * 2
    )
    write_parquet_file(
        tmp_path / "streamed/old/2.parquet", "text string, label long", [("glum", 0)]
    )
    (tmp_path / "streamed/old/notes.txt").write_text("not a table")
    rows = collect_sorted_rows(
        corpus.load_training_corpus(
            spark, str(tmp_path / "processed"), str(tmp_path / "streamed")
        )
    )
    streamed_rows = [
        ("stream", None, *post, None) for post in [("glum", 0), ("so", 1), ("so", 1)]
    ]
    assert rows == [("batch", 1, "glum", 0, 4), *streamed_rows]


def test_merge_upserts_posts_and_resumes_after_last_merged_delivery(spark, tmp_path):
    first_rows = [
        (1, "train", "So glum!", 0),
        (2, "train", "sunny", 1),
        (3, "train", "!", 1),
    ]
    second_rows = [
        (1, "train", "So very glum!", 0),
        (2, "train", "SUNNY", 1),
        (4, "test", "dear", 2),
    ]
    paths = [str(tmp_path / f"{n}.parquet") for n in (1, 2)]
    processed_dir = str(tmp_path / "processed")
    write_parquet_file(paths[0], "raw_posts", first_rows)
    with pytest.raises(AnalysisException):
        corpus.merge_deliveries(spark, paths, processed_dir)
    assert corpus.read_processed(spark, processed_dir).count() == 2

    write_parquet_file(paths[1], "raw_posts", second_rows)
    assert corpus.merge_deliveries(spark, paths, processed_dir) == [
        (1, 3, 2, 0, 2, 12),
        (2, 3, 1, 2, 3, 21),
    ]
    assert_tables_equal(
        corpus.read_processed(spark, processed_dir),
        process_posts(frame(spark, "raw_posts", second_rows)),
    )


def test_published_messages_are_plain_json(spark, odd_dir, tmp_path):
    n_published = messages.publish_posts(
        spark,
        table_path(odd_dir, "raw_posts"),
        f"{tmp_path}/topic",
        f"{tmp_path}/aside",
    )
    published = [
        json.loads(line)
        for part in tmp_path.glob("topic/part-*")
        for line in part.read_bytes().splitlines()
    ]
    raw_df = read_table(spark, odd_dir, "raw_posts")
    expected = [
        row.asDict()
        for row in raw_df.filter("label IS NOT NULL").select("text", "label").collect()
    ]
    assert sorted(published, key=repr) == sorted(
        expected, key=repr
    ) and n_published == len(published)
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/aside"), raw_df.filter("label IS NULL")
    )
    for row in steps.encoded_posts(spark, odd_dir).join(raw_df, "post_id").collect():
        assert json.loads(row.message) == {"text": row.text, "label": row.label}


def test_publish_raises_without_input_files(spark, tmp_path):
    with pytest.raises(AnalysisException):
        messages.publish_posts(
            spark, str(tmp_path), f"{tmp_path}/topic", f"{tmp_path}/aside"
        )


def test_quarantine_preserves_original_bytes(spark, tmp_path):
    topic_path = write_parquet_file(
        tmp_path / "t.parquet",
        "post_messages",
        [(i, 0, at(), v) for i, v in enumerate(EDGE_CASE_MESSAGES)],
    )
    decoded = sorted(
        messages.quarantine_records(
            spark, topic_path, f"{tmp_path}/quarantine"
        ).collect()
    )
    statuses = ["malformed"] * 4 + ["no_text"] + ["malformed"] * 2 + ["no_label"] * 3
    statuses += ["no_text"] + ["ok"] * 5 + ["malformed"]
    assert [row.verdict for row in decoded] == statuses
    assert [row.text for row in decoded[11:16]] == [
        "1042",
        "true",
        '{"so":["wow",1]}',
        "very cross",
        "s\ufffd sunny",
    ]
    quarantined = sorted(
        spark.read.parquet(f"{tmp_path}/quarantine")
        .select("msg_offset", "msg_value", "verdict")
        .collect()
    )
    assert quarantined == [
        (i, EDGE_CASE_MESSAGES[i], status)
        for i, status in enumerate(statuses)
        if status != "ok"
    ]
