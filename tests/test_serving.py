from dataclasses import replace

import numpy as np
import pytest

from moodmill.jobs import serving
from moodmill.jobs.corpus import preprocess
from moodmill.models.registry import ModelRegistry
from moodmill.plans import inputs_sql as sql
from moodmill.plans.scoring import serve_predictions
from moodmill.plans.scoring_sql import NEURAL_SCORE, SERVED_LOG_ENTRIES
from moodmill.sources.served_log import SERVED_LOG_SCHEMA
from moodmill.sources.tables import table_path
from tests.support import (
    assert_tables_equal,
    at,
    collect_sorted_rows,
    run_sql,
    write_parquet_file,
)

# Synthetic requests.
REQUESTS = [(5, at(1), "I feel amazing today!")] * 2 + [
    (6, at(2), "   "),
    (7, at(3), None),
]


@pytest.fixture
def registry(spark, odd_dir, tmp_path):
    return ModelRegistry(spark, str(tmp_path / "registry"), odd_dir)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_log_entries_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    entries = serve_predictions(spark, folder)
    assert_tables_equal(entries.drop("latency_ms"), run_sql(folder, SERVED_LOG_ENTRIES))
    assert entries.filter("latency_ms IS NULL OR latency_ms < 0").isEmpty()


@pytest.mark.parametrize("model_name", ["encoder", "linear"])
def test_reruns_do_not_log_duplicate_requests(spark, registry, tmp_path, model_name):
    paths = [str(tmp_path / name) for name in ("requests", "log", "responses")]
    write_parquet_file(tmp_path / "requests/a.parquet", "predict_requests", REQUESTS)
    initial_entries = serving.serve(registry, *paths, model_name).collect()
    assert [row[:4] for row in initial_entries] == [
        (5, 1, "2025-03-01T00:00:01+00:00", "a8330657c953357a")
    ]
    assert serving.serve(registry, *paths, model_name).isEmpty()

    write_parquet_file(
        tmp_path / "requests/b.parquet",
        "predict_requests",
        [(9, at(), "wow"), (2, at(), "eek"), REQUESTS[0]],
    )
    assert sorted(
        row[:2] for row in serving.serve(registry, *paths, model_name).collect()
    ) == [(2, 2), (9, 3)]
    log = spark.read.parquet(paths[1])
    assert (
        log.count() == 3
        and "text" not in log.columns
        and log.filter("id = 1").collect() == initial_entries
    )

    responses = sorted(spark.read.parquet(paths[2]).collect())
    assert [(row.request_id, row.status) for row in responses] == [
        (2, 200),
        (5, 200),
        (6, 422),
        (7, 422),
        (9, 200),
    ]
    assert responses[1].label == initial_entries[0].label
    assert responses[1].latency_ms == (
        initial_entries[0].latency_ms and round(initial_entries[0].latency_ms, 2)
    )


def test_uncommitted_files_from_killed_run_are_not_published(spark, registry, tmp_path):
    paths = [str(tmp_path / name) for name in ("requests", "log", "responses")]
    write_parquet_file(tmp_path / "requests/a.parquet", "predict_requests", REQUESTS)
    write_parquet_file(
        tmp_path / "log/_temporary/0/task_1_0001_m_000000/part.parquet",
        SERVED_LOG_SCHEMA,
        [(5, 1)],
    )
    serving.serve(registry, *paths)
    assert collect_sorted_rows(
        spark.read.parquet(paths[1]).select("request_id", "id")
    ) == [(5, 1)]


def test_texts_can_be_cleaned_before_scoring(spark, registry, odd_dir, tmp_path):
    paths = (
        table_path(odd_dir, "predict_requests"),
        str(tmp_path / "log"),
        str(tmp_path / "responses"),
    )
    entries = serving.serve(registry, *paths, clean_first=True).select(
        "request_id", "text_hash", "label_id"
    )
    cleaned_sql = f"(SELECT request_id AS id, {sql.TEXT_HASH} AS text_hash, {sql.CLEANED} AS text FROM {sql.REQUESTS})"
    scored_sql = f"{cleaned_sql} JOIN {sql.encoder_scores(cleaned_sql)} USING (id)"
    assert_tables_equal(
        entries,
        run_sql(
            odd_dir, f"SELECT id AS request_id, text_hash, label_id FROM {scored_sql}"
        ),
    )


def test_unknown_model_raises_without_writing_log(registry, odd_dir, tmp_path):
    paths = (
        table_path(odd_dir, "predict_requests"),
        str(tmp_path / "log"),
        str(tmp_path / "responses"),
    )
    with pytest.raises(LookupError):
        serving.serve(registry, *paths, "encoder", "None")
    assert not (tmp_path / "log").exists()


def test_requests_are_partitioned_by_outcome(spark, tmp_path):
    requests_path = write_parquet_file(
        tmp_path / "in.parquet", "predict_requests", REQUESTS
    )
    serving.separate_requests(spark, requests_path, f"{tmp_path}/out")
    for outcome, expected_ids in [("accepted", [(5,)]), ("rejected", [(6,), (7,)])]:
        assert (
            collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/out/outcome={outcome}").select(
                    "request_id"
                )
            )
            == expected_ids
        )


def test_processed_corpus_predictions_match_sql(spark, registry, odd_dir, tmp_path):
    preprocess(spark, table_path(odd_dir, "raw_posts"), f"{tmp_path}/processed")
    predictions = serving.score_posts(
        registry, f"{tmp_path}/processed", f"{tmp_path}/predictions", "encoder"
    )
    assert_tables_equal(
        predictions.drop("latency_ms", "probability"), run_sql(odd_dir, NEURAL_SCORE)
    )


def test_rescoring_is_idempotent(registry, odd_dir, tmp_path):
    paths = table_path(odd_dir, "predict_requests"), str(tmp_path / "predictions")
    initial_df = serving.update_predictions(registry, *paths)
    assert_tables_equal(
        serving.promote_and_rescore(registry, *paths, "linear", 1), initial_df
    )
    rescored_df = serving.promote_and_rescore(registry, *paths, "linear", 4)
    assert (
        initial_df.filter("changed").isEmpty()
        and not rescored_df.filter("changed").isEmpty()
    )
    assert_tables_equal(
        serving.promote_and_rescore(registry, *paths, "linear", 4), rescored_df
    )


def test_rescoring_distinguishes_models_with_same_version(spark, registry, tmp_path):
    new_registry = ModelRegistry(spark, str(tmp_path / "fresh"))
    encoder = registry.model("encoder")
    always_joy = replace(registry.model("linear"), intercepts=[0, 1e6, 0, 0, 0, 0])
    always_surprise = replace(encoder, weights=np.append(encoder.weights[:-1], 1e6))
    assert [
        new_registry.register(model, model.name).model_version
        for model in (always_joy, always_surprise)
    ] == [1, 1]
    paths = write_parquet_file(
        tmp_path / "in.parquet", "predict_requests", REQUESTS
    ), str(tmp_path / "predictions")
    assert serving.promote_and_rescore(new_registry, *paths, "linear", 1).collect() == [
        (5, 1, 1, 1, 1, False)
    ]
    assert serving.promote_and_rescore(
        new_registry, *paths, "encoder", 1
    ).collect() == [(5, 2, 1, 5, 1, True)]
