import json

import pytest

from moodmill.jobs import workflows
from moodmill.jobs.corpus import preprocess
from moodmill.models.registry import ModelRegistry
from moodmill.plans import training as queries
from moodmill.sources.tables import table_path
from tests.support import at, collected_bytes, write_parquet_file


@pytest.fixture
def registry(spark, odd_dir, tmp_path):
    return ModelRegistry(spark, str(tmp_path / "registry"), odd_dir)


def inject_failures(n_failures, func):
    """Wrap ``func`` so that its first ``n_failures`` calls run to completion and then raise ``OSError``."""

    def wrapper(*args):
        wrapper.calls += 1
        result = func(*args)
        if wrapper.calls <= n_failures:
            raise OSError("lost the connection")
        return result

    wrapper.calls = 0
    return wrapper


def test_registry_serves_highest_production_version(spark, registry):
    assert registry.find("linear").model_version == 3
    with pytest.raises(LookupError, match="no version"):
        registry.model("linear", "None")
    with pytest.raises(LookupError, match="no version 9"):
        registry.promote("linear", 9)

    promoted = registry.promote("linear", 4)
    reopened = ModelRegistry(spark, registry.path, registry.catalog_dir)
    assert (
        reopened.find("linear") == promoted == reopened.promote("linear", 4)
        and promoted.promoted_at
    )
    assert [version.stage for version in reopened.versions("linear")] == [
        "Archived",
        *["Production"] * 3,
    ]
    assert (
        ModelRegistry(spark, catalog_dir=registry.catalog_dir)
        .find("linear")
        .model_version
        == 3
    )


def test_new_registry_starts_at_version_one(spark, registry, tmp_path):
    model = registry.model("linear")
    new_registry = ModelRegistry(spark, str(tmp_path / "fresh"))
    assert [
        new_registry.register(model, run_id).model_version for run_id in ("a", "b", "a")
    ] == [1, 2, 1]
    with pytest.raises(ValueError, match="folder of its own"):
        ModelRegistry(spark, catalog_dir=registry.catalog_dir).promote("linear", 4)


def test_stages_retry_once_and_completed_stages_are_skipped_on_restart(
    registry, odd_dir, tmp_path, monkeypatch
):
    paths = (
        table_path(odd_dir, "raw_posts"),
        str(tmp_path / "processed"),
        str(tmp_path / "models"),
    )
    fit_encoder = workflows.fit_encoder
    preprocess_spy = inject_failures(0, preprocess)
    flaky_fit_linear = inject_failures(1, workflows.fit_linear)
    failing_fit_encoder = inject_failures(2, lambda *_: None)
    monkeypatch.setattr(workflows, "preprocess", preprocess_spy)
    monkeypatch.setattr(workflows, "fit_linear", flaky_fit_linear)
    monkeypatch.setattr(workflows, "fit_encoder", failing_fit_encoder)
    with pytest.raises(OSError):
        workflows.train_all(registry, *paths, "monday")
    assert (
        preprocess_spy.calls,
        flaky_fit_linear.calls,
        failing_fit_encoder.calls,
    ) == (1, 2, 2)

    monkeypatch.setattr(workflows, "fit_encoder", fit_encoder)
    result = workflows.train_all(registry, *paths, "monday")
    assert (preprocess_spy.calls, flaky_fit_linear.calls) == (1, 2)
    assert [(run.model_name, run.model_version) for run in result.runs] == [
        ("linear", 5),
        ("encoder", 5),
    ]
    assert [(v.model_version, v.stage) for v in registry.versions() if v.run_id] == [
        (5, "None"),
        (5, "None"),
    ]
    held_out_ids = [
        {
            row.post_id
            for row in registry.spark.read.parquet(
                registry.run_path(run.run_id, "predictions")
            ).collect()
        }
        for run in result.runs
    ]
    assert (
        held_out_ids[0] == held_out_ids[1]
        and len(held_out_ids[0]) == result.runs[0].n_test
    )


def test_training_is_skipped_when_preprocessing_fails(registry, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        workflows.train_all(
            registry,
            *(str(tmp_path / name) for name in ("absent", "processed", "models")),
            "monday"
        )
    assert not (tmp_path / "models").exists()


def test_retraining_is_skipped_without_drift(spark, registry, odd_dir, tmp_path):
    paths = [
        str(tmp_path / name)
        for name in ("processed", "no-log-yet", "verdict.json", "models")
    ]
    preprocess(spark, table_path(odd_dir, "raw_posts"), paths[0])
    assert workflows.retrain_on_drift(registry, *paths, "monday") == []
    assert json.loads((tmp_path / "verdict.json").read_text()) == {
        "drift_detected": False,
        "reason": "no_predictions",
    }
    assert not (tmp_path / "models").exists() and not any(
        version.run_id for version in registry.versions()
    )


def test_drift_retrains_both_models(spark, odd_dir):
    rows = queries.retrain_on_drift(spark, odd_dir).collect()
    assert [row[:3] for row in rows] == [("linear", True, 5), ("encoder", True, 5)]
    assert (
        rows[0].n_test == rows[1].n_test == (rows[0].n_train + rows[0].n_test + 4) // 5
    )


def test_retraining_does_not_collect_multiple_worker_states_to_driver(
    spark, tiny_dir, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path / "registry"), tiny_dir)
    paths = [
        str(tmp_path / name)
        for name in ("processed", "log.parquet", "verdict.json", "models")
    ]
    preprocess(spark, table_path(tiny_dir, "raw_posts"), paths[0])
    write_parquet_file(
        paths[1],
        "prediction_log",
        [(i, at(i).isoformat(), None, "surprise", 5, 1.0) for i in range(200)],
    )
    with collected_bytes(spark) as collected_sizes:
        runs = workflows.retrain_on_drift(registry, *paths, "monday")
    worker_state_bytes = 3 * registry.model("encoder").weights.nbytes
    assert [run.model_name for run in runs] == ["linear", "encoder"] and max(
        collected_sizes
    ) < 2 * worker_state_bytes
