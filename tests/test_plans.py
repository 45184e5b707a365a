"""Check physical plans for the properties that queries need in order to scale."""

import re

import pytest

from moodmill.models.registry import ModelRegistry
from moodmill.operators import counters
from moodmill.plans import (
    corpus,
    evaluation,
    features,
    inputs,
    prediction_log,
    scoring,
    service,
)
from moodmill.sources.tables import read_table
from tests.support import get_physical_plan


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_cleaning_runs_once_per_row_and_without_a_shuffle(spark, tiny_dir):
    posts = inputs.processed_posts(spark, tiny_dir).where("split = 'train'")
    assert (
        get_physical_plan(posts).count("regexp_replace") == 2
        and count_shuffles(posts) == 0
    )
    assert "EqualTo(split,train)" in get_physical_plan(posts)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_physical_plan(service.request_error_rate(spark, tiny_dir))
    assert (
        "EqualTo(handler,/predict)" in plan
        and "received_at" not in plan
        and "duration_s" not in plan
    )
    assert "ReadSchema: struct<label:string>" in get_physical_plan(
        prediction_log.predictions_by_label(spark, tiny_dir)
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, tiny_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        prediction_log.latest_predictions(spark, tiny_dir)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        features.vocabulary_topk(spark, tiny_dir)
    )


def test_scoring_adds_no_shuffle_beyond_deduplication(spark, tiny_dir):
    requests = inputs.load_accepted_requests(spark, tiny_dir)
    registry = ModelRegistry(spark, catalog_dir=tiny_dir)
    assert [
        count_shuffles(registry.model(name).classify(requests))
        for name in ("linear", "encoder")
    ] == [1, 1]
    assert count_shuffles(scoring.explain_predictions(spark, tiny_dir)) == 1
    assert (
        get_physical_plan(registry.model("linear").classify(requests)).count(
            "regexp_extract_all"
        )
        == 1
    )
    assert (
        get_physical_plan(registry.model("encoder").classify(requests)).count("encode(")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus.processed_class_profile,
        features.tfidf_weights,
        features.class_top_terms,
        scoring.explain_predictions,
        evaluation.class_roc_auc,
        evaluation.run_comparison,
        prediction_log.prediction_flips,
        service.error_incidents,
    ],
)
def test_no_python_udfs_outside_neural_models_and_sketches(spark, tiny_dir, query):
    assert not re.search(
        "EvalPython|InArrow|InPandas", get_physical_plan(query(spark, tiny_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus.processed_class_profile,
        prediction_log.predictions_by_label,
        service.scraped_prediction_totals,
    ],
)
def test_class_shares_use_single_scan_and_no_unpartitioned_window(
    spark, tiny_dir, query
):
    shares = query(spark, tiny_dir)
    assert sum(row.share for row in shares.collect()) == pytest.approx(1)
    assert "ReusedExchange" in get_physical_plan(
        shares
    ) and "windowspecdefinition(specifiedwindowframe" not in get_physical_plan(shares)


def test_dashboard_windows_are_partitioned_by_slice(spark, tiny_dir):
    plan = get_physical_plan(
        counters.dashboard_panels(read_table(spark, tiny_dir, "metric_samples"))
    )
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("slice#" in line for line in windows)
