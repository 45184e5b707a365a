"""Drift detection for predicted labels, model latency and request text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.jobs import monitoring
from moodmill.jobs.experiments import detect_text_drift
from moodmill.operators import drift
from moodmill.operators.calibration import estimate_class_mix
from moodmill.operators.corpus import with_clean_text, filter_known_classes
from moodmill.operators.prediction_log import parse_log_timestamps
from moodmill.plans import inputs
from moodmill.sources.scratch import new_scratch_path
from moodmill.sources.tables import (
    read_table,
    create_small_dataframe,
    repartition_if_needed,
)

_REPORT_SCHEMA = (
    "drift_detected boolean, drift_share double, threshold double, reason string, method string, score double, "
    "n_baseline bigint, n_current bigint"
)


def _load_corpus_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.processed_posts(spark, data_dir), read_table(
        spark, data_dir, "prediction_log"
    )


def _compare_daily_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    processed_df, log_df = _load_corpus_and_log(spark, data_dir)
    return (
        drift.build_label_baseline(processed_df)
        .required()
        .compare(parse_log_timestamps(log_df), ["log_day"])
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the latest 1,000 predictions for drift against the training labels and write the result."""
    processed_df = inputs.processed_posts(spark, data_dir)
    served_log = inputs.open_served_log(spark, data_dir)
    report = monitoring.publish_drift_result(
        processed_df, served_log, f"{new_scratch_path(spark, 'drift')}/verdict.json"
    )
    return create_small_dataframe(spark, [report], _REPORT_SCHEMA)


def daily_drift_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily drift job's result as of each midnight covered by the prediction log."""
    return monitoring.publish_daily_drift_results(
        *_load_corpus_and_log(spark, data_dir), new_scratch_path(spark, "verdicts")
    )


def label_drift_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wasserstein and Jensen-Shannon distances between each day's predictions and the training labels."""
    distance_cols = ("wasserstein", "jensen_shannon")
    drift_flags = (
        (col(name) >= drift.DISTANCE_THRESHOLD).alias(f"{name}_drifted")
        for name in distance_cols
    )
    return _compare_daily_labels(spark, data_dir).select(
        "log_day", "n_current", *distance_cols, *drift_flags
    )


def label_drift_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Kolmogorov-Smirnov, chi-square and z-tests on each day's predictions against the training labels."""
    return drift.run_significance_tests(
        _compare_daily_labels(spark, data_dir), ["log_day"]
    )


def latency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's model latency distribution with the log's first week, without binning."""
    return drift.compute_latency_drift(read_table(spark, data_dir, "prediction_log"))


def text_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in five request text properties, using the raw corpus as the baseline."""
    corpus_df = repartition_if_needed(
        read_table(spark, data_dir, "raw_posts"), "post_id"
    )
    return drift.compute_text_property_drift(
        corpus_df, inputs.load_requests_by_day(spark, data_dir), ["request_day"]
    )


def term_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 tokens whose frequencies diverge most between the corpus and the requests."""
    requests_df = with_clean_text(inputs.load_accepted_requests(spark, data_dir))
    return drift.get_top_drifting_tokens(
        inputs.load_repartitioned_posts(spark, data_dir), requests_df
    )


def text_drift_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each text is to be a request, using a domain classifier trained on posts versus requests."""
    text_dfs = inputs.load_repartitioned_posts(
        spark, data_dir
    ), inputs.load_accepted_requests(spark, data_dir)
    return detect_text_drift(inputs.open_scratch_registry(spark, data_dir), *text_dfs)[
        0
    ]


def class_mix_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the true class distribution of each day's requests, alongside the one the linear model predicts."""
    class_counts = dict(
        filter_known_classes(inputs.processed_posts(spark, data_dir))
        .groupBy("label")
        .count()
        .collect()
    )
    priors = {
        label: count / sum(class_counts.values())
        for label, count in class_counts.items()
    }
    scored_df = (
        inputs.open_scratch_registry(spark, data_dir)
        .model("linear")
        .classify(inputs.load_requests_by_day(spark, data_dir))
    )
    return estimate_class_mix(scored_df, "request_day", priors)
