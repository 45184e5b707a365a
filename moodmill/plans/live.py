"""Streaming monitoring queries. Each reads one input table and stops once all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from moodmill.functions.times import parse_rfc3339
from moodmill.operators.drift import build_label_baseline
from moodmill.operators.prediction_log import DRIFT_WINDOW, count_by_label
from moodmill.plans.inputs import (
    create_processed_table,
    processed_posts,
    copy_served_log,
    open_scratch_registry,
)
from moodmill.sources.scratch import new_scratch_path
from moodmill.sources.tables import table_path
from moodmill.streaming import counters, posts, predictions, requests, traffic
from moodmill.streaming.runner import AVAILABLE_NOW_SCHEDULE


def _prepare_stream_paths(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[str, str, str]:
    """Return a stream's source path and new scratch paths for its output and checkpoint."""
    return (
        table_path(data_dir, table),
        new_scratch_path(spark, "output"),
        new_scratch_path(spark, "progress"),
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with the serving linear model and return the prediction log."""
    source_path, log_path, checkpoint_path = _prepare_stream_paths(
        spark, data_dir, "predict_requests"
    )
    registry = open_scratch_registry(spark, data_dir)
    rejects_path = new_scratch_path(spark, "rejects")
    log_df = requests.answer_requests(
        registry,
        source_path,
        log_path,
        rejects_path,
        checkpoint_path,
        schedule=AVAILABLE_NOW_SCHEDULE,
    )
    request_ts = parse_rfc3339(col("ts")).alias("ts")
    return log_df.select(
        "request_id", request_ts, "text_hash", "label", "label_id", "model_version"
    )


def serve_live_and_check_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream into a copy of the log and return its per-class row counts with the drift result."""
    source_path, rejects_path, checkpoint_path = _prepare_stream_paths(
        spark, data_dir, "predict_requests"
    )
    served_log = copy_served_log(spark, data_dir)
    drift_result_path = f"{new_scratch_path(spark, 'drift')}/verdict.json"
    paths = (
        source_path,
        create_processed_table(spark, data_dir),
        served_log.path,
        drift_result_path,
        rejects_path,
        checkpoint_path,
    )
    report = requests.serve_and_check_drift(
        open_scratch_registry(spark, data_dir), *paths, schedule=AVAILABLE_NOW_SCHEDULE
    )
    (window_start_id,) = served_log.newest(DRIFT_WINDOW).agg(F.min("id")).first()
    counts_df = count_by_label(
        served_log.read(),
        n_live=col("request_id").isNotNull(),
        n_timed=col("latency_ms").isNotNull(),
        n_latest=col("id") >= window_start_id,
    )
    column_types = {"method": "string", "score": "double", "drift_detected": "boolean"}
    return counts_df.withColumns(
        {
            name: lit(getattr(report, name)).cast(dtype)
            for name, dtype in column_types.items()
        }
    )


def stream_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of predictions per class."""
    return predictions.count_labels(
        spark,
        *_prepare_stream_paths(spark, data_dir, "prediction_log"),
        AVAILABLE_NOW_SCHEDULE,
    )


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between predictions and training labels over a one-day window sliding hourly."""
    baseline = build_label_baseline(processed_posts(spark, data_dir))
    return predictions.monitor_drift_from_counts(
        spark,
        baseline,
        *_prepare_stream_paths(spark, data_dir, "prediction_log"),
        AVAILABLE_NOW_SCHEDULE,
    )


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute windowed throughput, error rate and latency for prediction requests at most ten minutes late."""
    return traffic.monitor_traffic(
        spark,
        *_prepare_stream_paths(spark, data_dir, "request_log"),
        schedule=AVAILABLE_NOW_SCHEDULE,
    )


def stream_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly traffic table per server and route, corrected by late calls."""
    return traffic.maintain_hourly_traffic(
        spark,
        *_prepare_stream_paths(spark, data_dir, "request_log"),
        schedule=AVAILABLE_NOW_SCHEDULE,
    )


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value of each metric series."""
    return counters.keep_latest_readings(
        spark,
        *_prepare_stream_paths(spark, data_dir, "metric_samples"),
        AVAILABLE_NOW_SCHEDULE,
    )


def stream_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each counter's running total across all replicas, accounting for resets on restart."""
    return counters.keep_counter_totals(
        spark,
        *_prepare_stream_paths(spark, data_dir, "metric_samples"),
        AVAILABLE_NOW_SCHEDULE,
    )


def stream_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the serving linear model's hourly evaluation metrics on the topic's labelled posts."""
    registry = open_scratch_registry(spark, data_dir)
    return posts.track_model_quality(
        registry,
        *_prepare_stream_paths(spark, data_dir, "post_messages"),
        schedule=AVAILABLE_NOW_SCHEDULE,
    )
