"""Analytical queries over the log of served predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, row_number

from moodmill.jobs.monitoring import archive_log
from moodmill.operators import prediction_log
from moodmill.plans.inputs import open_served_log, open_scratch_registry
from moodmill.sources.scratch import new_scratch_path
from moodmill.sources.tables import read_table, table_path


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 predictions by id, which form the drift test window."""
    recency = row_number().over(Window.orderBy(desc("id"))).alias("recency")
    latest = open_served_log(spark, data_dir).newest(prediction_log.DRIFT_WINDOW)
    return latest.select("id", recency, "ts", "text_hash", "label_id")


def predictions_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of served predictions per class."""
    return prediction_log.compute_label_distribution(
        _read_prediction_log(spark, data_dir)
    )


def prediction_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log to a typed table partitioned by day and return statistics for each partition."""
    archive = archive_log(
        spark,
        table_path(data_dir, "prediction_log"),
        new_scratch_path(spark, "archive"),
    )
    return archive.groupBy("log_day").agg(
        count("*").alias("n_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def served_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily production accuracy on logged texts that match a labelled post."""
    return prediction_log.compute_daily_accuracy(
        _read_prediction_log(spark, data_dir), read_table(spark, data_dir, "raw_posts")
    )


def prediction_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts whose predicted class changed over time."""
    return prediction_log.find_prediction_flips(_read_prediction_log(spark, data_dir))


def model_version_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles for each encoder version over its serving period."""
    versions = open_scratch_registry(spark, data_dir).versions("encoder")
    promotion_times = {
        version.model_version: version.promoted_at
        for version in versions
        if version.promoted_at
    }
    return prediction_log.compute_latency_by_version(
        _read_prediction_log(spark, data_dir), promotion_times
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 model latency per day and class."""
    return prediction_log.estimate_latency_percentiles(
        _read_prediction_log(spark, data_dir)
    )


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct text counts."""
    return prediction_log.estimate_distinct_texts(_read_prediction_log(spark, data_dir))


def approx_frequent_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: texts requested often enough to skew the class distribution."""
    return prediction_log.find_frequent_texts(_read_prediction_log(spark, data_dir))
