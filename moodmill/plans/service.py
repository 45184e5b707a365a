"""Service health metrics computed from the request log and scraped counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.jobs.monitoring import build_dashboard
from moodmill.operators import counters, traffic
from moodmill.sources.scratch import new_scratch_path
from moodmill.sources.tables import read_table, table_path


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed prediction requests with their status class and latency."""
    return traffic.get_failed_calls(read_table(spark, data_dir, "request_log"))


def request_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction requests per second by status class over sliding five-minute windows."""
    return traffic.throughput(read_table(spark, data_dir, "request_log"))


def request_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate of prediction requests over sliding five-minute windows."""
    return traffic.compute_error_rates(read_table(spark, data_dir, "request_log"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative latency histogram of prediction requests over sliding five-minute windows."""
    return traffic.compute_latency_histogram(read_table(spark, data_dir, "request_log"))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50 and p95 latency over sliding five-minute windows."""
    return traffic.compute_latency_quantiles(read_table(spark, data_dir, "request_log"))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect contiguous periods in which at least 20% of prediction requests failed."""
    return traffic.detect_incidents(read_table(spark, data_dir, "request_log"))


def counter_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's increase between consecutive samples, adjusting for resets on restart."""
    return counters.increases(read_table(spark, data_dir, "metric_samples"))


def scraped_prediction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction totals per class from scraped counters, adjusting for resets on restart."""
    return counters.prediction_totals(read_table(spark, data_dir, "metric_samples"))


def instance_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each instance's outage periods and their durations."""
    return counters.find_outages(read_table(spark, data_dir, "metric_samples"))


def service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all service dashboard panels at 15-second intervals over the full history."""
    return build_dashboard(
        spark, table_path(data_dir, "metric_samples"), new_scratch_path(spark, "panels")
    )
