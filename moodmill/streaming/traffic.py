"""Streaming aggregations over the HTTP request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.functions.http import PREDICT_HANDLER
from moodmill.functions.times import seconds_between
from moodmill.operators import traffic
from moodmill.sources.keyed_table import KeyedTable
from moodmill.sources.scratch import checkpoint_dataframe
from moodmill.sources.tables import read_table_stream
from moodmill.streaming.runner import (
    DEFAULT_SCHEDULE,
    IncrementalReport,
    StreamSchedule,
    append_batch,
    run_deduplicated_batches,
)

_WINDOW_SCHEMA = "window_start timestamp, n_requests bigint, requests_per_s double, error_rate double, p50_s double, p95_s double"
_HOURLY_SCHEMA = (
    "hour_start timestamp, instance string, handler string, n_requests bigint, n_errors bigint, "
    "total_duration_s double, max_duration_s double"
)


def monitor_traffic(
    spark: SparkSession,
    calls_path: str,
    output_path: str,
    progress_path: str,
    max_delay_s: int = 600,
    schedule: StreamSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Maintain and return the throughput, error rate and latency of prediction calls per sliding window.

    Calls received more than ``max_delay_s`` after their event time go to the ``late`` directory instead. Lateness
    depends only on the call itself, so files can arrive in any order and each call lands in exactly one output.
    """
    count_exprs = {**traffic.outcome_count_exprs(), **traffic.bucket_count_exprs()}
    count_schema = ", ".join(
        ["window_start timestamp", *(f"{name} bigint" for name in count_exprs)]
    )
    window_metrics = IncrementalReport(
        KeyedTable(
            spark,
            f"{output_path}/counts",
            count_schema,
            ["window_start"],
            by_day="window_start",
        ),
        KeyedTable(
            spark,
            f"{output_path}/windows",
            _WINDOW_SCHEMA,
            ["window_start"],
            by_day="window_start",
        ),
        traffic.window_summaries,
    )

    def process_batch(calls_df: DataFrame, batch_id: int) -> None:
        is_late = seconds_between(col("ts"), col("received_at")) > max_delay_s
        append_batch(calls_df.filter(is_late), f"{output_path}/late", batch_id)
        window_metrics.add(
            traffic.DASHBOARD_WINDOWS.count(calls_df.filter(~is_late), count_exprs),
            batch_id,
        )

    stream_df = read_table_stream(
        spark, calls_path, "request_log", schedule.batch_limit
    )
    run_deduplicated_batches(
        stream_df.filter(col("handler") == PREDICT_HANDLER),
        "call_id",
        process_batch,
        progress_path,
        schedule,
    )
    return window_metrics.report.read()


def maintain_hourly_traffic(
    spark: SparkSession,
    calls_path: str,
    table_path: str,
    progress_path: str,
    schedule: StreamSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Aggregate calls, errors and durations by hour, instance and handler; late-arriving calls update past hours."""
    table = KeyedTable(
        spark,
        table_path,
        _HOURLY_SCHEMA,
        ["hour_start", "instance", "handler"],
        by_day="hour_start",
    )

    def process_batch(calls_df: DataFrame, batch_id: int) -> None:
        table.add(
            checkpoint_dataframe(traffic.aggregate_hourly_traffic(calls_df)),
            batch_id,
            maxima=["max_duration_s"],
        )

    stream_df = read_table_stream(
        spark, calls_path, "request_log", schedule.batch_limit
    )
    run_deduplicated_batches(
        stream_df, "call_id", process_batch, progress_path, schedule
    )
    return table.read()
