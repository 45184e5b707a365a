"""Streaming jobs over the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from moodmill.functions.times import DAY_S, HOUR_S
from moodmill.jobs.corpus import read_processed
from moodmill.operators.distributions import Baseline
from moodmill.operators.drift import DISTANCE_THRESHOLD, build_label_baseline
from moodmill.operators.prediction_log import count_by_label, parse_log_timestamps
from moodmill.operators.traffic import SlidingWindows
from moodmill.sources.keyed_table import KeyedTable
from moodmill.sources.tables import read_table_stream
from moodmill.streaming.runner import (
    DEFAULT_SCHEDULE,
    IncrementalReport,
    StreamSchedule,
    run_foreach_batch,
)

TRAILING_DAY_WINDOWS = SlidingWindows(DAY_S, HOUR_S)

_CLASS_COUNT_SCHEMA = "window_start timestamp, label_id int, n bigint"
_DRIFT_SCHEMA = (
    "window_start timestamp, n_current bigint, score double, drifted boolean"
)


def count_labels(
    spark: SparkSession,
    log_path: str,
    counts_path: str,
    progress_path: str,
    schedule: StreamSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Maintain a running count of served predictions per class, and return the counts."""
    table = KeyedTable(
        spark,
        counts_path,
        "label string, n_predictions bigint, last_id bigint",
        ["label"],
    )
    log = read_table_stream(spark, log_path, "prediction_log", schedule.batch_limit)
    run_foreach_batch(count_by_label(log), table.upsert, progress_path, schedule)
    return table.read()


def monitor_drift_from_counts(
    spark: SparkSession,
    baseline: Baseline,
    log_path: str,
    output_path: str,
    progress_path: str,
    schedule: StreamSchedule,
) -> DataFrame:
    """Monitor drift like :func:`monitor_drift`, using a precomputed baseline of ``label_id`` counts."""
    baseline = baseline.required()

    def compute_drift_scores(counts: DataFrame) -> DataFrame:
        value_counts = counts.selectExpr(
            "window_start",
            "'label_id' AS column_name",
            "double(label_id) AS value",
            "n",
        )
        distance = col("wasserstein")
        return baseline.compare_counts(value_counts, ["window_start"]).withColumns(
            {"score": distance, "drifted": distance >= DISTANCE_THRESHOLD}
        )

    windowed_drift = IncrementalReport(
        KeyedTable(
            spark,
            f"{output_path}/counts",
            _CLASS_COUNT_SCHEMA,
            ["window_start", "label_id"],
            "window_start",
        ),
        KeyedTable(
            spark,
            f"{output_path}/windows",
            _DRIFT_SCHEMA,
            ["window_start"],
            "window_start",
        ),
        compute_drift_scores,
    )

    def process_batch(predictions: DataFrame, batch_id: int) -> None:
        windowed_drift.add(
            TRAILING_DAY_WINDOWS.count(predictions, {"n": count("*")}, ["label_id"]),
            batch_id,
        )

    log = read_table_stream(spark, log_path, "prediction_log", schedule.batch_limit)
    run_foreach_batch(
        parse_log_timestamps(log.dropna(subset="label_id")).select("ts", "label_id"),
        process_batch,
        progress_path,
        schedule,
    )
    return windowed_drift.report.read()


def monitor_drift(
    spark: SparkSession,
    processed_path: str,
    log_path: str,
    output_path: str,
    progress_path: str,
    schedule: StreamSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Compare the predicted and training label distributions over one-day windows that slide hourly."""
    baseline = build_label_baseline(read_processed(spark, processed_path))
    return monitor_drift_from_counts(
        spark, baseline, log_path, output_path, progress_path, schedule
    )
