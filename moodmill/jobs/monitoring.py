"""Monitoring jobs: dashboard metrics, prediction log archival and drift detection."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from moodmill.functions.columns import evaluate_once
from moodmill.functions.times import parse_rfc3339, utc_date
from moodmill.jobs.corpus import read_processed
from moodmill.operators import drift
from moodmill.operators.counters import dashboard_panels
from moodmill.operators.prediction_log import DRIFT_WINDOW
from moodmill.sources import files
from moodmill.sources.scratch import checkpoint_dataframe
from moodmill.sources.served_log import ServedLog
from moodmill.sources.tables import append_rows, read_as, read_or_empty, overwrite_table

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
_ARCHIVE_SCHEMA = (
    "id bigint, ts timestamp, text_hash string, label string, label_id int, latency_ms double, "
    "unreadable_ts string, log_day string"
)


class DriftReport(NamedTuple):
    """The drift result (first four fields) and the details of the underlying statistical test."""

    drift_detected: bool
    drift_share: float | None
    threshold: float | None
    reason: str | None
    method: str | None
    score: float | None
    n_baseline: int
    n_current: int

    def verdict(self) -> dict:
        """Return the fields to persist: the drift flag, plus either the share and threshold or a reason."""
        return {
            name: value
            for name, value in zip(self._fields[:4], self)
            if value is not None
        }


def build_dashboard(
    spark: SparkSession,
    samples_path: str,
    panels_path: str,
    range_s: int = 300,
    step_s: int = 15,
) -> DataFrame:
    """Compute every dashboard panel over the full history and overwrite the panel table."""
    return overwrite_table(
        dashboard_panels(
            read_as(spark, samples_path, "metric_samples"), range_s, step_s
        ),
        panels_path,
    )


def archive_log(spark: SparkSession, log_path: str, archive_path: str) -> DataFrame:
    """Append new prediction log rows to a typed archive partitioned by UTC day, and return the archive.

    Rows without a parseable timestamp go to the ``log_day=quarantine`` partition, with the raw value in
    ``unreadable_ts``. The id watermark advances only after a successful append; rows that an interrupted run
    wrote above the watermark are matched by id and not appended again.
    """
    watermark_path = f"{archive_path}/_loaded.json"
    last_id = (files.read_json(spark, watermark_path) or {}).get("last_id")
    is_new = lit(True) if last_id is None else col("id") > last_id

    def read_archive() -> DataFrame:
        return read_or_empty(spark, archive_path, _ARCHIVE_SCHEMA)

    pending = read_as(spark, log_path, "prediction_log").filter(is_new)
    parsed_ts = col("time")
    parsed_rows = (
        pending.join(read_archive().filter(is_new), "id", "left_anti")
        .withColumn("time", evaluate_once(parse_rfc3339(col("ts"))))
        .withColumns(
            {
                "ts": parsed_ts,
                "unreadable_ts": when(parsed_ts.isNull(), col("ts")),
                "log_day": coalesce(
                    utc_date(parsed_ts).cast("string"), lit(QUARANTINE)
                ),
            }
        )
    )
    append_rows(
        parsed_rows.drop("time").hint("rebalance", "log_day"), archive_path, ["log_day"]
    )
    if (max_id := pending.agg(F.max("id")).first()[0]) is not None:
        files.write_json(spark, watermark_path, {"last_id": max_id})
    return read_archive()


def publish_drift_result(
    processed: DataFrame, served_log: ServedLog, verdict_path: str
) -> DriftReport:
    """Test the latest predictions for drift against the training labels and overwrite the stored result."""
    baseline = drift.build_label_baseline(processed)
    current = checkpoint_dataframe(
        served_log.newest(DRIFT_WINDOW).select("label_id").dropna()
    )
    if current.isEmpty():
        report = DriftReport(
            False,
            None,
            None,
            drift.NO_PREDICTIONS,
            None,
            None,
            baseline.size("label_id"),
            0,
        )
    else:
        test_results = drift.with_dataset_drift(
            drift.with_drift_test(baseline.required().compare(current))
        )
        constants = {"threshold": lit(drift.DRIFT_SHARE_THRESHOLD), "reason": lit(None)}
        report = DriftReport(
            *test_results.withColumns(constants)
            .select(*DriftReport._fields)
            .collect()[0]
        )
    files.write_json(processed.sparkSession, verdict_path, report.verdict())
    log.info("drift verdict: %s", report)
    return report


def report_drift(
    spark: SparkSession, processed_path: str, log_path: str, verdict_path: str
) -> DriftReport:
    """Compare the latest 1,000 predictions with the training labels and write the drift result as JSON."""
    return publish_drift_result(
        read_processed(spark, processed_path), ServedLog(spark, log_path), verdict_path
    )


def drift_was_detected(spark: SparkSession, verdict_path: str) -> bool:
    """Return the stored drift flag, or False if the file or flag is missing."""
    return bool((files.read_json(spark, verdict_path) or {}).get("drift_detected"))


def publish_daily_drift_results(
    processed: DataFrame, predictions: DataFrame, verdicts_path: str
) -> DataFrame:
    """Overwrite the daily drift table with one result for each midnight covered by the log."""
    return overwrite_table(
        drift.compute_daily_drift(predictions, drift.build_label_baseline(processed)),
        verdicts_path,
    )


def backfill_verdicts(
    spark: SparkSession, processed_path: str, log_path: str, verdicts_path: str
) -> DataFrame:
    """Backfill the results that the daily drift job would have produced at each midnight covered by the log."""
    predictions = read_as(spark, log_path, "prediction_log")
    return publish_daily_drift_results(
        read_processed(spark, processed_path), predictions, verdicts_path
    )
