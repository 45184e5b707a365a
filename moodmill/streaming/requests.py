"""Streaming inference for prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodmill.jobs.monitoring import DriftReport, report_drift
from moodmill.jobs.serving import build_log_entries
from moodmill.models.registry import PRODUCTION, ModelRegistry
from moodmill.operators.requests import STATUS_ACCEPTED, with_status
from moodmill.sources import files
from moodmill.sources.served_log import ServedLog
from moodmill.sources.tables import append_rows, read_table_stream
from moodmill.streaming.runner import (
    DEFAULT_SCHEDULE,
    StreamSchedule,
    append_batch,
    run_deduplicated_batches,
)


def answer_requests(
    registry: ModelRegistry,
    requests_path: str,
    log_path: str,
    rejects_path: str,
    progress_path: str,
    model_name: str = "linear",
    stage: str = PRODUCTION,
    schedule: StreamSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Classify and log each request once, route null or blank texts to ``rejects_path``, and return the served log.

    This is the same log that ``serve`` writes and the drift check reads. IDs continue from its maximum ID, in batch
    order and then by ``request_id`` within a batch. The model version is pinned when the stream first starts.
    """
    spark = registry.spark
    version = registry.pin(model_name, progress_path, stage)
    model, served_log, claim_path = (
        registry.load(version),
        ServedLog(spark, log_path),
        f"{progress_path}/claimed-ids.json",
    )
    last_id = served_log.last_id()

    def process_batch(requests_df: DataFrame, batch_id: int) -> None:
        nonlocal last_id
        is_accepted = col("status") == STATUS_ACCEPTED
        accepted_df, id_offset = (
            requests_df.filter(is_accepted).select("request_id", "ts", "text"),
            last_id,
        )
        # Each batch records its ID offset before appending, so that a replay writes only the missing rows.
        id_claim, logged_df = files.read_json(spark, claim_path), None
        if id_claim and id_claim["batch"] == batch_id:
            logged_df = served_log.read().filter(col("id") > id_claim["after"])
            if logged_df.join(accepted_df, "request_id", "left_anti").isEmpty():
                id_offset = id_claim["after"]
            else:
                # Another job has allocated IDs since the stream stopped, so number the missing rows after those.
                accepted_df = accepted_df.join(
                    logged_df.filter(col("id") <= last_id), "request_id", "left_anti"
                )
        else:
            files.write_json(spark, claim_path, {"batch": batch_id, "after": id_offset})
        entries_df = build_log_entries(
            model, version.model_version, accepted_df, id_offset
        )
        append_rows(
            (
                entries_df
                if logged_df is None
                else entries_df.join(logged_df, "request_id", "left_anti")
            ),
            log_path,
        )
        append_batch(
            requests_df.filter(~is_accepted).drop("text"), rejects_path, batch_id
        )
        last_id = id_offset + accepted_df.count()

    stream_df = with_status(
        read_table_stream(
            spark, requests_path, "predict_requests", schedule.batch_limit
        )
    )
    run_deduplicated_batches(
        stream_df, "request_id", process_batch, progress_path, schedule
    )
    return served_log.read()


def serve_and_check_drift(
    registry: ModelRegistry,
    requests_path: str,
    processed_path: str,
    log_path: str,
    verdict_path: str,
    rejects_path: str,
    progress_path: str,
    model_name: str = "encoder",
    stage: str = PRODUCTION,
    schedule: StreamSchedule = DEFAULT_SCHEDULE,
) -> DriftReport:
    """Serve incoming requests according to ``schedule``, then write the drift verdict for the updated log."""
    answer_requests(
        registry,
        requests_path,
        log_path,
        rejects_path,
        progress_path,
        model_name,
        stage,
        schedule,
    )
    return report_drift(registry.spark, processed_path, log_path, verdict_path)
