"""Helpers for starting, triggering and stopping streaming queries."""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodmill.session import default_settings
from moodmill.sources.keyed_table import KeyedTable
from moodmill.sources.periods import HourlyPartitionedTable
from moodmill.sources.scratch import checkpoint_dataframe
from moodmill.sources.tables import overwrite_table

# State can grow with the number of series, so store it off-heap in RocksDB unless the session overrides this.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_POLL_S = 0.05


@dataclass(frozen=True)
class StreamSchedule:
    """Trigger settings and stop conditions for a streaming query.

    A micro-batch is triggered every ``interval_s`` seconds; with None, the query processes available data and stops.
    It also stops after ``time_limit_s`` seconds, if set, or after one batch if ``single_batch`` is true.
    ``batch_limit`` is the maximum number of files or Kafka records per batch.
    """

    interval_s: float | None = 30
    time_limit_s: float | None = 300
    single_batch: bool = False
    batch_limit: int | None = None


DEFAULT_SCHEDULE = StreamSchedule()
# Processes a file backlog in bounded batches, so that a failure loses only the current batch's work.
AVAILABLE_NOW_SCHEDULE = StreamSchedule(
    interval_s=None, time_limit_s=None, batch_limit=10_000
)


def _await_termination_or_limit(
    query: StreamingQuery, schedule: StreamSchedule
) -> None:
    """Block until the query terminates or reaches a limit. An in-flight batch is allowed to finish."""

    def get_last_batch_id() -> int | None:
        return progress.batchId if (progress := query.lastProgress) else None

    deadline = time.monotonic() + (
        math.inf if schedule.time_limit_s is None else schedule.time_limit_s
    )
    while time.monotonic() < deadline:
        if query.awaitTermination(_POLL_S) or (
            schedule.single_batch and get_last_batch_id() is not None
        ):
            return
    completed_id = get_last_batch_id()
    while (
        query.status["isTriggerActive"]
        and get_last_batch_id() == completed_id
        and not query.awaitTermination(_POLL_S)
    ):
        pass


def run_stream(
    stream_df: DataFrame,
    sink: Callable[[DataStreamWriter], DataStreamWriter],
    progress_path: str,
    schedule: StreamSchedule,
) -> None:
    """Write a stream to a sink according to ``schedule``, always stopping the query on exit."""
    writer = sink(stream_df.writeStream).option("checkpointLocation", progress_path)
    if schedule.interval_s is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(schedule.interval_s * 1000)} milliseconds"
        )
    with default_settings(stream_df.sparkSession, _STREAM_SETTINGS):
        query = writer.start()
    try:
        _await_termination_or_limit(query, schedule)
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    progress_path: str,
    schedule: StreamSchedule,
) -> None:
    """Call ``handler`` with the new or updated rows and the batch ID of each non-empty micro-batch.

    A batch may be replayed after a failure, so ``handler`` must be idempotent per batch ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # count() consumes the whole batch, which stateful operators require even if the handler skips a replay.
        batch_df.persist()
        try:
            if batch_df.count():
                handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    run_stream(
        stream_df,
        lambda writer: writer.outputMode("update").foreachBatch(process_batch),
        progress_path,
        schedule,
    )


def run_deduplicated_batches(
    stream_df: DataFrame,
    key: str,
    handler: Callable[[DataFrame, int], None],
    progress_path: str,
    schedule: StreamSchedule,
) -> None:
    """Like :func:`run_foreach_batch`, but deduplicate on the integer column ``key`` within and across batches.

    Duplicates share the same ``ts``, so seen keys are stored in Parquet partitioned by event hour, and each batch
    reads only the partitions it touches. This handles arbitrarily late rows and needs no streaming state.
    """
    seen_keys = HourlyPartitionedTable(
        stream_df.sparkSession, f"{progress_path}/seen", f"{key} bigint, batch bigint"
    )

    def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        prior_keys_df = seen_keys.hours_of(batch_df).filter(col("batch") < batch_id)
        new_df = checkpoint_dataframe(
            batch_df.dropDuplicates([key]).join(prior_keys_df, key, "left_anti")
        )
        if not new_df.isEmpty():
            seen_keys.append(
                new_df.select(key, "ts", lit(batch_id).cast("bigint").alias("batch"))
            )
            handler(new_df, batch_id)

    run_foreach_batch(stream_df, process_new_rows, progress_path, schedule)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append to a Parquet table partitioned by batch ID, so that a replay overwrites only its own partition."""
    overwrite_table(df, f"{path}/batch={batch_id}")


@dataclass(frozen=True)
class IncrementalReport:
    """A report derived from running counts that each batch increments, no matter how late its events arrive.

    ``summarize`` computes report rows from all the counts for their keys. Only the rows affected by a batch
    are recomputed, and no streaming state is used.
    """

    counts: KeyedTable
    report: KeyedTable
    summarize: Callable[[DataFrame], DataFrame]

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        deltas_df = checkpoint_dataframe(deltas_df)
        self.counts.add(deltas_df, batch_id)
        self.report.upsert(
            checkpoint_dataframe(
                self.summarize(self.counts.matching(deltas_df, self.report.key))
            ),
            batch_id,
        )
