"""Streaming jobs over the counter metrics sampled from the service's replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.functions.times import DAY_S, floor_time
from moodmill.operators import counters
from moodmill.operators.counters import COUNTER_KEY, SERIES_KEY
from moodmill.operators.ordering import SLICE
from moodmill.sources.keyed_table import KeyedTable
from moodmill.sources.periods import HourlyPartitionedTable, get_distinct_periods
from moodmill.sources.scratch import checkpoint_dataframe
from moodmill.sources.tables import SCHEMAS, read_table_stream
from moodmill.streaming.runner import (
    DEFAULT_SCHEDULE,
    StreamSchedule,
    run_foreach_batch,
)

_COUNTER_COLUMNS = ", ".join(f"{name} string" for name in COUNTER_KEY)
_READING_SCHEMA = f"instance string, {_COUNTER_COLUMNS}, last_ts timestamp, is_stale boolean, reading double, reading_ts timestamp"
_HOUR_SCHEMA = (
    f"instance string, {_COUNTER_COLUMNS}, {SLICE} timestamp, first_reading double, last_reading double, "
    "n_resets bigint, wiped double"
)
_TOTAL_SCHEMA = f"{_COUNTER_COLUMNS}, n_instances bigint, n_resets bigint, total double"


def keep_latest_readings(
    spark: SparkSession,
    samples_path: str,
    table_path: str,
    progress_path: str,
    schedule: StreamSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Upsert the latest reading of each series; a late-arriving sample never overwrites a newer one."""
    table = KeyedTable(spark, table_path, _READING_SCHEMA, SERIES_KEY)
    samples = read_table_stream(
        spark, samples_path, "metric_samples", schedule.batch_limit
    )
    run_foreach_batch(
        counters.latest_readings(samples), table.upsert, progress_path, schedule
    )
    return table.read()


def keep_counter_totals(
    spark: SparkSession,
    samples_path: str,
    output_path: str,
    progress_path: str,
    schedule: StreamSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Maintain each counter's total across all replicas and restarts, and return the totals.

    A late-arriving sample can reveal a counter reset between two existing samples, so exact totals need the full
    history. It is stored in Parquet rather than in streaming state: samples are partitioned by hour, and hourly
    summaries by day. Each micro-batch recomputes the summaries of the affected hours and adds the delta to the totals.
    Beyond those hours it reads only an index of each replica's active days, and the summaries for the days on which
    its replicas were active. A replayed batch appends its samples twice, which is safe because duplicates count once.
    """
    history_table = HourlyPartitionedTable(
        spark, f"{output_path}/samples", SCHEMAS["metric_samples"]
    )
    replica_days_table = KeyedTable(
        spark,
        f"{output_path}/replicas",
        "instance string, day timestamp",
        ["instance", "day"],
    )
    hourly_table = KeyedTable(
        spark, f"{output_path}/hours", _HOUR_SCHEMA, [*SERIES_KEY, SLICE], by_day=SLICE
    )
    totals_table = KeyedTable(
        spark, f"{output_path}/totals", _TOTAL_SCHEMA, COUNTER_KEY, max_changes=0
    )

    def process_batch(samples: DataFrame, batch_id: int) -> None:
        history_table.append(samples.drop(SLICE).distinct())
        affected_keys = samples.select(*hourly_table.key).distinct()
        affected_samples = counters.counter_samples(
            history_table.hours_of(samples)
        ).join(affected_keys, list(hourly_table.key), "left_semi")
        new_summaries = checkpoint_dataframe(
            counters.hourly_summaries(affected_samples)
        )

        batch_replica_days = new_summaries.select(
            "instance", floor_time(col(SLICE), DAY_S).alias("day")
        ).distinct()
        known_replica_days = checkpoint_dataframe(
            replica_days_table.matching(batch_replica_days, ["instance"])
        )
        if not (
            new_replica_days := batch_replica_days.subtract(known_replica_days)
        ).isEmpty():
            replica_days_table.upsert(new_replica_days, batch_id)
        old_summaries = hourly_table.read(
            get_distinct_periods(known_replica_days, "day", DAY_S)
        ).join(new_summaries, list(SERIES_KEY), "left_semi")
        # Commit the totals first: a replayed batch needs the old summaries if it has to recompute the delta.
        totals_table.add(
            checkpoint_dataframe(
                counters.counter_total_deltas(
                    old_summaries, hourly_table.overlay(old_summaries, new_summaries)
                )
            ),
            batch_id,
        )
        hourly_table.upsert(new_summaries, batch_id)

    stream = counters.counter_samples(
        read_table_stream(spark, samples_path, "metric_samples", schedule.batch_limit)
    )
    run_foreach_batch(stream, process_batch, progress_path, schedule)
    return totals_table.read()
