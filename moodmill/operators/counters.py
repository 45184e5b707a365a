"""Rates, totals and outages computed from counters sampled from the service's replicas.

Each series is partitioned into hourly slices, so that long or high-volume series are spread across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    inline_outer,
    lag,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from moodmill.functions.columns import ceil_to_multiple, is_finite, global_sum
from moodmill.functions.http import LATENCY_BOUNDS, PREDICT_HANDLER, bucket_quantile
from moodmill.functions.times import HOUR_S, MICROS, floor_time, seconds_between
from moodmill.operators.ordering import SLICE, with_running_totals, with_previous

COUNTER_KEY = ("metric", "handler", "status", "le", "label")
SERIES_KEY = ("instance", *COUNTER_KEY)

# The metrics that the service exposes.
UP_METRIC = "up"
REQUESTS_METRIC = "http_requests_total"
DURATION_BUCKETS_METRIC = "http_request_duration_seconds_bucket"
PREDICTIONS_METRIC = "predictions_by_label_total"


def with_hour_slices(samples: DataFrame) -> DataFrame:
    return samples.withColumn(SLICE, floor_time(col("ts"), HOUR_S))


def counter_samples(samples: DataFrame) -> DataFrame:
    """Select counter samples with a finite reading and add their hourly slice."""
    valid_samples = samples.filter(
        (col("metric") != UP_METRIC) & is_finite(col("reading"))
    )
    return with_hour_slices(valid_samples.select(*SERIES_KEY, "ts", "reading"))


def increases(samples: DataFrame) -> DataFrame:
    """Compute each counter's increase since its previous sample, treating a decrease as a reset to zero."""
    lagged_df = with_previous(
        counter_samples(samples).distinct(), SERIES_KEY, "ts", ["reading"]
    )
    reading = col("reading")
    prev_reading = col("previous.reading")
    return lagged_df.filter(col("previous").isNotNull()).select(
        *SERIES_KEY,
        "ts",
        when(reading < prev_reading, reading)
        .otherwise(reading - prev_reading)
        .alias("increase"),
        (reading < prev_reading).alias("was_reset"),
        seconds_between(col("previous.ts"), col("ts")).alias("gap_s"),
    )


def hourly_summaries(samples: DataFrame) -> DataFrame:
    """Aggregate :func:`counter_samples` into first and last readings and reset counts per series and hour.

    ``wiped`` is the sum of the readings just before each reset.
    """
    prev_reading = lag("reading").over(
        Window.partitionBy(*SERIES_KEY, SLICE).orderBy("ts")
    )
    return (
        samples.distinct()
        .withColumn("lost", when(col("reading") < prev_reading, prev_reading))
        .groupBy(*SERIES_KEY, SLICE)
        .agg(
            min_by("reading", "ts").alias("first_reading"),
            max_by("reading", "ts").alias("last_reading"),
            count("lost").alias("n_resets"),
            coalesce(F.sum("lost"), lit(0.0)).alias("wiped"),
        )
    )


def series_counts(summaries: DataFrame) -> DataFrame:
    """Roll up each series' hourly summaries into ``last_reading``, ``n_resets`` and a reset-adjusted ``total``."""
    prev_reading = lag("last_reading").over(
        Window.partitionBy(*SERIES_KEY).orderBy(SLICE)
    )
    latest_reading = max_by("last_reading", SLICE)
    return (
        summaries.withColumn(
            "lost", when(col("first_reading") < prev_reading, prev_reading)
        )
        .groupBy(*SERIES_KEY)
        .agg(
            latest_reading.alias("last_reading"),
            (F.sum("n_resets") + count("lost")).alias("n_resets"),
            (latest_reading + F.sum(col("wiped") + coalesce("lost", lit(0.0)))).alias(
                "total"
            ),
        )
    )


def counter_total_deltas(
    old_summaries: DataFrame, new_summaries: DataFrame
) -> DataFrame:
    """Compute the change in each counter's totals across replicas when some series' hourly summaries are replaced."""
    sign = col("sign")
    new_counts = series_counts(new_summaries).withColumn("sign", lit(1))
    old_counts = series_counts(old_summaries).withColumn("sign", lit(-1))
    deltas = (F.sum(sign * col(name)).alias(name) for name in ("n_resets", "total"))
    return (
        new_counts.union(old_counts)
        .groupBy(*COUNTER_KEY)
        .agg(F.sum(sign).alias("n_instances"), *deltas)
    )


def prediction_totals(samples: DataFrame) -> DataFrame:
    """Compute prediction totals per class, both from the latest readings and adjusted for counter resets."""
    series = series_counts(
        hourly_summaries(
            counter_samples(samples).filter(col("metric") == PREDICTIONS_METRIC)
        )
    )
    class_totals = series.groupBy("label").agg(
        count("*").alias("n_series"),
        F.sum("n_resets").alias("n_resets"),
        F.sum("last_reading").alias("latest_sum"),
        F.sum("total").alias("corrected_total"),
    )
    return class_totals.withColumn(
        "share",
        try_divide("corrected_total", global_sum(class_totals, "corrected_total")),
    )


def latest_readings(samples: DataFrame) -> DataFrame:
    """Return each series' latest finite reading, flagged as stale if a newer sample lacks one. Supports streaming."""
    valid_ts = when(is_finite(col("reading")), col("ts"))
    return samples.groupBy(*SERIES_KEY).agg(
        F.max("ts").alias("last_ts"),
        (~F.max(valid_ts).eqNullSafe(F.max("ts"))).alias("is_stale"),
        max_by("reading", valid_ts).alias("reading"),
        F.max(valid_ts).alias("reading_ts"),
    )


def find_outages(samples: DataFrame) -> DataFrame:
    """Find runs of consecutive failed health checks per replica, with the recovery time of each."""
    checks = (
        samples.filter(
            (col("metric") == UP_METRIC)
            & ((col("reading") == 0) | (col("reading") == 1))
        )
        .groupBy("instance", "ts")
        .agg(F.min("reading").cast("long").alias("is_up"))
    )
    cumulative_df = with_running_totals(
        with_hour_slices(checks), ["instance"], "ts", {"ups": col("is_up")}
    )
    # Gaps and islands: an outage's failed checks and its recovery check share the same count of prior successes.
    prior_successes = col("ups_so_far") - col("is_up")
    down_at = when(col("is_up") == 0, col("ts"))
    runs = cumulative_df.groupBy("instance", prior_successes.alias("run")).agg(
        F.min(down_at).alias("down_from"),
        F.max(down_at).alias("last_down"),
        count(down_at).alias("n_checks"),
        F.max(when(col("is_up") == 1, col("ts"))).alias("recovered_at"),
    )
    duration_s = seconds_between(col("down_from"), col("recovered_at"))
    return (
        runs.filter(col("n_checks") > 0).withColumn("outage_s", duration_s).drop("run")
    )


def _panel_point(panel: str, series: Column | str, value: Column) -> Column:
    return struct(
        lit(panel).alias("panel"), lit(series).alias("series"), value.alias("value")
    )


def _sum_active_per_step(
    df: DataFrame, value_col: str, end_us: Column, step_s: int
) -> DataFrame:
    """Sum ``value_col`` per ``metric``, ``series`` and step over rows active from ``ts`` to ``end_us`` (exclusive).

    Rows with the same first and last step are pre-aggregated before being exploded into one row per step.
    """
    step_us = step_s * MICROS
    first_step = ceil_to_multiple(unix_micros("ts"), step_us)
    last_step = ceil_to_multiple(end_us, step_us) - step_us
    intervals = (
        df.filter(first_step <= last_step)
        .groupBy("metric", "series", first_step.alias("first"), last_step.alias("last"))
        .agg(F.sum(value_col).alias("amount"))
    )
    return (
        intervals.withColumn("step", explode(sequence("first", "last", lit(step_us))))
        .groupBy(timestamp_micros("step").alias("eval_ts"), "metric", "series")
        .agg(F.sum("amount").alias("amount"))
    )


def _rate_panels(samples: DataFrame, range_s: int, step_s: int) -> DataFrame:
    """Compute the throughput, error rate and latency panels from counter increases on the prediction endpoint."""
    is_request = col("metric") == REQUESTS_METRIC
    amount = col("amount")
    is_bucket = (col("metric") == DURATION_BUCKETS_METRIC) & col("le").isin(
        *LATENCY_BOUNDS
    )
    deltas = increases(
        samples.filter((col("handler") == PREDICT_HANDLER) & (is_request | is_bucket))
    )
    deltas = deltas.withColumn(
        "series", when(is_request, col("status")).otherwise(col("le"))
    )
    step_totals = _sum_active_per_step(
        deltas, "increase", unix_micros("ts") + range_s * MICROS, step_s
    )

    def sum_if(condition: Column) -> Column:
        return F.sum(when(condition, amount).otherwise(0.0))

    buckets = [
        sum_if(~is_request & (col("series") == bound)) for bound in LATENCY_BOUNDS
    ]
    throughput_points = collect_list(
        when(is_request, _panel_point("throughput", col("series"), amount / range_s))
    )
    summary_points = array(
        _panel_point(
            "error_rate",
            "all",
            try_divide(
                sum_if(is_request & ~col("series").like("2__")), sum_if(is_request)
            ),
        ),
        _panel_point("latency", "p50", bucket_quantile(0.5, buckets)),
        _panel_point("latency", "p95", bucket_quantile(0.95, buckets)),
    )
    points = step_totals.groupBy("eval_ts").agg(
        concat(throughput_points, summary_points).alias("points")
    )
    return points.select("eval_ts", inline_outer("points")).filter(
        col("value").isNotNull()
    )


def _reading_panels(samples: DataFrame, range_s: int, step_s: int) -> DataFrame:
    """Compute the prediction and availability panels, forward-filling up to ``range_s`` or the next sample."""
    panel_samples = (
        samples.filter(col("metric").isin(PREDICTIONS_METRIC, UP_METRIC))
        .select(*SERIES_KEY, "ts", "reading")
        .distinct()
    )
    # Negate the timestamps to reverse the sort order, so that the previous row is the next sample.
    reversed_df = with_hour_slices(panel_samples).withColumns(
        {"age": -unix_micros("ts"), SLICE: -unix_micros(SLICE)}
    )
    is_up_metric = col("metric") == UP_METRIC
    amount = col("amount")
    readings = (
        with_previous(reversed_df, SERIES_KEY, "age", ["ts", "reading"])
        .filter(is_finite(col("reading")))
        .withColumn(
            "series", when(is_up_metric, col("instance")).otherwise(col("label"))
        )
    )
    end_us = least(unix_micros("ts") + range_s * MICROS, -col("previous.age"))
    points = when(
        is_up_metric, array(_panel_point("up", col("series"), amount))
    ).otherwise(
        array(
            _panel_point("predictions", col("series"), amount),
            _panel_point("predictions_total", "all", amount),
        )
    )
    return (
        _sum_active_per_step(readings, "reading", end_us, step_s)
        .select("eval_ts", inline(points))
        .groupBy("eval_ts", "panel", "series")
        .agg(F.sum("value").alias("value"))
    )


def dashboard_panels(
    samples: DataFrame, range_s: int = 300, step_s: int = 15
) -> DataFrame:
    """Evaluate all dashboard panels at each multiple of ``step_s``, with a lookback window of ``range_s`` seconds."""
    return _rate_panels(samples, range_s, step_s).unionByName(
        _reading_panels(samples, range_s, step_s)
    )
