"""Throughput, error and latency metrics computed from the service's HTTP call log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from moodmill.functions.columns import finite_or_null, is_finite
from moodmill.functions.http import (
    LATENCY_BOUNDS,
    PREDICT_HANDLER,
    bucket_quantile,
    is_error,
    status_class,
)
from moodmill.functions.times import DAY_S, HOUR_S, floor_time
from moodmill.operators.ordering import SLICE, with_running_totals

BUCKET_COLUMNS = [f"bucket_{i}" for i in range(len(LATENCY_BOUNDS))]


@dataclass(frozen=True)
class SlidingWindows:
    """Start-inclusive windows over ``ts`` that last ``length_s`` seconds and slide every ``step_s`` seconds."""

    length_s: int = 300
    step_s: int = 15

    def __post_init__(self):
        if self.length_s % self.step_s:
            raise ValueError("the length of a window must be a multiple of its step")

    def count(
        self,
        events_df: DataFrame,
        counts: Mapping[str, Column],
        group_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Compute additive aggregates by ``window_start`` and ``group_keys``, omitting empty windows.

        Events are pre-aggregated per step, so only the partial counts are exploded into overlapping windows.
        """
        step = unix_seconds(floor_time(col("ts"), self.step_s)).alias("step")
        step_counts_df = events_df.groupBy(step, *group_keys).agg(
            *(expr.alias(name) for name, expr in counts.items())
        )
        window_starts = sequence(
            col("step") - (self.length_s - self.step_s), col("step"), lit(self.step_s)
        )
        return (
            step_counts_df.withColumn("start", explode(window_starts))
            .groupBy(timestamp_seconds("start").alias("window_start"), *group_keys)
            .agg(*(F.sum(name).alias(name) for name in counts))
        )


DASHBOARD_WINDOWS = SlidingWindows()


def get_prediction_calls(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated calls to the prediction route, with ``call_id``, ``ts`` and the given columns."""
    return (
        log_df.filter(col("handler") == PREDICT_HANDLER)
        .select("call_id", "ts", *columns)
        .distinct()
    )


def outcome_count_exprs() -> dict[str, Column]:
    """Return aggregate expressions for the total and failed call counts."""
    return {"n_requests": F.count("*"), "n_errors": count_if(is_error(col("status")))}


def bucket_count_exprs() -> dict[str, Column]:
    """Return a cumulative count expression for each latency bucket, ignoring non-finite durations."""
    duration = finite_or_null(col("duration_s"))
    return {
        name: count_if(duration <= bound)
        for name, bound in zip(BUCKET_COLUMNS, LATENCY_BOUNDS.values())
    }


def _quantile_columns() -> list[Column]:
    buckets = [col(name) for name in BUCKET_COLUMNS]
    return [
        bucket_quantile(0.5, buckets).alias("p50_s"),
        bucket_quantile(0.95, buckets).alias("p95_s"),
    ]


def get_failed_calls(log_df: DataFrame) -> DataFrame:
    """Return failed prediction calls with their status class and latency."""
    failed_df = get_prediction_calls(
        log_df.filter(is_error(col("status"))), "instance", "status", "duration_s"
    )
    return failed_df.withColumns(
        {
            "status_class": status_class(col("status")),
            "latency_ms": finite_or_null(col("duration_s")) * 1000,
        }
    ).drop("duration_s")


def throughput(
    log_df: DataFrame, windows: SlidingWindows = DASHBOARD_WINDOWS
) -> DataFrame:
    """Compute the count and rate of prediction calls per window and status class."""
    calls_df = get_prediction_calls(log_df, "status").withColumn(
        "status_class", status_class(col("status"))
    )
    counts_df = windows.count(calls_df, {"n_requests": F.count("*")}, ["status_class"])
    return counts_df.withColumn("requests_per_s", col("n_requests") / windows.length_s)


def compute_error_rates(
    log_df: DataFrame, windows: SlidingWindows = DASHBOARD_WINDOWS
) -> DataFrame:
    """Compute the error rate of prediction calls per window."""
    counts_df = windows.count(
        get_prediction_calls(log_df, "status"), outcome_count_exprs()
    )
    return counts_df.withColumn("error_rate", col("n_errors") / col("n_requests"))


def _count_latency_buckets(log_df: DataFrame, windows: SlidingWindows) -> DataFrame:
    return windows.count(
        get_prediction_calls(log_df.filter(is_finite(col("duration_s"))), "duration_s"),
        bucket_count_exprs(),
    )


def compute_latency_histogram(
    log_df: DataFrame, windows: SlidingWindows = DASHBOARD_WINDOWS
) -> DataFrame:
    """Compute a cumulative latency histogram of prediction calls per window, with inclusive upper bounds ``le``."""
    buckets = [
        struct(lit(bound).alias("le"), col(name).alias("n_requests"))
        for bound, name in zip(LATENCY_BOUNDS, BUCKET_COLUMNS)
    ]
    histogram_df = _count_latency_buckets(log_df, windows).select(
        "window_start", inline(array(*buckets))
    )
    return histogram_df.withColumn(
        "requests_per_s", col("n_requests") / windows.length_s
    )


def compute_latency_quantiles(
    log_df: DataFrame, windows: SlidingWindows = DASHBOARD_WINDOWS
) -> DataFrame:
    """Compute p50 and p95 latency per window, interpolated from the histogram buckets."""
    n_requests = col(BUCKET_COLUMNS[-1]).alias("n_requests")
    return _count_latency_buckets(log_df, windows).select(
        "window_start", n_requests, *_quantile_columns()
    )


def window_summaries(
    counts: DataFrame, windows: SlidingWindows = DASHBOARD_WINDOWS
) -> DataFrame:
    """Derive throughput, error rate and latency from windowed :func:`outcome_count_exprs` and :func:`bucket_count_exprs`."""
    return counts.select(
        "window_start",
        "n_requests",
        (col("n_requests") / windows.length_s).alias("requests_per_s"),
        (col("n_errors") / col("n_requests")).alias("error_rate"),
        *_quantile_columns(),
    )


def aggregate_hourly_traffic(calls_df: DataFrame) -> DataFrame:
    """Aggregate call counts, error counts and durations by hour, instance and handler."""
    duration = finite_or_null(col("duration_s"))
    return calls_df.groupBy(
        floor_time(col("ts"), HOUR_S).alias("hour_start"),
        "instance",
        coalesce("handler", lit("unknown")).alias("handler"),
    ).agg(
        *(expr.alias(name) for name, expr in outcome_count_exprs().items()),
        F.sum(duration).alias("total_duration_s"),
        F.max(duration).alias("max_duration_s"),
    )


def detect_incidents(
    log_df: DataFrame,
    windows: SlidingWindows = DASHBOARD_WINDOWS,
    min_error_rate: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Find runs of consecutive windows where the prediction call error rate is at least ``min_error_rate``.

    A single error spike appears in every window that overlaps it, so only longer runs count as incidents.
    """
    is_breach = (
        col("n_errors") * min_error_rate.denominator
        >= col("n_requests") * min_error_rate.numerator
    )
    breaches_df = (
        compute_error_rates(log_df, windows)
        .filter(is_breach)
        .withColumn(SLICE, floor_time(col("window_start"), DAY_S))
    )
    numbered_df = with_running_totals(breaches_df, [], "window_start", {"bad": lit(1)})
    # Gaps and islands: window start minus running count times step is constant across consecutive windows.
    run_id = unix_seconds("window_start") - col("bad_so_far") * windows.step_s
    runs_df = numbered_df.groupBy(run_id.alias("run")).agg(
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.count("*").alias("n_windows"),
        F.max("error_rate").alias("peak_error_rate"),
    )
    return runs_df.filter(col("n_windows") > windows.length_s // windows.step_s).drop(
        "run"
    )
