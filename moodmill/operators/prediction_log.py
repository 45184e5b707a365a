"""Service and model metrics computed from the prediction log."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    max_by,
    min_by,
    percentile_approx,
    try_divide,
    unix_date,
    when,
)

from moodmill.functions.columns import (
    finite_or_null,
    is_finite,
    evaluate_once,
    global_sum,
)
from moodmill.functions.labels import CLASS_IDS, argmax, is_class_id
from moodmill.functions.text import text_hash
from moodmill.functions.times import parse_rfc3339, utc_date
from moodmill.operators.bounded import coalesce_scan
from moodmill.operators.ordering import (
    SLICE,
    percentile,
    compute_slice_boundaries,
    with_running_totals,
    with_slices,
)
from moodmill.operators.sketches import distinct_sketch, estimate_frequent_items

# Number of most recent predictions used by the drift test.
DRIFT_WINDOW = 1000


def parse_log_timestamps(log_df: DataFrame) -> DataFrame:
    """Parse ``ts`` as a timestamp, drop rows that fail to parse, and add the UTC date as ``log_day``."""
    parsed_df = log_df.withColumn("ts", evaluate_once(parse_rfc3339(col("ts"))))
    return parsed_df.filter(col("ts").isNotNull()).withColumn(
        "log_day", utc_date(col("ts"))
    )


def count_by_label(log_df: DataFrame, **conditions: Column) -> DataFrame:
    """Return each label's prediction count, count per condition and max id. Also supports streaming input."""
    label = coalesce("label", lit("unknown")).alias("label")
    conditional_counts = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return log_df.groupBy(label).agg(
        count("*").alias("n_predictions"),
        *conditional_counts,
        F.max("id").alias("last_id"),
    )


def compute_label_distribution(log_df: DataFrame) -> DataFrame:
    """Return each label's prediction count, the overall total and the label's share of that total."""
    counts_df = count_by_label(log_df)
    total = global_sum(counts_df, "n_predictions")
    return counts_df.select(
        "label",
        "n_predictions",
        total.alias("total_predictions"),
        (col("n_predictions") / total).alias("share"),
    )


def compute_daily_accuracy(log_df: DataFrame, raw_posts_df: DataFrame) -> DataFrame:
    """Compute daily accuracy over predictions whose text hash matches a labelled post.

    Both sides are pre-aggregated by hash, so heavily duplicated texts cannot skew the join.
    """
    label_counts = array(
        *(count_if(col("label") == class_id) for class_id in CLASS_IDS)
    )
    ground_truth_df = (
        raw_posts_df.filter(col("text").isNotNull() & is_class_id(col("label")))
        .groupBy(text_hash(col("text")).alias("text_hash"))
        .agg(argmax(label_counts).alias("true_class"))
    )
    counts_df = (
        parse_log_timestamps(log_df.filter(col("label_id").isNotNull()))
        .groupBy("text_hash", "log_day", "label_id")
        .count()
    )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    daily_df = (
        counts_df.join(ground_truth_df, "text_hash", "left")
        .groupBy("log_day")
        .agg(
            F.sum("count").alias("n_predictions"),
            sum_counts_if(col("true_class").isNotNull()).alias("n_matched"),
            sum_counts_if(col("true_class") == col("label_id")).alias("n_correct"),
        )
    )
    return daily_df.withColumn("accuracy", try_divide("n_correct", "n_matched"))


def find_prediction_flips(log_df: DataFrame) -> DataFrame:
    """Find texts with more than one predicted class and count how often the prediction changed.

    Each text's history is aggregated by id slice and class; flips across slice boundaries are added afterwards.
    """
    predictions_df = with_slices(
        log_df.dropna(subset=["text_hash", "label_id"]),
        "id",
        compute_slice_boundaries(log_df, "id"),
    )
    label = col("label_id")
    prev_label = col("before")
    slice_stats_df = (
        predictions_df.withColumn(
            "before",
            lag(label).over(Window.partitionBy("text_hash", SLICE).orderBy("id")),
        )
        .groupBy("text_hash", SLICE, "label_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(label != prev_label).alias("n_inner_flips"),
            F.max(when(label != prev_label, col("id"))).alias("inner_flip_id"),
            F.max(when(prev_label.isNull(), col("id"))).alias("opening_id"),
            F.max("id").alias("last_id"),
        )
    )
    text_window = Window.partitionBy("text_hash")
    prev_slice_label = max_by(label, "last_id").over(
        text_window.orderBy(SLICE).rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        slice_stats_df.withColumn(
            "is_mixed", F.min(label).over(text_window) < F.max(label).over(text_window)
        )
        .filter("is_mixed")
        .withColumn("flip_id", when(label != prev_slice_label, col("opening_id")))
        .groupBy("text_hash")
        .agg(
            F.sum("n_rows").alias("n_predictions"),
            count_distinct(label).cast("int").alias("n_classes"),
            (F.sum("n_inner_flips") + count("flip_id")).alias("n_flips"),
            min_by(label, "opening_id").alias("first_label_id"),
            max_by(label, "last_id").alias("last_label_id"),
            F.max(greatest("inner_flip_id", "flip_id")).alias("last_flip_id"),
        )
    )


def compute_latency_by_version(
    log_df: DataFrame, promotion_times: Mapping[int, datetime]
) -> DataFrame:
    """Compute exact latency statistics per model version, using the highest version promoted as of each row's ``ts``."""
    version_cases = [
        when(col("ts") >= lit(promotion_times[v]), v)
        for v in sorted(promotion_times, reverse=True)
    ]
    latency = finite_or_null(col("latency_ms")).alias("latency")
    counts_df = (
        parse_log_timestamps(log_df)
        .groupBy(coalesce(*version_cases, lit(0)).alias("model_version"), latency)
        .count()
    )

    n_timed = when(col("latency").isNotNull(), col("count")).otherwise(0)
    sliced_df = with_slices(
        counts_df,
        "latency",
        compute_slice_boundaries(log_df.select(latency), "latency"),
    )
    return (
        with_running_totals(sliced_df, ["model_version"], "latency", {"n": n_timed})
        .groupBy("model_version")
        .agg(
            F.sum("count").alias("n_predictions"),
            F.sum(n_timed).alias("n_timed"),
            try_divide(F.sum(col("latency") * col("count")), F.sum(n_timed)).alias(
                "mean_ms"
            ),
            percentile("latency", 50).alias("p50_ms"),
            percentile("latency", 95).alias("p95_ms"),
        )
    )


def estimate_latency_percentiles(log_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate latency percentiles per day and class, with a relative rank error of at most ``1 / accuracy``."""
    valid_df = parse_log_timestamps(
        log_df.filter(col("label_id").isNotNull() & is_finite(col("latency_ms")))
    )
    percentiles = percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        coalesce_scan(valid_df)
        .groupBy("log_day", "label_id")
        .agg(
            count("*").alias("n_timed"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
            ),
        )
    )


def estimate_distinct_texts(log_df: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct text counts from one HyperLogLog sketch per day."""
    daily_df = (
        parse_log_timestamps(log_df.filter(col("text_hash").isNotNull()))
        .groupBy("log_day")
        .agg(
            count("*").alias("n_predictions"),
            distinct_sketch(col("text_hash")).alias("sketch"),
        )
    )
    date_window = Window.orderBy(unix_date("log_day"))

    def estimate_distinct_since(day_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(date_window.rangeBetween(day_offset, 0))
        )

    return daily_df.select(
        "log_day",
        "n_predictions",
        hll_sketch_estimate("sketch").alias("distinct_day"),
        estimate_distinct_since(-6).alias("distinct_week"),
        estimate_distinct_since(Window.unboundedPreceding).alias("distinct_to_date"),
    )


def find_frequent_texts(log_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find frequent text hashes in one pass: all with at least ``min_share`` of the rows, and none below half that."""
    capacity = math.ceil(8 / min_share)
    estimates_df = estimate_frequent_items(
        log_df.select("text_hash").dropna(), capacity
    )
    top_items_df = estimates_df.orderBy(desc("estimate"), "item").limit(capacity)
    return (
        top_items_df.withColumn("n_total", F.max("estimate").over(Window.partitionBy()))
        .filter(
            col("item").isNotNull()
            & (col("estimate") >= col("n_total") * (0.75 * min_share))
        )
        .toDF("text_hash", "n_estimated", "n_total")
    )
