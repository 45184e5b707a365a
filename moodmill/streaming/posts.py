"""Streaming jobs over the topic of labelled posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moodmill.functions.metrics import accuracy, macro_f1, n_correct
from moodmill.functions.times import HOUR_S, floor_time
from moodmill.models.registry import ModelRegistry
from moodmill.operators.corpus import deduplicate_with_counts, filter_known_classes
from moodmill.operators.messages import extract_valid_posts
from moodmill.sources.keyed_table import KeyedTable
from moodmill.sources.tables import read_or_empty, repartition_if_needed
from moodmill.sources.topics import open_topic
from moodmill.streaming.runner import (
    DEFAULT_SCHEDULE,
    IncrementalReport,
    StreamSchedule,
    run_foreach_batch,
    run_stream,
)

_CONFUSION_SCHEMA = "hour_start timestamp, label int, prediction int, n bigint"
_CONFUSION_KEY = ("hour_start", "label", "prediction")
_QUALITY_SCHEMA = "hour_start timestamp, n_posts bigint, n_correct bigint, accuracy double, macro_f1 double"


def ingest_posts(
    spark: SparkSession,
    topic: str,
    streamed_path: str,
    progress_path: str,
    schedule: StreamSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Decode and clean the topic's messages, append the valid posts to the streamed table, and return that table."""
    posts = extract_valid_posts(
        open_topic(topic).stream(spark, schedule.batch_limit)
    ).select("text", "label")
    run_stream(
        posts,
        lambda writer: writer.format("parquet").option("path", streamed_path),
        progress_path,
        schedule,
    )
    return read_or_empty(spark, streamed_path, "text string, label int")


def track_model_quality(
    registry: ModelRegistry,
    topic: str,
    output_path: str,
    progress_path: str,
    model_name: str = "linear",
    schedule: StreamSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Classify labelled posts as they arrive, and maintain the serving model's hourly accuracy and macro-F1."""
    spark = registry.spark
    model = registry.load(registry.pin(model_name, progress_path))
    aggregations = (
        F.sum("n").alias("n_posts"),
        n_correct("n"),
        accuracy("n"),
        macro_f1("n"),
    )
    hourly_metrics = IncrementalReport(
        KeyedTable(
            spark,
            f"{output_path}/confusion",
            _CONFUSION_SCHEMA,
            _CONFUSION_KEY,
            by_day="hour_start",
        ),
        KeyedTable(
            spark,
            f"{output_path}/hours",
            _QUALITY_SCHEMA,
            ["hour_start"],
            by_day="hour_start",
        ),
        lambda confusion_counts: confusion_counts.groupBy("hour_start").agg(
            *aggregations
        ),
    )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        posts = filter_known_classes(
            extract_valid_posts(repartition_if_needed(messages))
        )
        hour_start = floor_time(col("msg_ts"), HOUR_S).alias("hour_start")
        predictions = model.classify(
            deduplicate_with_counts(posts.select(hour_start, "label", "text"))
        )
        grouped_predictions = predictions.groupBy(
            "hour_start", "label", col("label_id").alias("prediction")
        )
        hourly_metrics.add(
            grouped_predictions.agg(F.sum("copies").alias("n")), batch_id
        )

    run_foreach_batch(
        open_topic(topic).stream(spark, schedule.batch_limit),
        process_batch,
        progress_path,
        schedule,
    )
    return hourly_metrics.report.read()
