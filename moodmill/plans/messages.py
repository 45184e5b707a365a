"""Plans for publishing, consuming and auditing the labelled posts topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from moodmill.jobs.messages import publish_posts, quarantine_records
from moodmill.operators import messages
from moodmill.operators.corpus import MIN_TEXT_LENGTH
from moodmill.sources.scratch import new_scratch_path
from moodmill.sources.tables import read_table, repartition_if_needed, table_path
from moodmill.sources.topics import open_topic
from moodmill.streaming.posts import ingest_posts
from moodmill.streaming.runner import AVAILABLE_NOW_SCHEDULE, StreamSchedule


def _publish_corpus(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Publish the raw corpus to a new topic and return the topic path and its decoded messages."""
    topic_path = new_scratch_path(spark, "topic")
    publish_posts(
        spark,
        table_path(data_dir, "raw_posts"),
        topic_path,
        new_scratch_path(spark, "unlabelled"),
    )
    return topic_path, messages.decode_records(
        open_topic(topic_path).read(spark), "bigint"
    ).select("text", "label")


def publish_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every labelled raw post, and return the text and label decoded from each message."""
    return _publish_corpus(spark, data_dir)[1]


def stream_ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion on all available topic records and return the output table."""
    topic_path = table_path(data_dir, "post_messages")
    return ingest_posts(
        spark,
        topic_path,
        new_scratch_path(spark, "streamed"),
        new_scratch_path(spark, "progress"),
        AVAILABLE_NOW_SCHEDULE,
    )


def replay_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the corpus, ingest it with a restart after the first micro-batch, and reconcile counts per label."""
    topic_path, published = _publish_corpus(spark, data_dir)
    output_path = new_scratch_path(spark, "streamed")
    checkpoint_path = new_scratch_path(spark, "progress")
    ingest_posts(
        spark,
        topic_path,
        output_path,
        checkpoint_path,
        StreamSchedule(single_batch=True, batch_limit=1),
    )
    ingested = ingest_posts(
        spark, topic_path, output_path, checkpoint_path, AVAILABLE_NOW_SCHEDULE
    )

    length = col("length")
    ingested_lengths = ingested.select(
        col("label").cast("long"), F.length("text").alias("length")
    )
    return (
        published.select("label")
        .unionByName(ingested_lengths, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            count_if(length.isNull()).alias("n_published"),
            count(length).alias("n_streamed"),
            count_if(length < MIN_TEXT_LENGTH).alias("n_short"),
            coalesce(F.sum(length), lit(0)).alias("total_chars"),
        )
    )


def decode_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every decoded topic record with its validation status, quarantining those that are not ``ok``."""
    decoded = quarantine_records(
        spark,
        table_path(data_dir, "post_messages"),
        new_scratch_path(spark, "quarantine"),
    )
    return decoded.select("msg_partition", "msg_offset", "text", "label", "verdict")


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's missing offset ranges, which ingestion silently skips."""
    return messages.find_offset_gaps(read_table(spark, data_dir, "post_messages"))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the corpus with the topic, counting matched, missing and surplus records per label."""
    records = repartition_if_needed(
        read_table(spark, data_dir, "post_messages").select("msg_value")
    )
    return messages.reconcile(read_table(spark, data_dir, "raw_posts"), records)
