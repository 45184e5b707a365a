"""Jobs that publish to the post topic and quarantine its invalid records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from moodmill.operators.messages import encode_posts, validate_records
from moodmill.sources.scratch import stored
from moodmill.sources.tables import (
    read_raw_posts,
    overwrite_table,
    repartition_if_needed,
)
from moodmill.sources.topics import open_topic

log = logging.getLogger(__name__)


def publish_posts(
    spark: SparkSession, raw_path: str, topic: str, unlabelled_path: str
) -> int:
    """Publish labelled raw posts, write the rest to ``unlabelled_path``, and return the number published."""
    raw_df = read_raw_posts(spark, raw_path)
    labelled_df = raw_df.filter(col("label").isNotNull())
    overwrite_table(raw_df.filter(col("label").isNull()), unlabelled_path)
    open_topic(topic).publish(
        encode_posts(repartition_if_needed(labelled_df, "post_id"))
    )
    n_published = labelled_df.count()
    log.info("published %d posts to %s", n_published, topic)
    return n_published


def quarantine_records(
    spark: SparkSession, topic: str, quarantine_path: str
) -> DataFrame:
    """Decode all records in a topic and quarantine those ingestion would reject, with their raw payload and verdict."""
    is_invalid = col("verdict") != "ok"
    records_df = validate_records(repartition_if_needed(open_topic(topic).read(spark)))
    decoded_df = stored(
        records_df.withColumn("msg_value", when(is_invalid, col("msg_value")))
    )
    overwrite_table(
        decoded_df.filter(is_invalid).drop("text", "label"), quarantine_path
    )
    return decoded_df
