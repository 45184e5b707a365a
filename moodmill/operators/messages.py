"""Encoding and decoding of posts as topic records, and data quality checks on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, sha2, unhex, when

from moodmill.functions.columns import evaluate_once
from moodmill.functions.messages import (
    encode_post,
    is_malformed,
    parse_message,
    post_fields,
)
from moodmill.functions.text import clean_text
from moodmill.operators.corpus import clean_posts, filter_complete_posts
from moodmill.operators.ordering import SLICE, sequence_slice, with_previous


def encode_posts(posts_df: DataFrame) -> DataFrame:
    """Serialize each post to a keyless message in ``msg_value``."""
    return posts_df.select(
        encode_post(col("text"), col("label")).cast("binary").alias("msg_value")
    )


def decode_records(records_df: DataFrame, label_type: str = "int") -> DataFrame:
    """Add ``text``, ``label`` and ``is_malformed`` from ``msg_value``. Supports batch and streaming DataFrames."""
    parsed = col("parsed")
    return records_df.withColumn(
        "parsed", evaluate_once(parse_message(col("msg_value")))
    ).select(
        *records_df.columns,
        *post_fields(parsed, label_type),
        is_malformed(parsed).alias("is_malformed"),
    )


def extract_valid_posts(records_df: DataFrame) -> DataFrame:
    """Return the records that contain a valid post, with its cleaned ``text`` and its ``label``."""
    return clean_posts(decode_records(records_df)).drop("msg_value", "is_malformed")


def validate_records(records_df: DataFrame) -> DataFrame:
    """Decode records and add ``verdict``: ``ok``, or the reason the record is dropped during ingestion."""
    validation_status = (
        when(col("is_malformed"), "malformed")
        .when(col("text").isNull(), "no_text")
        .when(col("label").isNull(), "no_label")
        .when(clean_text(col("text")) == "", "empty_text")
        .otherwise("ok")
    )
    return (
        decode_records(records_df)
        .withColumn("verdict", validation_status)
        .drop("is_malformed")
    )


def find_offset_gaps(records_df: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records in each topic partition."""
    sliced_df = records_df.withColumn(SLICE, sequence_slice(col("msg_offset")))
    lagged_df = with_previous(sliced_df, ["msg_partition"], "msg_offset", ["msg_ts"])
    first_missing = col("previous.msg_offset") + 1
    last_missing = col("msg_offset") - 1
    return lagged_df.filter(first_missing < col("msg_offset")).select(
        "msg_partition",
        first_missing.alias("first_missing"),
        last_missing.alias("last_missing"),
        (last_missing - first_missing + 1).alias("n_missing"),
        col("previous.msg_ts").alias("before_ts"),
        col("msg_ts").alias("after_ts"),
    )


def reconcile(raw_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Reconcile the corpus with the topic per label, comparing them as multisets of (text, label).

    Both sides are counted in one aggregation on the text's SHA-256, so full texts are never shuffled and
    partial aggregation combines heavily duplicated posts before the shuffle.
    """

    def hash_and_tag_posts(posts_df: DataFrame, from_corpus: bool) -> DataFrame:
        digest = unhex(sha2("text", 256)).alias("digest")
        return filter_complete_posts(posts_df).select(
            col("label").cast("long"), digest, lit(from_corpus).alias("in_corpus")
        )

    counts_df = (
        hash_and_tag_posts(raw_df, True)
        .unionByName(hash_and_tag_posts(decode_records(records_df), False))
        .groupBy("label", "digest")
        .agg(
            count_if("in_corpus").alias("corpus"),
            count_if(~col("in_corpus")).alias("topic"),
        )
    )
    totals_df = counts_df.groupBy("label").agg(
        F.sum("corpus").alias("n_corpus"),
        F.sum("topic").alias("n_topic"),
        F.sum(least("corpus", "topic")).alias("n_matched"),
    )
    n_matched = col("n_matched")
    return totals_df.withColumns(
        {
            "n_missing": col("n_corpus") - n_matched,
            "n_surplus": col("n_topic") - n_matched,
        }
    )
