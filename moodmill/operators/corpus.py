"""Cleaning and profiling of labelled posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    sha2,
    when,
)

from moodmill.functions.columns import evaluate_once, global_sum
from moodmill.functions.labels import class_name, is_class_id
from moodmill.functions.text import clean_text
from moodmill.operators.ordering import percentile, build_size_histogram

SPLITS = ("train", "test", "validation")

# Minimum length of cleaned text in the processed table.
MIN_TEXT_LENGTH = 4


def filter_complete_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null text and label."""
    return posts.filter(col("text").isNotNull() & col("label").isNotNull())


def with_clean_text(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its cleaned form, keeping every row."""
    return df.withColumn("text", evaluate_once(clean_text(col("text"))))


def clean_posts(posts: DataFrame, min_length: int = 1) -> DataFrame:
    """Clean complete posts and drop those shorter than ``min_length``. Supports batch and streaming input."""
    return with_clean_text(filter_complete_posts(posts)).filter(
        F.length("text") >= min_length
    )


def process_posts(raw_df: DataFrame) -> DataFrame:
    """Build the processed table: cleaned posts of at least ``MIN_TEXT_LENGTH`` characters, with ``text_length``."""
    return clean_posts(raw_df, MIN_TEXT_LENGTH).withColumn(
        "text_length", F.length("text")
    )


def filter_known_classes(posts: DataFrame) -> DataFrame:
    """Keep posts whose label is one of the six classes, and cast the label to int."""
    return posts.filter(is_class_id(col("label"))).withColumn(
        "label", col("label").try_cast("int")
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding the occurrence count as ``copies``.

    ``digest``, the text's SHA-256, forms a composite key with the other columns for rows that have no key.
    """
    return df.groupBy(*df.columns).agg(
        count("*").alias("copies"), sha2("text", 256).alias("digest")
    )


def training_corpus(processed_df: DataFrame, streamed_df: DataFrame) -> DataFrame:
    """Union processed and streamed posts, tagged with their ``origin``, without deduplicating."""
    combined_df = processed_df.withColumn("origin", lit("batch")).unionByName(
        streamed_df.withColumn("origin", lit("stream")), allowMissingColumns=True
    )
    return combined_df.select("origin", "post_id", "text", "label", "text_length")


def cleaning_counts(raw_df: DataFrame) -> DataFrame:
    """Count the rows that cleaning keeps and drops in each split, by drop reason."""
    cleaned_length = when(col("label").isNotNull(), F.length(clean_text(col("text"))))
    length = col("length")
    return (
        raw_df.select("split", cleaned_length.alias("length"))
        .groupBy("split")
        .agg(
            count("*").alias("n_raw"),
            count_if(length.isNull()).alias("n_null"),
            count_if(length == 0).alias("n_empty"),
            count_if(length.between(1, MIN_TEXT_LENGTH - 1)).alias("n_short"),
            count_if(length >= MIN_TEXT_LENGTH).alias("n_kept"),
            count_if(length > 0).alias("n_kept_by_stream"),
        )
    )


def class_profile(processed_df: DataFrame) -> DataFrame:
    """Compute the count, share and text length statistics of processed posts for each label."""
    class_stats = (
        build_size_histogram(processed_df, ["label"], "text_length")
        .groupBy("label")
        .agg(
            F.sum("n").alias("n_posts"),
            F.sum(col("n") * col("text_length")).alias("total_chars"),
            percentile("text_length", 50).alias("median_chars"),
            F.max("text_length").alias("max_chars"),
        )
    )
    return class_stats.select(
        "label",
        class_name(col("label")).alias("label_name"),
        "n_posts",
        (col("n_posts") / global_sum(class_stats, "n_posts")).alias("share"),
        "total_chars",
        "median_chars",
        "max_chars",
    )


def _select_splits_with_placeholders(
    raw_df: DataFrame, splits: Sequence[str]
) -> DataFrame:
    """Select posts in the given splits, plus one placeholder row per split so that empty splits still appear."""
    placeholders = raw_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(splits))).alias("split")
    )
    posts = raw_df.filter(col("split").isin(*splits)).select(
        "split", "text", "label", lit(True).alias("is_post")
    )
    return posts.unionByName(placeholders, allowMissingColumns=True)


def summarize_splits(raw_df: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Count the rows, texts, labels and characters in each given split; missing splits get zeros."""
    return (
        _select_splits_with_placeholders(raw_df, splits)
        .groupBy("split")
        .agg(
            count("is_post").alias("n_rows"),
            count("text").alias("n_texts"),
            count("label").alias("n_labels"),
            coalesce(F.sum(F.length("text")), lit(0)).alias("total_chars"),
        )
    )


def label_distribution(raw_df: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Count rows per label in each given split. A split without labels yields one row with a null label."""
    counts = (
        _select_splits_with_placeholders(raw_df, splits)
        .groupBy("split", "label")
        .agg(count("is_post").alias("n"))
    )
    split_window = Window.partitionBy("split")
    ranked_df = counts.withColumns(
        {
            "position": row_number().over(
                split_window.orderBy(asc_nulls_last("label"))
            ),
            "split_rows": F.sum("n").over(split_window),
        }
    )
    has_label = col("label").isNotNull()
    return ranked_df.filter(has_label | (col("position") == 1)).select(
        "split",
        "label",
        when(has_label, class_name(col("label"))).alias("label_name"),
        when(has_label, col("position")).alias("label_position"),
        when(has_label, col("n")).otherwise(0).alias("n_rows"),
        "split_rows",
    )
