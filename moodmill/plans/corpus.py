"""Ingestion, validation and cleaning of the labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.jobs import corpus as jobs
from moodmill.operators import corpus
from moodmill.operators.messages import extract_valid_posts
from moodmill.operators.splitting import with_holdout_flag
from moodmill.plans.inputs import processed_posts
from moodmill.sources.scratch import checkpoint_dataframe, new_scratch_path
from moodmill.sources.tables import (
    read_table,
    overwrite_table,
    create_small_dataframe,
    repartition_if_needed,
    table_path,
)


def raw_split_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the train, test and validation splits and return the output's row, text, label and character counts."""
    return jobs.export_splits(
        spark, table_path(data_dir, "raw_posts"), new_scratch_path(spark, "splits")
    )


def check_raw_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label distribution of each expected split before cleaning."""
    return jobs.check_splits(spark, table_path(data_dir, "raw_posts")).distribution


def preprocess_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned corpus to a processed table and return that table."""
    return jobs.preprocess(
        spark, table_path(data_dir, "raw_posts"), new_scratch_path(spark, "processed")
    ).posts


def preprocess_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each named split, then the full corpus, into an empty processed table and return metrics per merge."""
    raw_df = read_table(spark, data_dir, "raw_posts")
    batches = [
        *(raw_df.filter(col("split") == split) for split in corpus.SPLITS),
        raw_df,
    ]
    table = jobs.processed_table(spark, new_scratch_path(spark, "processed"))
    reports = [
        jobs.merge_delivery(table, batch_df, batch_number)
        for batch_number, batch_df in enumerate(batches, start=1)
    ]
    schema = "delivery int, n_read bigint, n_inserted bigint, n_matched bigint, table_rows bigint, table_chars bigint"
    return create_small_dataframe(spark, reports, schema)


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows kept and dropped by cleaning, per split and drop reason."""
    return corpus.cleaning_counts(read_table(spark, data_dir, "raw_posts"))


def processed_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts and text length statistics per class after cleaning."""
    return corpus.class_profile(processed_posts(spark, data_dir))


def training_corpus_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed and streamed posts to separate tables and load their union as the training corpus."""
    processed_path = new_scratch_path(spark, "processed")
    streamed_path = new_scratch_path(spark, "streamed")
    messages_df = repartition_if_needed(
        read_table(spark, data_dir, "post_messages").select("msg_value")
    )
    overwrite_table(processed_posts(spark, data_dir), processed_path)
    overwrite_table(extract_valid_posts(messages_df), streamed_path)
    return jobs.load_training_corpus(spark, processed_path, streamed_path)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the processed posts, stratified by class."""
    labels_df = corpus.filter_known_classes(processed_posts(spark, data_dir)).select(
        "post_id", "label"
    )
    return with_holdout_flag(checkpoint_dataframe(labels_df))
