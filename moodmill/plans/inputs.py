"""Input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.functions.times import utc_date
from moodmill.jobs.serving import read_requests
from moodmill.models.registry import ModelRegistry
from moodmill.operators.corpus import process_posts
from moodmill.sources.scratch import new_scratch_path
from moodmill.sources.served_log import ServedLog
from moodmill.sources.tables import (
    read_table,
    overwrite_table,
    repartition_if_needed,
    table_path,
)


def processed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed posts, cleaned on the fly from ``raw_posts``."""
    return process_posts(read_table(spark, data_dir, "raw_posts"))


def create_processed_table(spark: SparkSession, data_dir: str) -> str:
    """Write the cleaned corpus to a new processed table and return its path."""
    path = new_scratch_path(spark, "processed")
    overwrite_table(processed_posts(spark, data_dir), path)
    return path


def open_served_log(spark: SparkSession, data_dir: str) -> ServedLog:
    return ServedLog(spark, table_path(data_dir, "prediction_log"))


def copy_served_log(spark: SparkSession, data_dir: str) -> ServedLog:
    """Return a scratch copy of the prediction log that is safe to append to."""
    path = new_scratch_path(spark, "prediction-log")
    overwrite_table(read_table(spark, data_dir, "prediction_log"), path)
    return ServedLog(spark, path)


def load_repartitioned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the processed posts, repartitioned across all cores for work that costs far more than the scan."""
    return process_posts(
        repartition_if_needed(read_table(spark, data_dir, "raw_posts"), "post_id")
    )


def load_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated requests that are valid for scoring."""
    return read_requests(spark, table_path(data_dir, "predict_requests"))


def load_requests_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted requests, replacing the timestamp with its UTC date, ``request_day``."""
    return load_accepted_requests(spark, data_dir).select(
        "request_id", utc_date(col("ts")).alias("request_day"), "text"
    )


def open_scratch_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """Open a registry of the models in ``data_dir``. Writes go to a scratch copy, leaving the source unchanged."""
    return ModelRegistry(spark, new_scratch_path(spark, "registry"), data_dir)
