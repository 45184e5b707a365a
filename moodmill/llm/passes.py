"""Helpers for multi-pass jobs in which each pass shuffles roughly the size of the corpus."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodmill.session import default_settings
from moodmill.sources import files
from moodmill.sources.scratch import stored


def materialize_pass(df: DataFrame) -> DataFrame:
    """Materialize a pass's result and clean up its shuffle files immediately to free disk space for the next pass."""
    with default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return stored(df)


def resumable_pass(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the result checkpointed in ``folder``, running ``compute`` to write it if no earlier attempt finished.

    Each attempt writes to its own subfolder, so partial output from a failed attempt is neither read nor removed.
    """
    marker_path = f"{folder}/finished.json"
    marker = files.read_json(spark, marker_path)
    if marker is None:
        marker = {"table": f"attempt-{uuid.uuid4().hex}"}
        compute().write.parquet(f"{folder}/{marker['table']}")
        files.write_json(spark, marker_path, marker)
    return spark.read.parquet(files.escape_glob(f"{folder}/{marker['table']}"))
