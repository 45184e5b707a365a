"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession


@cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="moodmill-", ignore_cleanup_errors=True)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without that setting."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = _create_local_temp_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/moodmill/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise ``rows`` as Parquet; prefer this to a checkpoint when later reads benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
