"""The log of served predictions, optimised for reading the most recent rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by

from moodmill.sources import files
from moodmill.sources.tables import SCHEMAS, read_or_empty

# Rows logged by this library also include the request id, so reruns can detect them, and the model version.
SERVED_LOG_SCHEMA = f"request_id bigint, {SCHEMAS['prediction_log']}, model_version int"

_MIN_ID = -(2**63)
_FIRST_SPAN_PER_ROW, _WIDENING = 4, 32


@dataclass(frozen=True)
class ServedLog:
    """A single-writer Parquet table whose unique ``id`` increases monotonically in write order."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the log, or return an empty DataFrame if it does not exist yet."""
        return read_or_empty(self.spark, self.path, SERVED_LOG_SCHEMA)

    def newest(self, n: int) -> DataFrame:
        """Return the ``n`` rows with the highest ids; raise ValueError if any id is null.

        A lower bound on ``id`` is pushed down so that Parquet statistics skip older files. It starts just below the
        latest file's maximum id and is lowered until enough rows match, so the result is exact even if ids have gaps.
        """
        log = self.read()
        recent_id = self._recent_id()
        lookback = _FIRST_SPAN_PER_ROW * n
        while True:
            is_recent = col("id") >= max(recent_id - lookback, _MIN_ID)
            n_rows, n_ids = (
                log.filter(is_recent | col("id").isNull())
                .agg(count("*"), count("id"))
                .first()
            )
            if n_ids < n_rows:
                raise ValueError(
                    f"the prediction log {self.path} has rows without an id"
                )
            if n_ids >= n or log.filter(~is_recent).isEmpty():
                return log.filter(is_recent).orderBy(desc("id")).limit(n)
            lookback *= _WIDENING

    def last_id(self) -> int:
        """Return the maximum id, or 0 if the log is empty."""
        return next((row.id for row in self.newest(1).select("id").collect()), 0)

    def _recent_id(self) -> int:
        """Return the maximum id in the most recently modified file, or 0 if there is none."""
        path = self.path
        if not files.exists(self.spark, path):
            return 0
        if not files.is_file(self.spark, path):
            path = (
                self.spark.read.format("binaryFile")
                .load(path)
                .agg(max_by("path", "modificationTime"))
                .first()[0]
            )
        if path is None:
            return 0
        return (
            self.spark.read.schema("id bigint")
            .parquet(files.escape_glob(path))
            .agg(F.max("id"))
            .first()[0]
            or 0
        )
