"""Tables partitioned by hour or day, so that a batch reads only the affected partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from moodmill.functions.times import HOUR_S, floor_time
from moodmill.operators.bounded import collect_small
from moodmill.sources import files
from moodmill.sources.tables import append_rows, create_small_dataframe

# The partition value is the start of the hour or day, in Unix epoch seconds.
PERIOD_COLUMN = "period"


def _period_start(timestamp_column: str, period_s: int) -> Column:
    return unix_seconds(floor_time(col(timestamp_column), period_s))


def get_distinct_periods(
    df: DataFrame, timestamp_column: str, period_s: int
) -> set[int]:
    """Return the start of each distinct period in ``timestamp_column``, in epoch seconds."""
    return {
        start
        for (start,) in collect_small(
            df.select(_period_start(timestamp_column, period_s)).distinct(),
            "hours or days",
        )
    }


def repartition_by_period(
    df: DataFrame, timestamp_column: str, period_s: int
) -> DataFrame:
    """Add the period column and rebalance on it, to avoid small files and split skewed partitions across tasks."""
    return df.withColumn(PERIOD_COLUMN, _period_start(timestamp_column, period_s)).hint(
        "rebalance", PERIOD_COLUMN
    )


@dataclass(frozen=True)
class HourlyPartitionedTable:
    """An append-only Parquet table partitioned by the hour of ``ts``."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame) -> None:
        append_rows(repartition_by_period(df, "ts", HOUR_S), self.path, [PERIOD_COLUMN])

    def hours_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the hours present in ``df``, without listing any other partition."""
        hours = (
            get_distinct_periods(df, "ts", HOUR_S)
            if files.exists(self.spark, self.path)
            else ()
        )
        partition_paths = [
            path
            for hour in hours
            if files.exists(self.spark, path := f"{self.path}/{PERIOD_COLUMN}={hour}")
        ]
        if not partition_paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*partition_paths)
