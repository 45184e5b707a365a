"""Sources and sinks for post messages. Every topic exposes ``msg_ts`` and a binary ``msg_value`` column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.sources.tables import read_as, read_table_stream


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str

    def reader_options(self) -> dict[str, str]:
        """Return options that start at the earliest offset and skip offsets the broker no longer retains."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select(col("msg_value").alias("value")).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.records(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Read the topic as a stream, with at most ``batch_limit`` records per micro-batch."""
        rate_limit_options = (
            {"maxOffsetsPerTrigger": batch_limit} if batch_limit else {}
        )
        return self.records(
            spark.readStream.format("kafka")
            .options(**self.reader_options(), **rate_limit_options)
            .load()
        )

    @staticmethod
    def records(df: DataFrame) -> DataFrame:
        """Rename the Kafka source columns to match the ``post_messages`` schema."""
        return df.selectExpr(
            "offset AS msg_offset",
            "partition AS msg_partition",
            "timestamp AS msg_ts",
            "value AS msg_value",
        )


@dataclass(frozen=True)
class FolderTopic:
    """A directory of text files with one message per line; ``msg_ts`` is the file's modification time."""

    path: str

    def publish(self, messages: DataFrame) -> None:
        messages.select(col("msg_value").cast("string")).write.mode("append").text(
            self.path
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.records(spark.read.text(self.path))

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Read the topic as a stream, with at most ``batch_limit`` files per micro-batch."""
        rate_limit_options = {"maxFilesPerTrigger": batch_limit} if batch_limit else {}
        return self.records(
            spark.readStream.options(**rate_limit_options).text(self.path)
        )

    @staticmethod
    def records(lines: DataFrame) -> DataFrame:
        return lines.selectExpr(
            "_metadata.file_modification_time AS msg_ts",
            "CAST(value AS binary) AS msg_value",
        )


@dataclass(frozen=True)
class ArchivedTopic:
    """A read-only topic archive, stored as a ``post_messages`` table."""

    path: str

    def publish(self, messages: DataFrame) -> None:
        raise ValueError(
            f"{self.path} is an archive of a topic; publish to Kafka or to a folder"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return read_as(spark, self.path, "post_messages")

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Read the archive as a stream, with at most ``batch_limit`` files per micro-batch."""
        return read_table_stream(spark, self.path, "post_messages", batch_limit)


def open_topic(uri: str) -> KafkaTopic | FolderTopic | ArchivedTopic:
    """Return the topic for ``uri``: ``kafka://SERVERS/NAME``, a ``*.parquet`` archive, or a directory of text files."""
    if uri.startswith("kafka://"):
        servers, _, name = uri.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, name)
    return (
        ArchivedTopic(uri) if uri.rstrip("/").endswith(".parquet") else FolderTopic(uri)
    )
