"""Schemas, readers and writers for the Parquet tables used by the jobs."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, raise_error, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.operators.bounded import MAX_BROADCAST_ROWS, broadcast_summary
from moodmill.session import get_parallelism
from moodmill.sources import files

# An explicit schema skips schema inference from file footers and widens 32-bit labels on read.
SCHEMAS = {
    "raw_posts": "post_id bigint, split string, text string, label bigint",
    "processed_posts": "post_id bigint, split string, text string, label bigint, text_length int",
    "streamed_posts": "text string, label bigint",
    "post_messages": "msg_offset bigint, msg_partition int, msg_ts timestamp, msg_value binary",
    "post_embeddings": "post_id bigint, embedding array<float>",
    "predict_requests": "request_id bigint, ts timestamp, text string",
    "prediction_log": "id bigint, ts string, text_hash string, label string, label_id int, latency_ms double",
    "request_log": (
        "call_id bigint, ts timestamp, received_at timestamp, instance string, handler string, status int, "
        "duration_s double"
    ),
    "metric_samples": (
        "ts timestamp, instance string, metric string, handler string, status string, le string, label string, "
        "reading double"
    ),
    "eval_logits": "post_id bigint, run_id bigint, epoch int, label int, logits array<float>",
    "model_versions": (
        "model_id bigint, model_name string, model_version int, stage string, promoted_at timestamp, "
        "intercepts array<double>"
    ),
    "linear_terms": "model_id bigint, term string, idf double, weights array<double>",
    "subword_vocab": "token_id bigint, token string, token_vector array<double>",
    "encoder_units": "model_id bigint, unit_no int, bias double, in_weights array<double>, out_weights array<double>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``: ``NAME.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_as(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` with the schema of the table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_as(spark, table_path(data_dir, name), name)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_small_dataframe(spark, [], schema)
    )


def read_tree(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Recursively read the ``*.parquet`` files under ``path``, ignoring all other files."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )


def read_table_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, oldest first, with the schema of the table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{files.escape_glob(parent_dir)}{separator}{{{files.escape_glob(file_name)}}}"
    return reader.parquet(path)


def _assign_post_ids(posts: DataFrame, first_id: int) -> DataFrame:
    """Assign sequential ``post_id`` values, ordered by file path and row index, without shuffling the posts."""
    posts_with_file = posts.withColumns(
        {"post_id": col("_metadata.row_index"), "_file": col("_metadata.file_path")}
    )
    row_counts = posts_with_file.groupBy("_file").count()
    offset = F.sum("count").over(Window.orderBy("_file")) - col("count") + first_id
    offsets = broadcast_summary(
        row_counts.select("_file", offset.alias("_offset")), MAX_BROADCAST_ROWS
    )
    posts_with_ids = posts_with_file.join(offsets, "_file", "left").withColumn(
        "post_id", col("post_id") + col("_offset")
    )
    return posts_with_ids.select(*posts.columns)


def read_posts(
    spark: SparkSession, path: str, name: str, first_id: int = 0
) -> DataFrame:
    """Recursively read the Parquet files under ``path`` as the posts table ``name``, keeping any extra columns.

    Public corpora contain only ``text`` and ``label``, in files named like ``train-00000.parquet``. For those, the
    split is derived from the file name, and ids are assigned deterministically starting at ``first_id``.
    If the files already have a ``post_id`` column, a null id raises an error.
    """
    options = {
        "pathGlobFilter": "*.parquet",
        "recursiveFileLookup": not files.find_last_glob_match(spark, path, "*=*"),
    }
    source_schema = spark.read.parquet(path, **options).schema
    schema = StructType.fromDDL(SCHEMAS[name])
    extra_fields = [field for field in source_schema if field.name not in schema.names]
    posts = spark.read.schema(StructType(schema.fields + extra_fields)).parquet(
        path, **options
    )
    if "split" not in source_schema.names:
        posts = posts.withColumn(
            "split", regexp_extract("_metadata.file_name", "^[A-Za-z]*", 0)
        )
    if "post_id" not in source_schema.names:
        return _assign_post_ids(posts, first_id)
    return posts.withColumn(
        "post_id",
        coalesce("post_id", raise_error(f"{path} has a post without a post_id")),
    )


def read_raw_posts(spark: SparkSession, path: str, first_id: int = 0) -> DataFrame:
    """Read a raw corpus as one table; fail if ``path`` contains no Parquet files."""
    return read_posts(spark, path, "raw_posts", first_id)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the written table.

    Only previous Spark output is overwritten, so a mistyped path cannot delete a directory of unrelated files.
    """
    spark = df.sparkSession
    has_existing_files = files.is_file(spark, path) or files.find_last_glob_match(
        spark, path, "*"
    )
    if has_existing_files and not files.find_last_glob_match(
        spark, path, "{_SUCCESS,_temporary,part-*}"
    ):
        raise FileExistsError(
            f"{path} holds files that Spark did not write, so it is not replaced"
        )
    df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path, mode="overwrite")
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append to a Parquet table.

    By default, all jobs stage their files under the same attempt id, so an append would also commit files left
    behind by a killed job. A random attempt id prevents that.
    """
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    )
    writer.partitionBy(*partition_by).parquet(path, mode="append")


def repartition_if_needed(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions; otherwise return it unchanged."""
    parallelism = get_parallelism(df.sparkSession)
    return (
        df.repartition(parallelism, *partition_columns)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
