"""File utilities for any Hadoop-compatible file system (local, HDFS or an object store)."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def find_last_glob_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last glob match in ``folder`` in sort order, or None if nothing matches."""
    filesystem, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    matches = filesystem.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. The caller must have created it during the current run."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 64 << 20) -> bytes:
    """Read an entire file; raise ValueError if it is larger than ``max_bytes``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if filesystem.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes")
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a hidden temporary file and rename it into place, so readers never see a partial write."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = filesystem.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        # Unlike FileSystem, FileContext can overwrite an existing file on rename.
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            filesystem.getUri(), filesystem.getConf()
        ).rename(temp_path, hadoop_path, options)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON document, or return None if the file does not exist."""
    return json.loads(read_bytes(spark, path)) if exists(spark, path) else None


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    write_bytes(spark, path, json.dumps(document).encode() + b"\n")
