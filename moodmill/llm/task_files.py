"""Output folders for files that Spark tasks read and write directly."""

from __future__ import annotations

from pyspark.sql import SparkSession

from moodmill.sources import files
from moodmill.sources.task_files import create_file, open_file

__all__ = ["create_file", "new_output_folder", "open_file"]


def new_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the qualified path of an output folder. Raise ``FileExistsError`` if it is a file or is not empty."""
    if files.is_file(spark, folder) or files.find_last_glob_match(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not an empty folder")
    return files.qualify_path(spark, folder)
