"""Jobs that ingest, validate and clean the labelled corpus."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from moodmill.operators.corpus import (
    SPLITS,
    label_distribution,
    process_posts,
    summarize_splits,
    training_corpus,
)
from moodmill.sources import files
from moodmill.sources.keyed_table import KeyedTable
from moodmill.sources.scratch import checkpoint_dataframe
from moodmill.sources.tables import (
    SCHEMAS,
    read_posts,
    read_raw_posts,
    read_tree,
    overwrite_table,
)

log = logging.getLogger(__name__)

# Size of the surrogate id range for each delivery without ids. Ranges are negative because source ids rarely are.
_IDS_PER_DELIVERY = 1 << 42


@dataclass(frozen=True)
class CorpusCheckResult:
    """Split check result: ``columns`` maps each non-empty split to its column names; ``missing`` lists the rest."""

    distribution: DataFrame
    columns: dict[str, list[str]]
    missing: list[str]


@dataclass(frozen=True)
class PreprocessingResult:
    """The processed posts as written, and the row counts before and after cleaning."""

    posts: DataFrame
    n_raw: int
    n_processed: int


class MergeReport(NamedTuple):
    """Row counts for one delivery, and the size of the processed table after the merge."""

    delivery: int
    n_read: int
    n_inserted: int
    n_matched: int
    table_rows: int
    table_chars: int


def export_splits(
    spark: SparkSession, raw_path: str, export_path: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Write each named split, untouched, to a folder of its own, and report what the written files hold."""
    posts_df = read_raw_posts(spark, raw_path).filter(col("split").isin(*splits))
    return summarize_splits(overwrite_table(posts_df, export_path, ["split"]), splits)


def _split_columns(spark: SparkSession, raw_path: str, split: str) -> list[str] | None:
    """Return the column names in a split's files, or None if the split is not stored separately."""
    split_path = files.find_last_glob_match(
        spark, raw_path, f"{{split={split},{split}*.parquet}}"
    )
    return spark.read.parquet(split_path).columns if split_path else None


def check_splits(
    spark: SparkSession, raw_path: str, splits: Sequence[str] = SPLITS
) -> CorpusCheckResult:
    """Report the columns and label distribution of each expected split. A missing split is not an error."""
    raw_df = read_raw_posts(spark, raw_path)
    distribution_df = checkpoint_dataframe(label_distribution(raw_df, splits))
    first_rows_df = distribution_df.filter(coalesce("label_position", lit(1)) == 1)
    row_counts = dict(first_rows_df.select("split", "split_rows").collect())
    columns = {
        split: _split_columns(spark, raw_path, split) or raw_df.columns
        for split in splits
        if row_counts[split]
    }
    for split in splits:
        if split in columns:
            log.info(
                "split %s has %d rows with the columns %s",
                split,
                row_counts[split],
                columns[split],
            )
        else:
            log.warning("split %s is missing from %s", split, raw_path)
    missing_splits = [split for split in splits if split not in columns]
    return CorpusCheckResult(distribution_df, columns, missing_splits)


def write_processed(raw_df: DataFrame, processed_path: str) -> PreprocessingResult:
    """Clean raw posts and overwrite the processed table. Like :func:`preprocess`, but takes a DataFrame."""
    posts_df = overwrite_table(process_posts(raw_df), processed_path)
    result = PreprocessingResult(posts_df, raw_df.count(), posts_df.count())
    log.info("cleaning kept %d of %d posts", result.n_processed, result.n_raw)
    return result


def preprocess(
    spark: SparkSession, raw_path: str, processed_path: str
) -> PreprocessingResult:
    """Clean the full raw corpus and overwrite the processed table with the result."""
    return write_processed(read_raw_posts(spark, raw_path), processed_path)


def processed_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the processed table maintained by :func:`merge_deliveries`."""
    return KeyedTable(spark, path, SCHEMAS["processed_posts"], ["post_id"])


def _compare_with_stored(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Diff each post: ``changed`` (the row, if new or updated), ``is_stored`` and ``growth`` (text length delta)."""
    fingerprint = struct("split", "label", unhex(sha2("text", 256)))
    existing_df = target_df.select(
        "post_id", fingerprint.alias("old"), col("text_length").alias("old_length")
    )
    return source_df.join(existing_df, "post_id", "left").select(
        when(~fingerprint.eqNullSafe(col("old")), struct(*target_df.columns)).alias(
            "changed"
        ),
        col("old").isNotNull().alias("is_stored"),
        (col("text_length") - coalesce("old_length", lit(0))).alias("growth"),
    )


def merge_delivery(
    table: KeyedTable, delivery_df: DataFrame, delivery_id: int
) -> MergeReport:
    """Clean a delivery and upsert it by ``post_id``, skipping it if it has already been merged.

    Only stored files within the delivery's id range are read, stored texts are never shuffled, and only
    new or changed posts are written. The table size is updated incrementally from the previous report.
    """
    if existing_report := table.note(delivery_id):
        return MergeReport(**existing_report)
    previous_report = table.note(table.latest_version()) or {
        "table_rows": 0,
        "table_chars": 0,
    }

    n_read, *id_range = delivery_df.agg(
        count("*"), F.min("post_id"), F.max("post_id")
    ).first()
    target_df = table.read().filter(col("post_id").between(*id_range))
    diff_df = checkpoint_dataframe(
        _compare_with_stored(process_posts(delivery_df), target_df)
    )
    is_stored = col("is_stored")
    is_changed = col("changed").isNotNull()
    n_inserted, n_matched, n_updated, char_delta = diff_df.agg(
        count_if(~is_stored),
        count_if(is_stored),
        count_if(is_stored & is_changed),
        F.sum("growth"),
    ).first()

    table_totals = previous_report["table_rows"] + n_inserted, previous_report[
        "table_chars"
    ] + (char_delta or 0)
    report = MergeReport(delivery_id, n_read, n_inserted, n_matched, *table_totals)
    table.upsert(
        diff_df.filter(is_changed).select("changed.*"),
        delivery_id,
        all_new=not n_updated,
        note=report._asdict(),
    )
    return report


def merge_deliveries(
    spark: SparkSession, delivery_paths: Sequence[str], processed_path: str
) -> list[MergeReport]:
    """Upsert raw deliveries, oldest first, into the processed table, skipping those already merged.

    Posts without ids are always inserted as new rows.
    """
    table = processed_table(spark, processed_path)
    return [
        merge_delivery(
            table,
            read_raw_posts(spark, path, -delivery_id * _IDS_PER_DELIVERY),
            delivery_id,
        )
        for delivery_id, path in enumerate(delivery_paths, start=1)
    ]


def read_processed(spark: SparkSession, processed_path: str) -> DataFrame:
    """Read processed posts from the keyed table if it exists, otherwise recursively from plain files."""
    table = processed_table(spark, processed_path)
    return (
        table.read()
        if table.latest_version() >= 0
        else read_posts(spark, processed_path, "processed_posts")
    )


def load_training_corpus(
    spark: SparkSession, processed_path: str, streamed_path: str
) -> DataFrame:
    """Read the processed and streamed posts and combine them into one training corpus."""
    return training_corpus(
        read_processed(spark, processed_path),
        read_tree(spark, streamed_path, "streamed_posts"),
    )
