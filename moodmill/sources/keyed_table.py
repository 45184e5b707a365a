"""Upserts into plain Parquet, for tables that are updated incrementally."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from moodmill.functions.times import DAY_S
from moodmill.sources import files
from moodmill.sources.periods import (
    PERIOD_COLUMN,
    get_distinct_periods,
    repartition_by_period,
)
from moodmill.sources.tables import create_small_dataframe

# Number of commits to retain a superseded directory for, so that in-flight readers can finish.
_GRACE_VERSIONS = 20


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer Parquet table with one row per non-null key.

    An upsert writes a new directory and then commits by replacing a JSON manifest of the active directories. Readers
    see the previous snapshot until the commit, and replaying the committed version is a no-op.

    If ``by_day`` names a timestamp column in the key, the table is partitioned by UTC day and an upsert reads and
    rewrites only the affected partitions. Otherwise an upsert writes only the given rows, and the table is compacted
    after ``max_changes`` change directories. A writer deletes only the superseded directories that it wrote itself.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    by_day: str | None = None
    max_changes: int = 16
    _unlisted_for: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if the table has never been written."""
        return self._listing()["version"]

    def note(self, version: int) -> dict | None:
        """Return the commit metadata recorded with ``version``, if any."""
        return self._listing()["notes"].get(str(version))

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions in ``days``, as returned by :func:`get_distinct_periods`."""
        manifest = self._listing()
        base = [
            directory
            for directory in manifest["base"]
            if days is None or _parse_partition_day(directory) in days
        ]
        base_rows = (
            self._scan(*base)
            if base
            else create_small_dataframe(self.spark, [], self.schema)
        )
        return (
            self.overlay(base_rows, self._newest(manifest["changes"]))
            if manifest["changes"]
            else base_rows
        )

    def matching(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the stored rows that match ``rows`` on the given key columns (a left semi join)."""
        days = self.by_day and get_distinct_periods(rows, self.by_day, DAY_S)
        return self.read(days).join(rows, list(columns), "left_semi")

    def upsert(
        self,
        rows: DataFrame,
        version: int,
        *,
        all_new: bool = False,
        note: dict | None = None,
    ) -> None:
        """Insert or replace ``rows`` by key. Set ``all_new`` only if none of the keys exist in the table."""
        manifest = self._listing()
        directory = _generate_folder_name(version)
        base = manifest["base"]
        changes = manifest["changes"]
        if self.by_day:
            days = get_distinct_periods(rows, self.by_day, DAY_S)
            merged = repartition_by_period(
                self.overlay(self.read(days), rows), self.by_day, DAY_S
            )
            unchanged_partitions = [
                partition
                for partition in base
                if _parse_partition_day(partition) not in days
            ]
            self._commit(
                merged,
                directory,
                version,
                note,
                unchanged_partitions
                + [f"{directory}/{PERIOD_COLUMN}={day}" for day in days],
                [],
            )
        elif all_new or not base:
            self._commit(rows, directory, version, note, [*base, directory], changes)
        elif len(changes) < self.max_changes:
            self._commit(rows, directory, version, note, base, [*changes, directory])
        else:
            self.replace(self.overlay(self.read(), rows), version, note)

    def replace(self, rows: DataFrame, version: int, note: dict | None = None) -> None:
        """Overwrite the table with ``rows``. The table must not be partitioned by day."""
        directory = _generate_folder_name(version)
        self._commit(rows, directory, version, note, [directory], [])

    def add(
        self, updates: DataFrame, version: int, maxima: Collection[str] = ()
    ) -> None:
        """Upsert by adding ``updates`` to the stored values, taking the maximum instead for columns in ``maxima``."""
        if self.latest_version() >= 0:
            value_columns = [name for name in updates.columns if name not in self.key]
            aggregations = [
                (F.max if name in maxima else F.sum)(name).alias(name)
                for name in value_columns
            ]
            updates = (
                self.matching(updates, self.key)
                .unionByName(updates)
                .groupBy(*self.key)
                .agg(*aggregations)
            )
        self.upsert(updates, version)

    def overlay(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return the result of upserting ``new`` into ``old``, without writing it."""
        return new.select(old.columns).unionByName(
            old.join(new, list(self.key), "left_anti")
        )

    def _commit(
        self,
        rows: DataFrame,
        directory: str,
        version: int,
        note: dict | None,
        base: list,
        changes: list,
    ) -> None:
        previous_manifest = self._listing()
        if version < previous_manifest["version"]:
            raise ValueError(
                f"{self.path} is past version {version}, so its writer has lost its progress"
            )
        if version == previous_manifest["version"]:
            return
        partition_columns = [PERIOD_COLUMN] if self.by_day else []
        schema = StructType.fromDDL(
            ", ".join([self.schema, *(f"{name} bigint" for name in partition_columns)])
        )
        rows.to(schema).write.partitionBy(*partition_columns).parquet(
            f"{self.path}/{directory}"
        )
        notes = previous_manifest["notes"] | ({str(version): note} if note else {})
        manifest = {
            "version": version,
            "base": base,
            "changes": changes,
            "notes": notes,
        }
        # File replacement is not atomic on every file system, so next.json is the fallback if latest.json is lost.
        for name in ("next.json", "latest.json"):
            files.write_json(self.spark, f"{self.path}/{name}", manifest)
        self._expire(
            directory,
            {
                active_dir.partition(f"/{PERIOD_COLUMN}=")[0]
                for active_dir in base + changes
            },
        )

    def _expire(self, new_dir: str, active_dirs: Collection[str]) -> None:
        for directory in [*self._unlisted_for, new_dir]:
            self._unlisted_for[directory] = (
                0
                if directory in active_dirs
                else self._unlisted_for.get(directory, 0) + 1
            )
            if self._unlisted_for[directory] > _GRACE_VERSIONS:
                files.remove_owned_folder(self.spark, f"{self.path}/{directory}")
                del self._unlisted_for[directory]

    def _listing(self) -> dict:
        manifests = (
            files.read_json(self.spark, f"{self.path}/{name}")
            for name in ("latest.json", "next.json")
        )
        return next(
            filter(None, manifests),
            {"version": -1, "base": [], "changes": [], "notes": {}},
        )

    def _scan(self, *directories: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{directory}" for directory in directories)
        )

    def _newest(self, directories: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, with later directories taking precedence."""
        if len(directories) == 1:
            return self._scan(*directories)
        change_batches = [
            self._scan(directory).withColumn("_order", lit(i))
            for i, directory in enumerate(directories)
        ]
        rank = row_number().over(Window.partitionBy(*self.key).orderBy(desc("_order")))
        ranked = reduce(DataFrame.unionByName, change_batches).withColumn("_rank", rank)
        return ranked.filter(col("_rank") == 1).drop("_order", "_rank")


def _generate_folder_name(version: int) -> str:
    """Return a unique directory name, so a retry does not collide with a failed attempt at the same version."""
    return f"rows/{version:012d}-{uuid.uuid4().hex[:8]}"


def _parse_partition_day(partition_path: str) -> int:
    return int(partition_path.rpartition("=")[2])
