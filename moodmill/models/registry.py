"""Model registry that tracks model versions, their stages and their training runs."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass, replace
from datetime import UTC, datetime
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.models.encoder import EncoderModel
from moodmill.models.linear import LinearModel
from moodmill.operators.bounded import collect_table
from moodmill.operators.subwords import collect_vocabulary
from moodmill.sources import files
from moodmill.sources.keyed_table import KeyedTable
from moodmill.sources.tables import (
    SCHEMAS,
    read_table,
    overwrite_table,
    create_small_dataframe,
    table_path,
)

# Lifecycle stages of a model version.
UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
STAGES = (UNSTAGED, STAGING, PRODUCTION, ARCHIVED)

Model = LinearModel | EncoderModel
MODEL_TYPES = {
    model_type.name: model_type for model_type in (LinearModel, EncoderModel)
}

_VERSION_SCHEMA = f"{SCHEMAS['model_versions']}, run_id string"
_RUN_SCHEMA = "run_id string, model_name string, params map<string, string>, key string, step int, value double"


@dataclass(frozen=True)
class ModelVersion:
    """A row of ``model_versions``. ``run_id`` identifies the training run and is None for catalog models."""

    model_id: int
    model_name: str
    model_version: int
    stage: str
    promoted_at: datetime | None
    intercepts: list[float]
    run_id: str | None


class ModelRegistry:
    """Finds, loads, registers and promotes models.

    ``catalog_dir`` is a read-only directory containing ``model_versions`` and the weight tables of existing
    models. ``path`` is the registry's writable directory; the catalog's ``model_versions`` is copied there on the
    first update. Either may be omitted. Only one application may write to a registry directory at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        catalog_dir: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.catalog_dir = catalog_dir
        self._list = (
            KeyedTable(spark, f"{path}/model_versions", _VERSION_SCHEMA, ["model_id"])
            if path
            else None
        )
        self._lock = threading.RLock()
        self._cached: tuple[int, list[ModelVersion]] | None = None

    def table(self) -> DataFrame:
        """Return the current ``model_versions`` table."""
        if self._list and (self._list.latest_version() >= 0 or not self.catalog_dir):
            return self._list.read()
        return self.spark.read.schema(_VERSION_SCHEMA).parquet(
            table_path(self.catalog_dir, "model_versions")
        )

    def versions(self, name: str | None = None) -> list[ModelVersion]:
        """List model versions in ascending order, optionally filtered by model name."""
        with self._lock:
            revision = self._list.latest_version() if self._list else -1
            if self._cached is None or self._cached[0] != revision:
                rows = (
                    collect_table(self.table(), "model versions")
                    .sort_by("model_version")
                    .to_pylist()
                )
                self._cached = revision, [ModelVersion(**row) for row in rows]
            return [
                version
                for version in self._cached[1]
                if name in (None, version.model_name)
            ]

    def highest(self, name: str, stage: str) -> ModelVersion | None:
        return next(
            (
                version
                for version in reversed(self.versions(name))
                if version.stage == stage
            ),
            None,
        )

    def find(self, name: str, stage: str = PRODUCTION) -> ModelVersion:
        """Return the latest version of a model in ``stage``, or raise ``LookupError`` if there is none."""
        if version := self.highest(name, stage):
            return version
        raise LookupError(f"no version of the model {name!r} is in the stage {stage!r}")

    def get(self, name: str, version_num: int) -> ModelVersion:
        if version := next(
            (
                version
                for version in self.versions(name)
                if version.model_version == version_num
            ),
            None,
        ):
            return version
        raise LookupError(f"the model {name!r} has no version {version_num}")

    def pin(self, name: str, pin_dir: str, stage: str = PRODUCTION) -> ModelVersion:
        """Return the version pinned in ``pin_dir`` on first use, so a restarted job keeps the same model."""
        path = f"{pin_dir}/{name}-version.json"
        if not files.exists(self.spark, path):
            files.write_json(
                self.spark,
                path,
                {"model_version": self.find(name, stage).model_version},
            )
        return self.get(name, files.read_json(self.spark, path)["model_version"])

    def load(self, version: ModelVersion) -> Model:
        """Load a model version from its run directory or from the catalog's weight tables."""
        model_type = MODEL_TYPES[version.model_name]
        if version.run_id is not None:
            return model_type.load(self.spark, self.run_path(version.run_id, "model"))
        table_name = "linear_terms" if model_type is LinearModel else "encoder_units"
        weights = read_table(self.spark, self.catalog_dir, table_name).filter(
            col("model_id") == version.model_id
        )
        if model_type is LinearModel:
            return LinearModel.from_table(weights, version.intercepts)
        return EncoderModel.from_tables(
            self._catalog_vocabulary, weights, version.intercepts
        )

    def model(self, name: str, stage: str = PRODUCTION) -> Model:
        """Load the latest version of a model in ``stage``."""
        return self.load(self.find(name, stage))

    def register(self, model: Model, run_id: str) -> ModelVersion:
        """Save a run's model and register it as the next version under its name. Idempotent per ``run_id``."""
        if existing := next(
            (version for version in self.versions() if version.run_id == run_id), None
        ):
            return existing
        model.save(self.spark, self.run_path(run_id, "model"))
        with self._lock:
            model_id = 1 + max(
                (version.model_id for version in self.versions()), default=0
            )
            number = 1 + max(
                (version.model_version for version in self.versions(model.name)),
                default=0,
            )
            return self._put(
                ModelVersion(
                    model_id,
                    model.name,
                    number,
                    UNSTAGED,
                    None,
                    list(model.intercepts),
                    run_id,
                )
            )

    def promote(
        self, name: str, version_num: int, stage: str = PRODUCTION
    ) -> ModelVersion:
        """Transition a model version to ``stage``, leaving all other versions unchanged."""
        if stage not in STAGES:
            raise ValueError(f"the stage must be one of {STAGES}")
        with self._lock:
            version = self.get(name, version_num)
            if version.stage == stage:
                return version
            promoted_at = (
                datetime.now(UTC) if stage == PRODUCTION else version.promoted_at
            )
            return self._put(replace(version, stage=stage, promoted_at=promoted_at))

    def run_path(self, run_id: str, artifact: str) -> str:
        """Return the path to a run artifact."""
        return f"{self._own_folder()}/runs/{run_id}/{artifact}"

    def predictions(self, run_id: str) -> DataFrame:
        """Read the evaluation predictions of a run's saved model."""
        return self.spark.read.parquet(self.run_path(run_id, "predictions"))

    def record_run(
        self,
        run_id: str,
        model_name: str,
        params: Mapping,
        metrics: Mapping[str, float | Iterable[float] | None],
    ) -> None:
        """Log a run's parameters and metrics. Multi-valued metrics are written as one row per ``step``."""
        run_metadata = (
            run_id,
            model_name,
            {key: str(value) for key, value in params.items()},
        )
        rows = [
            (*run_metadata, key, step, value)
            for key, values in metrics.items()
            for step, value in (
                enumerate(values) if isinstance(values, Iterable) else [(None, values)]
            )
        ]
        overwrite_table(
            create_small_dataframe(self.spark, rows, _RUN_SCHEMA).coalesce(1),
            self.run_path(run_id, "record"),
        )

    def runs(self) -> DataFrame:
        """Return all run records, with one row per metric and step."""
        if (
            files.find_last_glob_match(self.spark, self._own_folder(), "runs/*/record")
            is None
        ):
            return create_small_dataframe(self.spark, [], _RUN_SCHEMA)
        return self.spark.read.schema(_RUN_SCHEMA).parquet(self.run_path("*", "record"))

    @cached_property
    def _catalog_vocabulary(self) -> pa.Table:
        return collect_vocabulary(
            read_table(self.spark, self.catalog_dir, "subword_vocab")
        )

    def _own_folder(self) -> str:
        if self.path is None:
            raise ValueError("a registry needs a folder of its own to be written to")
        return self.path

    def _put(self, updated: ModelVersion) -> ModelVersion:
        self._own_folder()
        versions = [
            *(
                version
                for version in self.versions()
                if version.model_id != updated.model_id
            ),
            updated,
        ]
        revision = self._list.latest_version() + 1
        self._list.replace(
            create_small_dataframe(
                self.spark, map(astuple, versions), _VERSION_SCHEMA
            ).coalesce(1),
            revision,
        )
        self._cached = revision, sorted(
            versions, key=lambda version: version.model_version
        )
        return updated
