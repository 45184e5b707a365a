"""Multi-stage workflows: full training and daily drift-triggered retraining.

Workflows that train both models take a ``run_id``, such as the run date. Rerunning with the same id
skips completed stages and does not register a model twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import cache, partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from moodmill.jobs.corpus import preprocess, write_processed
from moodmill.jobs.monitoring import drift_was_detected, report_drift
from moodmill.jobs.training import (
    TrainingRun,
    fit_encoder,
    fit_linear,
    new_run_id,
    split_corpus,
)
from moodmill.models.registry import ModelRegistry
from moodmill.sources import files
from moodmill.sources.tables import read_tree

log = logging.getLogger(__name__)

MODEL_NAMES = ("linear", "encoder")


@dataclass(frozen=True)
class FullTrainingResult:
    """The row counts before and after cleaning, and one training run per model."""

    n_raw: int
    n_processed: int
    runs: list[TrainingRun]


@dataclass(frozen=True)
class ScoredCorpus:
    """The row counts before and after cleaning, the training run, and predictions for all posts in a known class."""

    n_raw: int
    n_processed: int
    run: TrainingRun
    predictions: DataFrame


def _run_stage(
    registry: ModelRegistry, run_id: str, name: str, action: Callable[[], dict]
) -> dict:
    """Return a completed stage's saved result, or run the stage with one retry and save its result."""
    marker_path = registry.run_path(run_id, f"stages/{name}.json")
    result = files.read_json(registry.spark, marker_path)
    if result is None:
        try:
            result = action()
        except Exception:
            log.exception("the stage %s failed and is tried once more", name)
            result = action()
        files.write_json(registry.spark, marker_path, result)
    return result


def _make_training_stage_runner(
    registry: ModelRegistry, processed_path: str, models_path: str, run_id: str
) -> Callable[[str], TrainingRun]:
    """Return a function that runs the named model's training stage. The corpus is split on first use and reused."""
    get_posts = cache(lambda: split_corpus(registry.spark, processed_path))

    def train(name: str) -> dict:
        fit_args = registry, get_posts(), f"{models_path}/{name}", f"{run_id}-{name}"
        return asdict(
            fit_linear(*fit_args) if name == "linear" else fit_encoder(*fit_args)[0]
        )

    return lambda name: TrainingRun(
        **_run_stage(registry, run_id, name, partial(train, name))
    )


def train_all(
    registry: ModelRegistry,
    raw_path: str,
    processed_path: str,
    models_path: str,
    run_id: str,
) -> FullTrainingResult:
    """Clean the corpus, then train the linear model followed by the encoder on the same split."""

    def clean() -> dict:
        result = preprocess(registry.spark, raw_path, processed_path)
        return {"n_raw": result.n_raw, "n_processed": result.n_processed}

    counts = _run_stage(registry, run_id, "clean", clean)
    train = _make_training_stage_runner(registry, processed_path, models_path, run_id)
    return FullTrainingResult(**counts, runs=[train(name) for name in MODEL_NAMES])


def train_and_score(
    registry: ModelRegistry, raw_path: str, processed_path: str, model_path: str
) -> ScoredCorpus:
    """Clean the raw files, train the linear model, and score every post with it.

    The input needs only ``text`` and ``label``, and the processed files have no ids. Posts are never deduplicated.
    """
    cleaned = write_processed(
        read_tree(registry.spark, raw_path, "streamed_posts"), processed_path
    )
    posts = split_corpus(registry.spark, processed_path)
    run = fit_linear(registry, posts, model_path, new_run_id("linear"), score_all=True)
    predictions = posts.join(
        registry.predictions(run.run_id).select("post_id", "prediction"), "post_id"
    )
    columns = "text", "label", "held_out", "prediction"
    return ScoredCorpus(
        cleaned.n_raw, cleaned.n_processed, run, predictions.select(*columns)
    )


def retrain_on_drift(
    registry: ModelRegistry,
    processed_path: str,
    log_path: str,
    verdict_path: str,
    models_path: str,
    run_id: str,
) -> list[TrainingRun]:
    """Write the drift result and, only if the stored result reports drift, retrain both models concurrently.

    New versions are registered without a stage, so the serving models are unchanged.
    """
    spark = registry.spark
    _run_stage(
        registry,
        run_id,
        "drift",
        lambda: report_drift(spark, processed_path, log_path, verdict_path)._asdict(),
    )
    if not drift_was_detected(spark, verdict_path):
        return []
    train = _make_training_stage_runner(registry, processed_path, models_path, run_id)
    with ThreadPoolExecutor(len(MODEL_NAMES)) as pool:
        return list(pool.map(inheritable_thread_target(spark)(train), MODEL_NAMES))
