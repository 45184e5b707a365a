"""Jobs that train one model, evaluate it on held-out posts, and record, save and register it."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moodmill.jobs.corpus import read_processed
from moodmill.models.finetuning import EpochResult, TuningSettings, fine_tune
from moodmill.models.linear import LinearTrainer
from moodmill.models.registry import Model, ModelRegistry
from moodmill.models.softmax import MAX_ITERATIONS
from moodmill.operators.corpus import filter_known_classes
from moodmill.operators.evaluation import build_classification_report
from moodmill.operators.splitting import with_holdout_flag
from moodmill.operators.subwords import MAX_TOKENS
from moodmill.operators.terms import TERM_SIZES
from moodmill.operators.tfidf import MAX_TERMS, fit_vocabulary
from moodmill.sources.tables import overwrite_table, repartition_if_needed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """A registered model version and its evaluation metrics on the held-out posts."""

    run_id: str
    model_name: str
    model_version: int
    n_train: int
    n_test: int
    accuracy: float
    macro_f1: float


def new_run_id(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def split_corpus(spark: SparkSession, processed_path: str) -> DataFrame:
    """Read the processed posts in the six known classes and flag a stratified 20% split as ``held_out``."""
    posts = filter_known_classes(read_processed(spark, processed_path)).select(
        "post_id", "label", "text"
    )
    return repartition_if_needed(with_holdout_flag(posts), "post_id")


def predict(model: Model, posts: DataFrame) -> DataFrame:
    """Score posts, replacing the ``text`` column with the model's ``prediction``."""
    return model.classify(posts).select(
        *posts.drop("text").columns, col("label_id").alias("prediction")
    )


def quality(predictions: DataFrame) -> dict[str, float]:
    """Return ``n_test``, ``accuracy``, ``macro_f1`` and the classification report metrics, keyed as ``LINE/METRIC``."""
    report = build_classification_report(
        predictions.withColumn("scope", lit("all")), ["scope"]
    ).collect()
    metric_names = ("precision", "recall", "f1", "support")
    metrics = {
        f"{row.line}/{name}": row[name]
        for row in report
        for name in metric_names
        if row[name] is not None
    }
    for line, *scores, support in (row[1:] for row in report):
        formatted_scores = (
            "     " if score is None else f"{score:.3f}" for score in scores
        )
        log.info(
            "%-12s  precision %s  recall %s  f1 %s  support %d",
            line,
            *formatted_scores,
            support,
        )
    return {
        "n_test": metrics.pop("accuracy/support", 0),
        "accuracy": metrics.pop("accuracy/f1", None),
        "macro_f1": metrics.get("macro avg/f1"),
        **metrics,
    }


def _publish_model(
    registry: ModelRegistry,
    model: Model,
    posts: DataFrame,
    model_path: str,
    run_id: str,
    params: Mapping,
    **train_metrics,
) -> TrainingRun:
    """Save a model, score ``posts`` with the reloaded copy, record the run, and only then register the model."""
    model.save(registry.spark, model_path)
    reloaded_model = model.load(registry.spark, model_path)
    predictions = overwrite_table(
        predict(reloaded_model, posts), registry.run_path(run_id, "predictions")
    )
    metrics = {**train_metrics, **quality(predictions.filter("held_out"))}
    registry.record_run(run_id, model.name, params, metrics)
    model_version = registry.register(reloaded_model, run_id).model_version
    summary_metrics = (
        metrics[name] for name in ("n_train", "n_test", "accuracy", "macro_f1")
    )
    return TrainingRun(run_id, model.name, model_version, *summary_metrics)


def fit_linear(
    registry: ModelRegistry,
    posts: DataFrame,
    model_path: str,
    run_id: str,
    c: float = 1.0,
    max_terms: int = MAX_TERMS,
    max_iterations: int = MAX_ITERATIONS,
    words_per_term: Sequence[int] = TERM_SIZES,
    score_all: bool = False,
) -> TrainingRun:
    """Like :func:`train_linear`, but takes posts already split by :func:`split_corpus`.

    The run stores predictions for the held-out posts, or for all posts if ``score_all`` is set.
    """
    train_posts = posts.filter(~col("held_out"))
    with LinearTrainer(
        train_posts, fit_vocabulary(train_posts, max_terms, words_per_term)
    ) as trainer:
        fit_result = trainer.fit(c, max_iterations=max_iterations)
    ngram_sizes = ",".join(map(str, words_per_term))
    params = {
        "c": c,
        "max_terms": max_terms,
        "max_iterations": max_iterations,
        "words_per_term": ngram_sizes,
    }
    train_metrics = {"n_train": trainer.n_rows, "objective": fit_result.objectives}
    posts_to_score = posts if score_all else posts.filter("held_out")
    return _publish_model(
        registry,
        trainer.model(fit_result),
        posts_to_score,
        model_path,
        run_id,
        params,
        **train_metrics,
    )


def train_linear(
    registry: ModelRegistry,
    processed_path: str,
    model_path: str,
    c: float = 1.0,
    max_terms: int = MAX_TERMS,
    max_iterations: int = MAX_ITERATIONS,
    words_per_term: Sequence[int] = TERM_SIZES,
) -> TrainingRun:
    """Train, evaluate, save and register the TF-IDF logistic regression classifier."""
    posts = split_corpus(registry.spark, processed_path)
    return fit_linear(
        registry,
        posts,
        model_path,
        new_run_id("linear"),
        c,
        max_terms,
        max_iterations,
        words_per_term,
    )


def epoch_history(epochs: list[EpochResult]) -> dict:
    """Return the training set size and per-epoch metrics of a fine-tuning run."""
    return {
        "n_train": epochs[0].n_train,
        "train_loss": [epoch.train_loss for epoch in epochs],
        "epoch_accuracy": [epoch.accuracy for epoch in epochs],
        "epoch_macro_f1": [epoch.macro_f1 for epoch in epochs],
    }


def fit_encoder(
    registry: ModelRegistry,
    posts: DataFrame,
    model_path: str,
    run_id: str,
    settings: TuningSettings = TuningSettings(),
) -> tuple[TrainingRun, list[EpochResult]]:
    """Like :func:`train_encoder`, but takes posts already split by :func:`split_corpus`."""
    pretrained = registry.model("encoder")
    weights, epochs = fine_tune(pretrained.network, pretrained.weights, posts, settings)
    params = {**asdict(settings), "max_tokens": MAX_TOKENS}
    fine_tuned = replace(pretrained, weights=weights)
    held_out = posts.filter("held_out")
    return (
        _publish_model(
            registry,
            fine_tuned,
            held_out,
            model_path,
            run_id,
            params,
            **epoch_history(epochs),
        ),
        epochs,
    )


def train_encoder(
    registry: ModelRegistry,
    processed_path: str,
    model_path: str,
    settings: TuningSettings = TuningSettings(),
) -> tuple[TrainingRun, list[EpochResult]]:
    """Fine-tune the serving encoder, evaluating after each epoch, then save and register it."""
    posts = split_corpus(registry.spark, processed_path)
    return fit_encoder(registry, posts, model_path, new_run_id("encoder"), settings)
