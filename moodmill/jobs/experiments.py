"""Model training experiments. Each takes DataFrames and records its run in the registry."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from moodmill.functions.columns import is_finite_vector
from moodmill.functions.labels import softmax
from moodmill.jobs.training import new_run_id, quality
from moodmill.models.comparison import predict_with_each, evaluate_models
from moodmill.models.linear import LinearModel, LinearTrainer
from moodmill.models.registry import ModelRegistry
from moodmill.operators.corpus import (
    deduplicate_with_counts,
    with_clean_text,
    filter_known_classes,
)
from moodmill.operators.evaluation import compute_roc_auc
from moodmill.operators.splitting import independent_quotas, with_holdout_flag
from moodmill.operators.tfidf import fit_vocabulary
from moodmill.sources.scratch import checkpoint_dataframe

STRENGTHS = (0.1, 1.0, 10.0, 100.0)
EMBEDDING_SIZE = 32

# Converging to within 0.1% of the minimum objective is sufficient to rank candidates or texts.
_RANKING_TOLERANCE = 1e-3


class Candidate(NamedTuple):
    """A candidate regularisation strength and its validation metrics."""

    c: float
    n_train: int
    n_validation: int
    accuracy: float
    macro_f1: float
    is_best: bool


def _filter_split(processed: DataFrame, split: str) -> DataFrame:
    return processed.filter(col("split") == split).select("post_id", "label", "text")


def _build_trainer(processed: DataFrame) -> LinearTrainer:
    """Build a trainer whose vocabulary is fitted on the full train split, including posts with unknown labels."""
    train_df = _filter_split(processed, "train")
    return LinearTrainer(filter_known_classes(train_df), fit_vocabulary(train_df))


def _validation_metrics(predictions_df: DataFrame) -> dict[str | int, dict]:
    """Return validation metrics by model key, or an empty dict if there are no posts."""
    metric_names = ("n_validation", "accuracy", "macro_f1")
    return {
        key: dict(zip(metric_names, values))
        for key, *values in evaluate_models(predictions_df).collect()
    }


def fit_coefficients(
    registry: ModelRegistry, processed: DataFrame, c: float = 1.0
) -> DataFrame:
    """Fit the linear classifier on the train split and return a ``weight`` per class and term."""
    with _build_trainer(processed) as trainer:
        fit = trainer.fit(c)
    registry.record_run(
        new_run_id("coefficients"),
        LinearModel.name,
        {"c": c},
        {"objective": fit.objectives},
    )
    return trainer.coefficients(fit)


def search_regularization(
    registry: ModelRegistry,
    processed: DataFrame,
    model_path: str,
    strengths: Sequence[float] = STRENGTHS,
) -> list[Candidate]:
    """Grid-search ``c`` on the train split, and save the model with the best macro-F1 on the validation split.

    Features are built once, each fit warm-starts from the previous one, and all models are evaluated in one pass.
    """
    validation_df = filter_known_classes(_filter_split(processed, "validation"))
    if validation_df.isEmpty():
        raise ValueError("the validation split is empty")
    strengths, fits = sorted(strengths), []
    with _build_trainer(processed) as trainer:
        for c in strengths:
            fits.append(
                trainer.fit(
                    c, start=fits[-1] if fits else None, tolerance=_RANKING_TOLERANCE
                )
            )
    models = {i: trainer.model(fit) for i, fit in enumerate(fits)}
    results = _validation_metrics(predict_with_each(models, validation_df))

    search_id = new_run_id("search")
    for i, c in enumerate(strengths):
        metrics = {**results[i], "objective": fits[i].objectives}
        registry.record_run(f"{search_id}-{c}", LinearModel.name, {"c": c}, metrics)
    best_index = max(models, key=lambda i: results[i]["macro_f1"])
    models[best_index].save(registry.spark, model_path)
    return [
        Candidate(c, trainer.n_rows, **results[i], is_best=i == best_index)
        for i, c in enumerate(strengths)
    ]


def refit_with_streamed(
    registry: ModelRegistry, processed: DataFrame, streamed: DataFrame
) -> DataFrame:
    """Refit the serving linear model's weights on the train split plus streamed posts, and register the result.

    The topic replays every split, so rows whose text matches a validation post are excluded to avoid data leakage.
    Returns each validation post with the predictions of the old and new models.
    """
    serving_model = registry.model(LinearModel.name)
    validation_df = checkpoint_dataframe(
        filter_known_classes(_filter_split(processed, "validation"))
    )
    combined_df = (
        _filter_split(processed, "train")
        .drop("post_id")
        .unionByName(streamed.select("label", "text"))
    )
    train_df = deduplicate_with_counts(filter_known_classes(combined_df)).join(
        deduplicate_with_counts(validation_df.select("text")), "digest", "left_anti"
    )
    with LinearTrainer(train_df, serving_model.terms, "digest") as trainer:
        fit = trainer.fit()
    new_model = trainer.model(fit)

    predictions_df = checkpoint_dataframe(
        predict_with_each({"old": serving_model, "new": new_model}, validation_df)
    )
    metrics = {"n_train": trainer.n_rows, "objective": fit.objectives}
    for model_key, model_metrics in _validation_metrics(predictions_df).items():
        metrics |= {
            f"{model_key}_{name}": value for name, value in model_metrics.items()
        }
    run_id = new_run_id("refit")
    params = {"c": 1.0, "base_version": registry.find(LinearModel.name).model_version}
    registry.record_run(run_id, new_model.name, params, metrics)
    registry.register(new_model, run_id)
    prediction_cols = (
        col("predictions")[model_key].alias(f"{model_key}_prediction")
        for model_key in ("old", "new")
    )
    return predictions_df.select("post_id", "label", *prediction_cols)


def train_embedding_head(
    registry: ModelRegistry,
    embeddings: DataFrame,
    raw: DataFrame,
    model_path: str,
    size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Train and save a logistic regression head on frozen encoder embeddings, then score every valid post."""
    valid_embeddings_df = embeddings.filter(is_finite_vector(col("embedding"), size))
    labelled_df = checkpoint_dataframe(
        valid_embeddings_df.join(
            filter_known_classes(raw.select("post_id", "label")), "post_id"
        )
    )
    if labelled_df.isEmpty():
        raise ValueError("there are no posts to train on")
    posts_df = with_holdout_flag(labelled_df).withColumn(
        "features", array_to_vector(col("embedding"))
    )

    params = {"family": "multinomial", "regParam": 1e-3, "maxIter": 100, "tol": 1e-4}
    head = LogisticRegression(**params).fit(posts_df.filter(~col("held_out")))
    head.write().overwrite().save(f"{model_path}/head")
    predictions_df = head.transform(posts_df).select(
        "post_id", "label", "held_out", col("prediction").cast("int")
    )
    metrics = {
        "train_loss": head.summary.objectiveHistory,
        **quality(predictions_df.filter("held_out")),
    }
    registry.record_run(new_run_id("head"), "embedding_head", params, metrics)
    return predictions_df


def detect_text_drift(
    registry: ModelRegistry, processed: DataFrame, requests: DataFrame
) -> tuple[DataFrame, float]:
    """Train a domain classifier to distinguish requests from corpus posts using only their cleaned text.

    Returns each text's ``request_probability`` and the drift score: the ROC AUC on a 20% holdout
    stratified by origin, which is about 0.5 if the two are indistinguishable.
    """
    posts_df = processed.select(
        lit(0).alias("label"), col("post_id").alias("text_id"), "text"
    )
    requests_df = with_clean_text(
        requests.select(
            lit(1).alias("label"), col("request_id").alias("text_id"), "text"
        )
    )
    texts_df = with_holdout_flag(
        checkpoint_dataframe(posts_df.unionByName(requests_df)),
        key="text_id",
        quotas=independent_quotas,
    )
    train_df = texts_df.filter(~col("held_out"))
    with LinearTrainer(train_df, fit_vocabulary(train_df), "text_id") as trainer:
        fit = trainer.fit(tolerance=_RANKING_TOLERANCE)

    # Round to remove floating-point noise that depends on the order in which a text's terms are summed.
    probability = F.round(softmax(col("logits"))[1], 9)
    is_request = col("label") == 1
    origin = when(is_request, "request").otherwise("post").alias("origin")
    scored_df = trainer.model(fit).classify(texts_df)
    scored_df = checkpoint_dataframe(
        scored_df.select(
            origin, "text_id", "held_out", probability.alias("request_probability")
        )
    )
    auc_df = compute_roc_auc(
        scored_df.filter("held_out"),
        [],
        col("request_probability"),
        col("origin") == "request",
    )
    drift_score = auc_df.collect()[0].auc
    metrics = {
        "n_train": trainer.n_rows,
        "objective": fit.objectives,
        "drift_score": drift_score,
    }
    registry.record_run(new_run_id("text-drift"), "text_drift", {"c": 1.0}, metrics)
    return scored_df, drift_score
