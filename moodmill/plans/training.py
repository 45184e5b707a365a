"""Training runs on the data directory's corpus. New models are registered in a scratch copy of its model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.jobs import experiments, training, workflows
from moodmill.operators.messages import extract_valid_posts
from moodmill.plans.inputs import (
    load_repartitioned_posts,
    create_processed_table,
    open_scratch_registry,
)
from moodmill.sources.scratch import new_scratch_path
from moodmill.sources.tables import (
    read_table,
    create_small_dataframe,
    repartition_if_needed,
    table_path,
)

_EPOCH_SCHEMA = "epoch int, n_train bigint, n_test bigint, train_loss double, accuracy double, macro_f1 double"
_QUALITY_COLUMNS = "n_train bigint, n_test bigint, accuracy double, macro_f1 double"


def _get_run_metrics(run: training.TrainingRun) -> tuple:
    return run.n_train, run.n_test, run.accuracy, run.macro_f1


def train_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the linear classifier; return the saved model's prediction for every post."""
    posts = training.split_corpus(spark, create_processed_table(spark, data_dir))
    model_path = new_scratch_path(spark, "model")
    registry = open_scratch_registry(spark, data_dir)
    run = training.fit_linear(
        registry, posts, model_path, training.new_run_id("linear"), score_all=True
    )
    return registry.predictions(run.run_id)


def training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear classifier; return its logged objective per iteration and its holdout metrics."""
    registry = open_scratch_registry(spark, data_dir)
    training.train_linear(
        registry,
        create_processed_table(spark, data_dir),
        new_scratch_path(spark, "model"),
    )
    return registry.runs().selectExpr(
        "model_name", "to_json(params) AS params", "key", "step", "value"
    )


def finetune_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune and register the serving encoder; return loss and metrics before and after each epoch."""
    registry = open_scratch_registry(spark, data_dir)
    _, epoch_metrics = training.train_encoder(
        registry,
        create_processed_table(spark, data_dir),
        new_scratch_path(spark, "model"),
    )
    return create_small_dataframe(spark, epoch_metrics, _EPOCH_SCHEMA)


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the corpus and train both models on the same split; return one row per model."""
    paths = (
        table_path(data_dir, "raw_posts"),
        new_scratch_path(spark, "processed"),
        new_scratch_path(spark, "models"),
    )
    result = workflows.train_all(
        open_scratch_registry(spark, data_dir), *paths, training.new_run_id("training")
    )
    rows = [
        (
            run.model_name,
            run.model_version,
            result.n_raw,
            result.n_processed,
            *_get_run_metrics(run),
        )
        for run in result.runs
    ]
    schema = f"model_name string, model_version int, n_raw bigint, n_processed bigint, {_QUALITY_COLUMNS}"
    return create_small_dataframe(spark, rows, schema)


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain both models if drift is detected; otherwise their version and metric columns are null."""
    runs = workflows.retrain_on_drift(
        open_scratch_registry(spark, data_dir),
        create_processed_table(spark, data_dir),
        table_path(data_dir, "prediction_log"),
        f"{new_scratch_path(spark, 'drift')}/verdict.json",
        new_scratch_path(spark, "models"),
        training.new_run_id("retraining"),
    )
    rows = [
        (run.model_name, True, run.model_version, *_get_run_metrics(run))
        for run in runs
    ]
    schema = f"model_name string, drift_detected boolean, new_version int, {_QUALITY_COLUMNS}"
    return create_small_dataframe(
        spark, rows or [(name, False) for name in workflows.MODEL_NAMES], schema
    )


def logreg_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear classifier's coefficients, fitted on the train split; the empty term is the intercept."""
    return experiments.fit_coefficients(
        open_scratch_registry(spark, data_dir),
        load_repartitioned_posts(spark, data_dir),
    )


def regularization_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear classifier's validation metrics for four regularisation strengths."""
    candidates = experiments.search_regularization(
        open_scratch_registry(spark, data_dir),
        load_repartitioned_posts(spark, data_dir),
        new_scratch_path(spark, "model"),
    )
    schema = "c double, n_train bigint, n_validation bigint, accuracy double, macro_f1 double, is_best boolean"
    return create_small_dataframe(spark, candidates, schema)


def refit_on_streamed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the serving linear model with the topic's posts; return old and new validation predictions."""
    streamed_posts = extract_valid_posts(
        repartition_if_needed(
            read_table(spark, data_dir, "post_messages").select("msg_value")
        )
    )
    registry = open_scratch_registry(spark, data_dir)
    return experiments.refit_with_streamed(
        registry, load_repartitioned_posts(spark, data_dir), streamed_posts
    )


def embedding_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a six-class head on frozen post embeddings; return its prediction for every valid post."""
    embeddings = read_table(spark, data_dir, "post_embeddings")
    raw_posts = read_table(spark, data_dir, "raw_posts")
    registry = open_scratch_registry(spark, data_dir)
    return experiments.train_embedding_head(
        registry, embeddings, raw_posts, new_scratch_path(spark, "model")
    )
