"""Plans for scoring requests and posts with registered models and comparing those models."""

from __future__ import annotations

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from moodmill.functions.times import HOUR_S, floor_time
from moodmill.jobs import serving
from moodmill.models.comparison import (
    compare_raw_and_clean_predictions,
    predict_with_each,
    evaluate_models,
)
from moodmill.models.registry import MODEL_TYPES, PRODUCTION, STAGING, Model
from moodmill.operators.corpus import filter_known_classes
from moodmill.operators.evaluation import agreement
from moodmill.plans.inputs import (
    load_repartitioned_posts,
    load_requests_by_day,
    load_accepted_requests,
    copy_served_log,
    open_scratch_registry,
)
from moodmill.sources.scratch import new_scratch_path
from moodmill.sources.tables import create_small_dataframe, table_path

# Maximum number of model versions evaluated in one pass over the test split.
_MODELS_PER_PASS = 8

_VERSION_SCHEMA = "model bigint, model_name string, model_version int, stage string, is_serving boolean"


def _load_serving_models(spark: SparkSession, data_dir: str) -> dict[str, Model]:
    registry = open_scratch_registry(spark, data_dir)
    return {name: registry.model(name) for name in MODEL_TYPES}


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests, rejecting missing or blank text, and return each request's status."""
    requests = serving.separate_requests(
        spark,
        table_path(data_dir, "predict_requests"),
        new_scratch_path(spark, "requests"),
    )
    return requests.select("request_id", "status", "reason", "n_deliveries")


def linear_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving linear model's predicted class and probability for each pending request."""
    paths = table_path(data_dir, "predict_requests"), new_scratch_path(
        spark, "predictions"
    )
    predictions = serving.score_requests(
        open_scratch_registry(spark, data_dir), *paths, "linear"
    )
    return predictions.select(
        "request_id", "label_id", "label", "probability", "n_known"
    )


def neural_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving encoder's logits and predicted class for each processed post."""
    model = open_scratch_registry(spark, data_dir).model("encoder")
    posts = load_repartitioned_posts(spark, data_dir)
    predictions = serving.write_predictions(
        model, posts.select("post_id", "text"), new_scratch_path(spark, "predictions")
    )
    return predictions.select("post_id", "logits", "label_id", "label")


def serve_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pending requests with the serving encoder and return the rows appended to a copy of the log."""
    registry = open_scratch_registry(spark, data_dir)
    requests_path = table_path(data_dir, "predict_requests")
    log_entries = serving.serve(
        registry,
        requests_path,
        copy_served_log(spark, data_dir).path,
        new_scratch_path(spark, "responses"),
    )
    return log_entries.drop("model_version")


def promote_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests, promote the staged linear model, and return the predictions after rescoring."""
    registry = open_scratch_registry(spark, data_dir)
    paths = table_path(data_dir, "predict_requests"), new_scratch_path(
        spark, "predictions"
    )
    predictions = serving.update_predictions(registry, *paths, "linear")
    if staged_version := registry.highest("linear", STAGING):
        predictions = serving.promote_and_rescore(
            registry, *paths, "linear", staged_version.model_version
        )
    return predictions.drop("model_id")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three terms contributing to the serving linear model's prediction for each request."""
    return (
        open_scratch_registry(spark, data_dir)
        .model("linear")
        .explain(load_accepted_requests(spark, data_dir), "request_id")
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving linear model's hourly out-of-vocabulary rate on incoming requests."""
    hour_start = floor_time(col("ts"), HOUR_S).alias("hour_start")
    requests = load_accepted_requests(spark, data_dir).select(
        "request_id", hour_start, "text"
    )
    token_counts = (
        open_scratch_registry(spark, data_dir)
        .model("linear")
        .count_known_tokens(requests)
    )
    n_unknown = F.sum("n_tokens") - F.sum("n_known")
    return token_counts.groupBy("hour_start").agg(
        count("*").alias("n_requests"),
        F.sum("n_tokens").alias("n_tokens"),
        n_unknown.alias("n_unknown"),
        try_divide(n_unknown, F.sum("n_tokens")).alias("unknown_share"),
        count_if(col("n_known") == 0).alias("n_blind"),
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the training-serving skew caused by training on cleaned text but scoring raw text."""
    return compare_raw_and_clean_predictions(
        _load_serving_models(spark, data_dir), load_accepted_requests(spark, data_dir)
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prediction agreement between the two serving models."""
    predictions = predict_with_each(
        _load_serving_models(spark, data_dir), load_requests_by_day(spark, data_dir)
    )
    predicted_classes = predictions.select(
        "request_day", "predictions.linear", "predictions.encoder"
    )
    return agreement(predicted_classes, ["request_day"], "linear", "encoder")


def registered_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro-F1 on the test split for each registered model version."""
    registry = open_scratch_registry(spark, data_dir)
    versions = [
        version for version in registry.versions() if version.model_name in MODEL_TYPES
    ]
    test_posts = filter_known_classes(
        load_repartitioned_posts(spark, data_dir).filter(col("split") == "test")
    )
    metric_dfs = [
        create_small_dataframe(
            spark, [], "model bigint, n_posts bigint, accuracy double, macro_f1 double"
        )
    ]
    for batch in batched(versions, _MODELS_PER_PASS):
        models = {version.model_id: registry.load(version) for version in batch}
        metric_dfs.append(
            evaluate_models(
                predict_with_each(models, test_posts.select("post_id", "label", "text"))
            )
        )

    version_rows = [
        (
            v.model_id,
            v.model_name,
            v.model_version,
            v.stage,
            v == registry.highest(v.model_name, PRODUCTION),
        )
        for v in versions
    ]
    versions_df = create_small_dataframe(spark, version_rows, _VERSION_SCHEMA)
    return (
        versions_df.join(reduce(DataFrame.unionByName, metric_dfs), "model", "left")
        .fillna({"n_posts": 0})
        .drop("model")
    )
