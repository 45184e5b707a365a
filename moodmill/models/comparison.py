"""Compare predictions across models or text variants in a single pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode_outer,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    posexplode,
)

from moodmill.functions.labels import argmax
from moodmill.functions.metrics import accuracy, macro_f1
from moodmill.functions.text import clean_text
from moodmill.models.linear import LinearModel, score_models
from moodmill.models.registry import Model
from moodmill.operators.terms import get_passthrough_columns


def predict_with_each(models: Mapping[str | int, Model], texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``predictions``, a map from model key to predicted class."""
    linear_keys = [
        key for key, model in models.items() if isinstance(model, LinearModel)
    ]
    encoder_keys = [key for key in models if key not in linear_keys]
    encoded = texts.withColumns(
        {
            f"class_{i}": models[k].predict(col("text"))
            for i, k in enumerate(encoder_keys)
        }
    )
    prediction_cols = [
        *(argmax(col(f"logits_{i}")) for i in range(len(linear_keys))),
        *(col(f"class_{i}") for i in range(len(encoder_keys))),
    ]
    prediction_map = map_from_arrays(
        lit(linear_keys + encoder_keys), array(*prediction_cols)
    )
    scored = score_models([models[key] for key in linear_keys], encoded)
    return scored.select(
        *get_passthrough_columns(texts), prediction_map.alias("predictions")
    )


def evaluate_models(predictions: DataFrame) -> DataFrame:
    """Compute ``n_posts``, ``accuracy`` and ``macro_f1`` per ``model`` from ``label`` and ``predictions``."""
    exploded = predictions.select(
        "label", explode_outer("predictions").alias("model", "prediction")
    )
    return exploded.groupBy("model").agg(
        count("*").alias("n_posts"), accuracy(), macro_f1()
    )


def compare_raw_and_clean_predictions(
    models: Mapping[str, Model], requests: DataFrame
) -> DataFrame:
    """Count requests by model, raw-text prediction and cleaned-text prediction.

    Texts unchanged by cleaning are classified only once.
    """
    text_variants = posexplode(array_distinct(array("text", clean_text(col("text")))))
    predictions = predict_with_each(
        models, requests.select("request_id", text_variants.alias("form", "text"))
    )
    counts = (
        predictions.select(
            "request_id",
            "form",
            explode_outer("predictions").alias("model_name", "label_id"),
        )
        .groupBy("request_id", "model_name")
        .agg(
            min_by("label_id", "form").alias("raw_label_id"),
            max_by("label_id", "form").alias("clean_label_id"),
        )
        .groupBy("model_name", "raw_label_id", "clean_label_id")
        .agg(count("*").alias("n_requests"))
    )
    return counts.withColumn(
        "share",
        col("n_requests") / F.sum("n_requests").over(Window.partitionBy("model_name")),
    )
