"""Jobs that validate, score and log pending prediction requests."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from moodmill.functions.labels import class_name, top_probability
from moodmill.functions.text import text_hash
from moodmill.functions.times import format_rfc3339
from moodmill.jobs.corpus import read_processed
from moodmill.models.classifier import Classifier
from moodmill.models.registry import PRODUCTION, ModelRegistry
from moodmill.operators.corpus import with_clean_text
from moodmill.operators.ordering import with_position
from moodmill.operators.requests import (
    STATUS_ACCEPTED,
    get_accepted_requests,
    validate,
    with_status,
)
from moodmill.sources.keyed_table import KeyedTable
from moodmill.sources.scratch import stored
from moodmill.sources.served_log import ServedLog
from moodmill.sources.tables import (
    append_rows,
    read_as,
    overwrite_table,
    repartition_if_needed,
)

_PREDICTIONS_SCHEMA = "request_id bigint, model_id bigint, model_version int, label_id int, previous_label_id int, changed boolean"


def read_requests(spark: SparkSession, requests_path: str) -> DataFrame:
    """Read the valid requests, deduplicated and partitioned by request id."""
    return get_accepted_requests(read_as(spark, requests_path, "predict_requests"))


def separate_requests(
    spark: SparkSession, requests_path: str, output_path: str
) -> DataFrame:
    """Deduplicate requests and write each to the ``outcome=accepted`` or ``outcome=rejected`` partition."""
    outcome = when(col("status") == STATUS_ACCEPTED, "accepted").otherwise("rejected")
    requests = validate(read_as(spark, requests_path, "predict_requests")).withColumn(
        "outcome", outcome
    )
    return overwrite_table(requests, output_path, ["outcome"])


def write_predictions(
    model: Classifier, texts: DataFrame, predictions_path: str
) -> DataFrame:
    """Classify keyed texts, add ``label`` and ``probability``, and overwrite the predictions table."""
    derived_columns = {
        "label": class_name(col("label_id")),
        "probability": top_probability(col("logits")),
    }
    return overwrite_table(
        model.classify(texts).withColumns(derived_columns), predictions_path
    )


def score_requests(
    registry: ModelRegistry,
    requests_path: str,
    predictions_path: str,
    model_name: str,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Score all valid requests with the named model at the given stage, and write the predictions."""
    requests = read_requests(registry.spark, requests_path).select("request_id", "text")
    return write_predictions(
        registry.model(model_name, stage), requests, predictions_path
    )


def score_posts(
    registry: ModelRegistry,
    processed_path: str,
    predictions_path: str,
    model_name: str,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Score the processed corpus with the named model at the given stage, and write the predictions."""
    posts = repartition_if_needed(
        read_processed(registry.spark, processed_path).select("post_id", "text"),
        "post_id",
    )
    return write_predictions(registry.model(model_name, stage), posts, predictions_path)


def build_log_entries(
    model: Classifier,
    model_version: int,
    requests: DataFrame,
    last_id: int,
    clean_first: bool = False,
) -> DataFrame:
    """Score requests and build log rows, with ids continuing from ``last_id`` in arrival order. Text is not logged.

    If the model does not report latency, the total scoring time is divided evenly across the requests.
    """
    hashed = requests.withColumn("text_hash", text_hash(col("text")))
    start_time = time.perf_counter()
    predictions = stored(
        model.classify(with_clean_text(hashed) if clean_first else hashed).drop(
            "logits"
        )
    )
    if "latency_ms" not in predictions.columns:
        elapsed_ms = (time.perf_counter() - start_time) * 1000
        predictions = predictions.withColumn(
            "latency_ms", lit(elapsed_ms / max(predictions.count(), 1))
        )
    return with_position(predictions, "request_id").select(
        "request_id",
        (col("position") + last_id).alias("id"),
        format_rfc3339(col("ts")).alias("ts"),
        "text_hash",
        class_name(col("label_id")).alias("label"),
        "label_id",
        "latency_ms",
        lit(model_version).alias("model_version"),
    )


def serve(
    registry: ModelRegistry,
    requests_path: str,
    log_path: str,
    responses_path: str,
    model_name: str = "encoder",
    stage: str = PRODUCTION,
    clean_first: bool = False,
) -> DataFrame:
    """Serve pending requests, append the new predictions to the log, and return the appended rows.

    Every request gets a response: its class and latency, or status 422 if its text is missing or blank.
    Requests already in the log reuse their logged prediction, so reruns add no duplicates. With
    ``clean_first``, texts get the same preprocessing as in training; the logged hash is always of the raw text.
    """
    version = registry.find(model_name, stage)
    served_log = ServedLog(registry.spark, log_path)
    raw_requests = read_as(registry.spark, requests_path, "predict_requests")
    requests = stored(with_status(raw_requests.dropDuplicates(["request_id"])))
    is_accepted = col("status") == STATUS_ACCEPTED
    last_id = served_log.last_id()
    accepted = requests.filter(is_accepted).select(raw_requests.columns)

    # Filter on the id range so the scans below can skip log files that contain only other requests.
    in_range = col("request_id").between(
        *requests.agg(F.min("request_id"), F.max("request_id")).first()
    )
    pending = accepted.join(
        served_log.read().filter(in_range), "request_id", "left_anti"
    )
    append_rows(
        build_log_entries(
            registry.load(version), version.model_version, pending, last_id, clean_first
        ),
        log_path,
    )

    log_entries = served_log.read()
    predictions = log_entries.filter(in_range).join(accepted, "request_id", "left_semi")
    responses = predictions.select(
        "request_id",
        lit(STATUS_ACCEPTED).alias("status"),
        "label",
        "label_id",
        F.round("latency_ms", 2).alias("latency_ms"),
    )
    rejected = requests.filter(~is_accepted).select("request_id", "status", "reason")
    overwrite_table(
        responses.unionByName(rejected, allowMissingColumns=True), responses_path
    )
    return log_entries.filter(col("id") > last_id)


def update_predictions(
    registry: ModelRegistry,
    requests_path: str,
    predictions_path: str,
    model_name: str = "linear",
) -> DataFrame:
    """Upsert the serving model's predictions, recording each request's prior class in ``previous_label_id``.

    Requests whose stored prediction already comes from this model are skipped, so the job is idempotent.
    """
    table = KeyedTable(
        registry.spark, predictions_path, _PREDICTIONS_SCHEMA, ["request_id"]
    )
    serving_version = registry.find(model_name)
    existing = table.read().select(
        "request_id", "model_id", col("label_id").alias("previous_label_id")
    )
    stale = (
        read_requests(registry.spark, requests_path)
        .join(existing, "request_id", "left")
        .filter(~col("model_id").eqNullSafe(serving_version.model_id))
    )
    previous_label_id = coalesce("previous_label_id", "label_id")
    predictions = registry.load(serving_version).classify(
        stale.select("request_id", "previous_label_id", "text")
    )
    updates = {
        "model_id": lit(serving_version.model_id),
        "model_version": lit(serving_version.model_version),
        "previous_label_id": previous_label_id,
        "changed": previous_label_id != col("label_id"),
    }
    table.upsert(predictions.withColumns(updates), table.latest_version() + 1)
    return table.read()


def promote_and_rescore(
    registry: ModelRegistry,
    requests_path: str,
    predictions_path: str,
    model_name: str,
    version: int,
) -> DataFrame:
    """Promote a version to Production and refresh the stored predictions with the resulting serving model."""
    registry.promote(model_name, version)
    return update_predictions(registry, requests_path, predictions_path, model_name)
