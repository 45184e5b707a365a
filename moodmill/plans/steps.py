"""Individual job steps, each applied to a full table so that its output can be inspected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, lower, posexplode

from moodmill.functions import labels, metrics, text
from moodmill.functions.columns import finite_or_null
from moodmill.functions.messages import encode_post
from moodmill.functions.times import format_rfc3339
from moodmill.jobs.training import predict
from moodmill.models.linear import LinearModel
from moodmill.operators import corpus, drift
from moodmill.operators.evaluation import EPOCH_KEYS, deduplicate_predictions
from moodmill.operators.messages import decode_records
from moodmill.operators.prediction_log import DRIFT_WINDOW
from moodmill.operators.traffic import get_prediction_calls
from moodmill.plans.inputs import (
    load_repartitioned_posts,
    processed_posts,
    open_served_log,
    load_accepted_requests,
    open_scratch_registry,
)
from moodmill.sources.scratch import new_scratch_path
from moodmill.sources.tables import read_raw_posts, read_table, table_path


def _select_from_raw_posts(
    spark: SparkSession, data_dir: str, name: str, value: Column
) -> DataFrame:
    return read_table(spark, data_dir, "raw_posts").select("post_id", value.alias(name))


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw post files into one DataFrame."""
    return read_raw_posts(spark, table_path(data_dir, "raw_posts"))


def posts_of_named_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw posts in the train, test and validation splits."""
    return raw_posts(spark, data_dir).filter(col("split").isin(*corpus.SPLITS))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and column names for each split, including unexpected splits."""
    posts = raw_posts(spark, data_dir)
    return posts.groupBy("split").agg(
        count("*").alias("n_rows"), lit(", ".join(posts.columns)).alias("column_names")
    )


def named_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class name for each labelled post."""
    labelled_posts = read_table(spark, data_dir, "raw_posts").dropna(subset="label")
    return labelled_posts.select(
        "post_id", "label", labels.class_name(col("label")).alias("label_name")
    )


def complete_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw posts with non-null text and label."""
    return corpus.filter_complete_posts(read_table(spark, data_dir, "raw_posts"))


def lowered_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text after lowercasing, the first cleaning step."""
    return _select_from_raw_posts(spark, data_dir, "text", lower("text"))


def texts_without_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text after link removal, the second cleaning step."""
    return _select_from_raw_posts(
        spark, data_dir, "text", text.strip_links(lower("text"))
    )


def texts_without_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text after symbol removal, the third cleaning step."""
    return _select_from_raw_posts(
        spark, data_dir, "text", text.strip_symbols(text.strip_links(lower("text")))
    )


def trimmed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text after the final cleaning step, before any rows are filtered out."""
    return _select_from_raw_posts(spark, data_dir, "text", text.clean_text(col("text")))


def cleaned_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the character count of each cleaned text."""
    return _select_from_raw_posts(
        spark, data_dir, "text_length", length(text.clean_text(col("text")))
    )


def nonempty_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-empty cleaned texts, labelled or not."""
    texts = read_table(spark, data_dir, "raw_posts").select("post_id", "text")
    return corpus.with_clean_text(texts).filter(col("text") != "")


def long_enough_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned texts, labelled or not, that meet the processed table's minimum length."""
    return nonempty_texts(spark, data_dir).filter(
        length("text") >= corpus.MIN_TEXT_LENGTH
    )


def posts_as_streamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw posts as streaming ingestion does, without the minimum length filter."""
    return corpus.clean_posts(read_table(spark, data_dir, "raw_posts"))


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each processed post into tokens and their positions."""
    tokens = posexplode(text.tokens(col("text"))).alias("position", "token")
    return load_repartitioned_posts(spark, data_dir).select("post_id", tokens)


def encoded_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each raw post to its JSON message payload."""
    return _select_from_raw_posts(
        spark, data_dir, "message", encode_post(col("text"), col("label"))
    )


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the text and label of each topic record and flag malformed records."""
    return decode_records(read_table(spark, data_dir, "post_messages")).drop(
        "msg_ts", "msg_value"
    )


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and label of each well-formed message, before cleaning."""
    return (
        decoded_records(spark, data_dir)
        .filter(~col("is_malformed"))
        .select("text", "label")
    )


def request_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the text hash that would be logged for each pending request."""
    return load_accepted_requests(spark, data_dir).select(
        "request_id", text.text_hash(col("text")).alias("text_hash")
    )


def request_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each pending request's timestamp as RFC 3339, matching the prediction log."""
    return load_accepted_requests(spark, data_dir).select(
        "request_id", format_rfc3339(col("ts")).alias("ts")
    )


def call_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction request's latency in milliseconds, rounded to two decimal places as in responses."""
    calls = get_prediction_calls(
        read_table(spark, data_dir, "request_log"), "duration_s"
    )
    return calls.select(
        "call_id",
        F.round(finite_or_null(col("duration_s")) * 1000, 2).alias("latency_ms"),
    )


def recorded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class (argmax of the recorded logits) per run, epoch and post."""
    return deduplicate_predictions(read_table(spark, data_dir, "eval_logits"))


def recorded_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per run and epoch."""
    return (
        recorded_predictions(spark, data_dir)
        .groupBy(*EPOCH_KEYS)
        .agg(metrics.accuracy())
    )


def recorded_macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro-F1 per run and epoch."""
    return (
        recorded_predictions(spark, data_dir)
        .groupBy(*EPOCH_KEYS)
        .agg(metrics.macro_f1())
    )


def predictions_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the serving linear model, then score the processed posts."""
    model_path = new_scratch_path(spark, "model")
    open_scratch_registry(spark, data_dir).model(LinearModel.name).save(
        spark, model_path
    )
    return predict(
        LinearModel.load(spark, model_path),
        load_repartitioned_posts(spark, data_dir).select("post_id", "label", "text"),
    )


def total_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all served predictions."""
    return read_table(spark, data_dir, "prediction_log").agg(
        count("*").alias("total_predictions")
    )


def baseline_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels used as the drift test baseline."""
    return drift.select_baseline_labels(processed_posts(spark, data_dir))


def latest_label_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all drift distances and statistics between the latest 1,000 predictions and the training labels."""
    baseline = drift.build_label_baseline(processed_posts(spark, data_dir))
    return baseline.compare(open_served_log(spark, data_dir).newest(DRIFT_WINDOW))
