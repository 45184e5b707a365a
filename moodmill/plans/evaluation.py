"""Evaluation reports built from the holdout logits recorded after each training epoch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators import evaluation
from moodmill.operators.calibration import fit_temperatures
from moodmill.operators.evaluation import (
    EPOCH_KEYS,
    deduplicate_logits,
    deduplicate_predictions,
    filter_final_epochs,
)
from moodmill.sources.tables import read_table


def _read_eval_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_logits")


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro-F1 and loss per run and epoch, and flag each run's best epoch."""
    return evaluation.compute_epoch_metrics(_read_eval_logits(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus summary rows, for each run and epoch."""
    return evaluation.build_classification_report(
        deduplicate_predictions(_read_eval_logits(spark, data_dir)), EPOCH_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run and epoch."""
    return evaluation.compute_confusion_matrix(
        deduplicate_predictions(_read_eval_logits(spark, data_dir)), EPOCH_KEYS
    )


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most confident misclassifications per run and class, with the post text."""
    return evaluation.find_confident_errors(
        _read_eval_logits(spark, data_dir), read_table(spark, data_dir, "raw_posts")
    )


def class_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC per run, epoch and class."""
    return evaluation.compute_class_roc_auc(_read_eval_logits(spark, data_dir))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runs pairwise on the posts that both evaluated."""
    return evaluation.compare_runs(_read_eval_logits(spark, data_dir))


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's final-epoch accuracy and macro-F1 with 95% bootstrap confidence intervals."""
    return evaluation.compute_bootstrap_intervals(
        deduplicate_predictions(
            filter_final_epochs(_read_eval_logits(spark, data_dir))
        ),
        ["run_id"],
    )


def temperature_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the softmax temperature that best calibrates the probabilities of each run and epoch."""
    return fit_temperatures(
        deduplicate_logits(_read_eval_logits(spark, data_dir)), EPOCH_KEYS
    )
