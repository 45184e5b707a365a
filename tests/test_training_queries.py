"""Metrics reported by the training queries match metrics recomputed from the models' predictions."""

import json

import numpy as np
import pytest

from moodmill.plans import corpus, scoring, training
from moodmill.plans.inputs import processed_posts
from moodmill.sources.tables import read_table


def compute_training_metrics(predictions_pdf):
    """Return the train and test row counts, and the accuracy and macro-F1 on the test set."""
    test_pdf = predictions_pdf[predictions_pdf.held_out]
    class_masks = [
        (test_pdf.label == label, test_pdf.prediction == label)
        for label in {*test_pdf.label, *test_pdf.prediction}
    ]
    f1_scores = [
        2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())
        for y_true, y_pred in class_masks
    ]
    return (
        len(predictions_pdf) - len(test_pdf),
        len(test_pdf),
        (test_pdf.label == test_pdf.prediction).mean(),
        np.mean(f1_scores),
    )


@pytest.fixture(scope="module")
def linear_figures(spark, tiny_dir):
    return compute_training_metrics(
        training.train_linear_model(spark, tiny_dir).toPandas()
    )


@pytest.fixture(scope="module")
def epochs(spark, tiny_dir):
    return sorted(training.finetune_encoder(spark, tiny_dir).collect())


def test_linear_run_logs_metrics_and_params(spark, tiny_dir, linear_figures):
    rows = training.training_metrics(spark, tiny_dir).orderBy("step").collect()
    final_metrics = {row.key: row.value for row in rows if row.step is None}
    assert [
        final_metrics[key] for key in ("n_train", "n_test", "accuracy", "macro_f1")
    ] == pytest.approx(linear_figures)
    objectives = [row.value for row in rows if row.key == "objective"]
    assert len(objectives) > 1 and objectives == sorted(objectives, reverse=True)
    assert (
        json.loads(rows[0].params).items() >= {"c": "1.0", "max_terms": "50000"}.items()
    )


def test_epoch_zero_metrics_match_serving_encoder(spark, tiny_dir, epochs):
    scored_df = scoring.neural_score(spark, tiny_dir).selectExpr(
        "post_id", "logits", "label_id AS prediction"
    )
    predictions_pdf = scored_df.join(
        corpus.stratified_split(spark, tiny_dir), "post_id"
    ).toPandas()
    losses = [
        np.logaddexp.reduce(row.logits) - row.logits[row.label]
        for row in predictions_pdf[~predictions_pdf.held_out].itertuples()
    ]
    n_train, n_test, accuracy, macro_f1 = compute_training_metrics(predictions_pdf)
    expected = {
        "n_train": n_train,
        "n_test": n_test,
        "accuracy": accuracy,
        "macro_f1": macro_f1,
    }
    assert epochs[0].asDict() == pytest.approx(
        {"epoch": 0, "train_loss": np.mean(losses), **expected}
    )
    assert [
        epoch.epoch for epoch in sorted(epochs, key=lambda epoch: -epoch.train_loss)
    ] == [0, 1, 2, 3]


def test_train_all_models_matches_individual_training_runs(
    spark, tiny_dir, linear_figures, epochs
):
    metric_names = "n_train", "n_test", "accuracy", "macro_f1"
    result_df = training.train_all_models(spark, tiny_dir).select(
        "model_name", "n_raw", "n_processed", *metric_names
    )
    metrics_by_model = {row.model_name: row[1:] for row in result_df.collect()}
    row_counts = (
        read_table(spark, tiny_dir, "raw_posts").count(),
        processed_posts(spark, tiny_dir).count(),
    )
    assert metrics_by_model["linear"] == pytest.approx((*row_counts, *linear_figures))
    assert metrics_by_model["encoder"] == pytest.approx(
        (*row_counts, *(epochs[-1][name] for name in metric_names))
    )
