"""Multi-pass computations produce the same results after all executor state is lost."""

import pytest

from moodmill.models import finetuning, softmax
from moodmill.operators import calibration
from moodmill.plans import drift, features, training
from tests.support import assert_tables_equal, simulate_executor_loss


@pytest.mark.parametrize(
    ("query", "module", "one_pass"),
    [
        (training.logreg_coefficients, softmax, "sum_over_partitions"),
        (training.finetune_encoder, finetuning, "sum_over_partitions"),
        (drift.class_mix_estimate, calibration, "_mix_derivatives"),
    ],
    ids=["linear model", "encoder", "class mix"],
)
def test_recovers_from_executor_loss_before_every_pass(
    spark, odd_dir, monkeypatch, query, module, one_pass
):
    expected = query(spark, odd_dir).toArrow()
    run_pass = getattr(module, one_pass)

    def run_pass_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return run_pass(*args)

    monkeypatch.setattr(module, one_pass, run_pass_after_executor_loss)
    assert_tables_equal(query(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "query",
    [features.tfidf_weights, features.padded_token_batches, drift.latency_drift],
)
def test_intermediate_results_survive_executor_loss(spark, odd_dir, query):
    result_df = query(spark, odd_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_tables_equal(result_df, expected)
