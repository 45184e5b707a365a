import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from moodmill.jobs import experiments, training
from moodmill.jobs.corpus import preprocess
from moodmill.models import finetuning
from moodmill.models.encoder import EncoderModel
from moodmill.models.finetuning import TuningSettings, fine_tune
from moodmill.models.registry import ModelRegistry
from moodmill.plans.inputs import create_processed_table
from moodmill.sources import files
from moodmill.sources.scratch import get_scratch_dir
from moodmill.sources.tables import read_table, table_path
from tests.odd_tables import EDGE_CASE_TEXTS, WORDS
from tests.support import (
    assert_tables_equal,
    collected_bytes,
    frame,
    run_sql,
    session_settings,
)


@pytest.fixture(scope="module")
def encoder(spark, odd_dir):
    return ModelRegistry(spark, catalog_dir=odd_dir).model("encoder")


def test_logits_are_independent_of_batching(encoder):
    def compute_logits(texts):
        return encoder.network.logits(
            encoder.weights, encoder.network.tokenize(pa.array(texts, pa.string()))
        )

    assert np.array_equal(
        compute_logits(EDGE_CASE_TEXTS * 9)[: len(EDGE_CASE_TEXTS)],
        np.vstack([compute_logits([text]) for text in EDGE_CASE_TEXTS]),
    )


def test_gradient_matches_finite_differences(encoder):
    token_ids = encoder.network.tokenize(pa.array(EDGE_CASE_TEXTS))
    labels = np.arange(len(EDGE_CASE_TEXTS)) % 6

    def compute_loss(weights):
        logits = encoder.network.logits(weights, token_ids)
        return np.mean(
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]
        )

    perturbations = np.eye(len(encoder.weights)) * 1e-6
    numerical_gradient = [
        (compute_loss(encoder.weights + delta) - compute_loss(encoder.weights - delta))
        / 2e-6
        for delta in perturbations
    ]
    assert encoder.network.gradient(
        encoder.weights, token_ids, labels
    ) == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("sync_steps", [30, 10_000])
def test_sharded_training_converges_without_holdout_leakage(spark, encoder, sync_steps):
    settings = TuningSettings(learning_rate=0.05, batch_size=8, sync_steps=sync_steps)

    def run_fine_tuning(held_out_text):
        rows = [
            (i, i % 6, i % 5 == 0, held_out_text or WORDS[i % 6])
            for i in range(0, 3000, 5)
        ]
        rows += [(i, i % 6, False, WORDS[i % 6]) for i in range(3000) if i % 5]
        posts = frame(
            spark, "post_id long, label int, held_out boolean, text string", rows
        )
        return fine_tune(encoder.network, encoder.weights, posts, settings)

    weights, epochs = run_fine_tuning(None)
    assert [(e.epoch, e.n_train, e.n_test) for e in epochs] == [
        (n, 2400, 600) for n in range(4)
    ]
    assert (
        epochs[-1].train_loss < epochs[0].train_loss / 3 and epochs[-1].accuracy > 0.8
    )
    assert run_fine_tuning("something else")[0] == pytest.approx(weights, abs=1e-9)


def test_weights_are_independent_of_shuffle_and_file_partitioning(spark, encoder):
    rows = [
        (i, i % 6, i % 5 == 0, f"{WORDS[i % 6]} " * (1 + i % 4) + WORDS[i % 7])
        for i in range(2000)
    ]
    posts = frame(spark, "post_id long, label int, held_out boolean, text string", rows)
    settings = TuningSettings(
        epochs=2, learning_rate=0.01, batch_size=8, workers=5, sync_steps=25
    )
    coalesced_weights, _ = fine_tune(
        encoder.network, encoder.weights, posts.coalesce(1), settings
    )
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.files.maxPartitionBytes": "2k",
        },
    ):
        repartitioned_weights, _ = fine_tune(
            encoder.network, encoder.weights, posts.repartition(9), settings
        )
    assert np.array_equal(coalesced_weights, repartitioned_weights) and not np.allclose(
        coalesced_weights, encoder.weights
    )


def create_single_word_posts(spark, n_posts):
    rows = [(i, i % 6, i % 5 == 0, WORDS[i % 6]) for i in range(n_posts)]
    return frame(spark, "post_id long, label int, held_out boolean, text string", rows)


def test_extra_sync_periods_collect_no_weights_and_leave_no_scratch_files(
    spark, encoder
):
    def measure_collected_bytes(n_periods):
        settings = TuningSettings(
            epochs=1, batch_size=8, workers=2, sync_steps=12 // n_periods
        )
        with collected_bytes(spark) as sizes:
            fine_tune(
                encoder.network,
                encoder.weights,
                create_single_word_posts(spark, 240),
                settings,
            )
        return sum(sizes)

    assert (
        measure_collected_bytes(4) - measure_collected_bytes(1) < encoder.weights.nbytes
    )
    assert (
        files.find_last_glob_match(spark, get_scratch_dir(spark), "*/*/periods-*")
        is None
    )


def test_preaggregated_results_give_same_weights_with_empty_shards(
    spark, encoder, monkeypatch
):
    posts = create_single_word_posts(spark, 25)
    settings = TuningSettings(
        epochs=1, learning_rate=0.01, batch_size=1, workers=2, sync_steps=1
    )
    baseline_weights, _ = fine_tune(encoder.network, encoder.weights, posts, settings)
    monkeypatch.setattr(finetuning, "_MAX_REREAD_BYTES", 0)
    preaggregated_weights, _ = fine_tune(
        encoder.network, encoder.weights, posts, settings
    )
    assert np.array_equal(baseline_weights, preaggregated_weights) and not np.allclose(
        preaggregated_weights, encoder.weights
    )


def test_sixteen_workers_reduce_loss_comparably_to_one(spark, large_dir):
    pretrained = ModelRegistry(spark, catalog_dir=large_dir).model("encoder")
    posts = training.split_corpus(spark, create_processed_table(spark, large_dir))

    def measure_loss_reduction(workers):
        _, epochs = fine_tune(
            pretrained.network,
            pretrained.weights,
            posts,
            TuningSettings(workers=workers),
        )
        return epochs[0].train_loss - epochs[-1].train_loss

    assert measure_loss_reduction(16) > 0.9 * measure_loss_reduction(1) > 0


def test_fine_tuning_logs_metrics_and_saves_and_registers_model(
    spark, data_dir, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path / "registry"), data_dir)
    serving_version = registry.find("encoder")
    posts = preprocess(
        spark, table_path(data_dir, "raw_posts"), str(tmp_path / "processed")
    ).posts
    run, epochs = training.train_encoder(
        registry, str(tmp_path / "processed"), str(tmp_path / "model")
    )
    assert (
        epochs[3].train_loss < epochs[0].train_loss
        and epochs[3].accuracy > epochs[0].accuracy - 0.03 > 0.6
    )
    assert (run.accuracy, run.macro_f1) == pytest.approx(
        (epochs[3].accuracy, epochs[3].macro_f1)
    )
    losses = registry.runs().where("key = 'train_loss'").orderBy("step").collect()
    assert [row.value for row in losses] == [epoch.train_loss for epoch in epochs]
    assert registry.find("encoder") == serving_version
    registered_model = registry.load(registry.get("encoder", run.model_version))
    saved_model = EncoderModel.load(spark, str(tmp_path / "model"))
    assert_tables_equal(
        training.predict(saved_model, posts), training.predict(registered_model, posts)
    )


@pytest.mark.parametrize(
    ("folder", "least_accuracy"), [("data_dir", 0.65), ("odd_dir", 0.5)]
)
def test_embedding_head(spark, request, tmp_path, folder, least_accuracy):
    folder = request.getfixturevalue(folder)
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    embeddings = read_table(spark, folder, "post_embeddings")
    raw_posts = read_table(spark, folder, "raw_posts")
    result = experiments.train_embedding_head(
        registry, embeddings, raw_posts, str(tmp_path / "model")
    )
    valid_posts_sql = """SELECT post_id FROM post_embeddings JOIN raw_posts USING (post_id)
                WHERE label BETWEEN 0 AND 5 AND len(embedding) = 32 AND isfinite(list_sum(embedding))"""
    assert_tables_equal(result.select("post_id"), run_sql(folder, valid_posts_sql))

    held_out = result.where("held_out").toPandas()
    logged_accuracy = registry.runs().where("key = 'accuracy'").first().value
    assert (
        np.mean(held_out.label == held_out.prediction) == pytest.approx(logged_accuracy)
        and logged_accuracy > least_accuracy
    )
    vectors = result.withColumnRenamed("prediction", "first").join(
        embeddings, "post_id"
    )
    head = LogisticRegressionModel.load(str(tmp_path / "model/head"))
    rescored_df = head.transform(
        vectors.withColumn("features", array_to_vector(col("embedding")))
    )
    assert all(
        row.first == row.prediction
        for row in rescored_df.select("first", "prediction").collect()
    )
