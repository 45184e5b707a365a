import numpy as np
import pytest
from pyspark.sql.functions import col

from moodmill.jobs import experiments, training
from moodmill.jobs.corpus import preprocess
from moodmill.models import softmax
from moodmill.models.linear import LinearModel, LinearTrainer
from moodmill.models.registry import ModelRegistry
from moodmill.models.softmax import SoftmaxTrainer
from moodmill.operators import terms, tfidf
from moodmill.operators.tfidf import fit_vocabulary
from moodmill.plans import drift, features_sql, inputs, inputs_sql
from moodmill.plans import training as queries
from moodmill.sources.tables import table_path
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import (
    assert_tables_equal,
    collected_bytes,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    session_settings,
    write_parquet_file,
)


def terms_of(text):
    words = [word for word in text.split() if len(word) > 1]
    return words + [" ".join(bigram) for bigram in zip(words, words[1:])]


def smoothed_idf(texts):
    term_sets = [set(terms_of(text)) for text in texts]
    return {
        t: np.log((1 + len(texts)) / (1 + sum(t in terms for terms in term_sets))) + 1
        for t in set().union(*term_sets)
    }


def dense_tfidf_features(texts, idf):
    """Return an L2-normalized TF-IDF matrix with a trailing column of ones for the intercept."""
    raw_tfidf = np.array(
        [
            [terms.count(term) * idf[term] for term in idf]
            for terms in map(terms_of, texts)
        ]
    )
    return np.c_[
        raw_tfidf / np.maximum(np.linalg.norm(raw_tfidf, axis=1, keepdims=True), 1e-9),
        np.ones(len(texts)),
    ]


def objective(weights, x, y, c):
    logits = x @ weights.T
    loss = (np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(y)), y]).sum()
    return c * loss + np.square(weights[:, :-1]).sum() / 2


def minimize_with_newton(x, y, c=1.0):
    """Return the weights that minimize the objective, using damped Newton steps with the full Hessian."""
    k, d = max(y) + 1, x.shape[1]
    weights = np.zeros((k, d))
    penalty = np.tile(np.r_[np.ones(d - 1), 0], k)
    for _ in range(50):
        logits = x @ weights.T
        p = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        gradient = c * ((p - np.eye(k)[y]).T @ x).ravel() + penalty * weights.ravel()
        if np.abs(gradient).max() < 1e-5:
            return weights
        hessian = np.block(
            [
                [c * (x.T * (p[:, a] * ((a == b) - p[:, b]))) @ x for b in range(k)]
                for a in range(k)
            ]
        )
        step = np.linalg.solve(hessian + np.diag(penalty + 1e-9), gradient).reshape(
            k, d
        )
        while objective(weights - step, x, y, c) > objective(weights, x, y, c) + 1e-9:
            step /= 2
        weights -= step
    raise AssertionError("Newton's method did not converge")


def processed(tables_dir):
    return run_sql(
        tables_dir, f"SELECT * FROM {inputs_sql.PROCESSED} ORDER BY post_id"
    ).to_pandas()


def filter_labelled_posts(posts_pdf, split):
    return posts_pdf[(posts_pdf.split == split) & posts_pdf.label.between(0, 5)]


def test_coefficients_minimize_objective(spark, odd_dir):
    posts_pdf = processed(odd_dir)
    idf = smoothed_idf(posts_pdf.text[posts_pdf.split == "train"])
    train_pdf = filter_labelled_posts(posts_pdf, "train")
    x = dense_tfidf_features(train_pdf.text, idf)
    y = train_pdf.label.to_numpy()
    coef_pdf = (
        queries.logreg_coefficients(spark, odd_dir)
        .toPandas()
        .pivot(index="label", columns="term", values="weight")
    )
    assert sorted(coef_pdf.columns) == sorted([*idf, ""])
    assert coef_pdf[""].sum() == pytest.approx(0, abs=1e-9)
    final_objective = objective(coef_pdf[[*idf, ""]].to_numpy(), x, y, 1)
    assert final_objective == pytest.approx(
        objective(minimize_with_newton(x, y), x, y, 1), rel=2e-4
    )


def test_gradient_is_near_zero_with_full_vocabulary(spark, data_dir):
    coef_pdf = queries.logreg_coefficients(spark, data_dir).toArrow().to_pandas()
    coef_pdf = coef_pdf.pivot(index="term", columns="label", values="weight")
    train_pdf = filter_labelled_posts(processed(data_dir), "train").set_index("post_id")
    tfidf_pdf = run_sql(data_dir, features_sql.TFIDF_WEIGHTS).to_pandas()
    tfidf_pdf = tfidf_pdf[tfidf_pdf.post_id.isin(train_pdf.index)]
    post_indices = train_pdf.index.get_indexer(tfidf_pdf.post_id)
    term_indices = coef_pdf.index.get_indexer(tfidf_pdf.term)
    values = tfidf_pdf[["weight"]].to_numpy()
    weights = coef_pdf.to_numpy()

    logits = np.tile(weights[0], (len(train_pdf), 1))
    np.add.at(logits, post_indices, weights[term_indices] * values)
    log_p = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    gradient = weights.copy()
    np.add.at(
        gradient,
        term_indices,
        (np.exp(log_p) - np.eye(6)[train_pdf.label])[post_indices] * values,
    )
    final_objective = (
        -log_p[np.arange(len(train_pdf)), train_pdf.label].sum()
        + np.square(weights[1:]).sum() / 2
    )
    assert np.square(gradient[1:]).sum() / 2 < 5e-4 * final_objective


def test_regularization_search_matches_exact_fits(spark, odd_dir, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    candidates = experiments.search_regularization(
        registry, inputs.processed_posts(spark, odd_dir), str(tmp_path / "best")
    )
    posts_pdf = processed(odd_dir)
    idf = smoothed_idf(posts_pdf.text[posts_pdf.split == "train"])
    train_pdf = filter_labelled_posts(posts_pdf, "train")
    validation_pdf = filter_labelled_posts(posts_pdf, "validation")
    assert [candidate.c for candidate in candidates] == [0.1, 1, 10, 100]
    for candidate in candidates:
        weights = minimize_with_newton(
            dense_tfidf_features(train_pdf.text, idf),
            train_pdf.label.to_numpy(),
            candidate.c,
        )
        expected_accuracy = np.mean(
            (dense_tfidf_features(validation_pdf.text, idf) @ weights.T).argmax(axis=1)
            == validation_pdf.label
        )
        assert (candidate.n_train, candidate.n_validation) == (
            len(train_pdf),
            len(validation_pdf),
        )
        assert candidate.accuracy == pytest.approx(
            expected_accuracy, abs=1.01 / len(validation_pdf)
        )
    assert [candidate for candidate in candidates if candidate.is_best] == [
        max(candidates, key=lambda c: c.macro_f1)
    ]
    assert registry.runs().where("key = 'macro_f1'").count() == 4
    assert LinearModel.load(spark, str(tmp_path / "best")).terms.count() == len(idf)


def test_refit_reuses_vocabulary_and_excludes_validation_texts(spark, odd_dir):
    posts_pdf = processed(odd_dir)
    validation_pdf = filter_labelled_posts(posts_pdf, "validation")
    streamed_rows = collect_sorted_rows(
        run_sql(
            odd_dir,
            f"SELECT text, label FROM {inputs_sql.STREAMED} WHERE label BETWEEN 0 AND 5",
        )
    )
    rows = [
        *filter_labelled_posts(posts_pdf, "train")[["text", "label"]].itertuples(
            index=False
        ),
        *streamed_rows,
    ]
    texts, labels = zip(
        *(row for row in rows if row[0] not in set(validation_pdf.text))
    )
    idf = dict(
        collect_sorted_rows(
            run_sql(odd_dir, "SELECT term, idf FROM linear_terms WHERE model_id = 2")
        )
    )
    weights = minimize_with_newton(dense_tfidf_features(texts, idf), np.array(labels))

    result_pdf = (
        queries.refit_on_streamed_posts(spark, odd_dir).orderBy("post_id").toPandas()
    )
    assert result_pdf.post_id.tolist() == validation_pdf.post_id.tolist()
    assert (
        np.mean(
            result_pdf.new_prediction
            == (dense_tfidf_features(validation_pdf.text, idf) @ weights.T).argmax(
                axis=1
            )
        )
        > 0.95
    )


def test_held_out_posts_do_not_leak_into_features_or_weights(spark, odd_dir):
    result_pdf = (
        queries.train_linear_model(spark, odd_dir)
        .toPandas()
        .merge(processed(odd_dir)[["post_id", "text"]])
    )
    train_pdf = result_pdf[~result_pdf.held_out]
    idf = smoothed_idf(train_pdf.text)
    weights = minimize_with_newton(
        dense_tfidf_features(train_pdf.text, idf), train_pdf.label.to_numpy()
    )
    assert (
        np.mean(
            result_pdf.prediction
            == (dense_tfidf_features(result_pdf.text, idf) @ weights.T).argmax(axis=1)
        )
        > 0.98
    )
    assert result_pdf.groupby("text").prediction.nunique().max() == 1


def test_training_logs_metrics_and_saves_and_registers_model(spark, data_dir, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "registry"), data_dir)
    preprocess(
        spark, table_path(data_dir, "raw_posts"), str(tmp_path / "processed/deep/down")
    )
    run = training.train_linear(
        registry, str(tmp_path / "processed"), str(tmp_path / "model")
    )
    assert run.accuracy > 0.68 and run.n_test == (run.n_train + run.n_test + 4) // 5

    metric_rows = (
        registry.runs().where(col("run_id") == run.run_id).orderBy("step").collect()
    )
    metrics = {row.key: row.value for row in metric_rows}
    objectives = [row.value for row in metric_rows if row.key == "objective"]
    assert (metrics["accuracy"], metrics["macro_f1"], metric_rows[0].params["c"]) == (
        run.accuracy,
        run.macro_f1,
        "1.0",
    )
    assert {"joy/precision", "surprise/recall", "fear/f1", "love/support"} < set(
        metrics
    )
    assert objectives == sorted(objectives, reverse=True) and len(objectives) < 30

    version = registry.versions("linear")[-1]
    assert (version.model_version, version.stage, version.run_id) == (
        run.model_version,
        "None",
        run.run_id,
    )
    posts_df = training.split_corpus(spark, str(tmp_path / "processed"))
    predictions_df = training.predict(
        LinearModel.load(spark, str(tmp_path / "model")), posts_df
    )
    assert_tables_equal(
        predictions_df, training.predict(registry.load(version), posts_df)
    )
    assert predictions_df.where(
        "held_out AND label = prediction"
    ).count() / run.n_test == pytest.approx(run.accuracy)


def test_unseen_classes_are_never_predicted(spark):
    rows = [
        (i, *post)
        for i, post in enumerate([(1, "sunny day"), (4, "eek a mouse"), (4, "x")] * 3)
    ]
    posts_df = frame(spark, "post_id long, label int, text string", rows)
    with LinearTrainer(posts_df, fit_vocabulary(posts_df)) as trainer:
        fit = trainer.fit(c=10)
    assert {row.label for row in trainer.coefficients(fit).collect()} == {1, 4}
    assert (
        training.predict(trainer.model(fit), posts_df)
        .where("label <> prediction")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="two classes"):
        LinearTrainer(posts_df.where("label = 4"), fit_vocabulary(posts_df))


def test_predicts_majority_class_with_empty_vocabulary(spark):
    posts_df = frame(
        spark,
        "post_id long, label int, text string",
        [(1, 0, "a b c"), (2, 3, "a b c"), (3, 3, None)],
    )
    with LinearTrainer(posts_df, fit_vocabulary(posts_df)) as trainer:
        model = trainer.model(trainer.fit())
    assert [row.prediction for row in training.predict(model, posts_df).collect()] == [
        3,
        3,
        3,
    ]
    with pytest.raises(ValueError, match="key column"):
        model.classify(posts_df.select("text"))


def create_single_feature_rows(spark, n_partitions):
    """Return 240 weighted rows representing 240,000 texts across six classes."""
    columns = (
        "id % 6 AS label",
        "array(int(id % 7)) AS indices",
        "array(1D) AS values",
        "1000 AS copies",
    )
    return spark.range(240, numPartitions=n_partitions).selectExpr(*columns)


def test_training_pass_aggregates_task_gradients_before_collecting(spark):
    with SoftmaxTrainer(
        create_single_feature_rows(spark, 4), 50_000
    ) as trainer, collected_bytes(spark) as result_sizes:
        fit = trainer.fit(max_iterations=1)
    assert (
        fit.objectives[0] == pytest.approx(240_000 * np.log(6))
        and fit.objectives[1] < fit.objectives[0]
    )
    assert max(result_sizes) < 1.1 * fit.coefficients.nbytes


def test_feature_moments_are_collected_once_regardless_of_partition_count(spark):
    shuffle_settings = session_settings(spark, {"spark.sql.shuffle.partitions": "24"})
    with shuffle_settings, collected_bytes(spark) as result_sizes, SoftmaxTrainer(
        create_single_feature_rows(spark, 24), 50_000
    ) as trainer:
        assert (trainer.n_rows, trainer.classes) == (240_000, list(range(6)))
    feature_moments = np.zeros((2, 50_000))
    assert sum(result_sizes) < 1.1 * feature_moments.nbytes


def test_training_pass_does_not_collect_gradient_of_first_class(spark):
    with SoftmaxTrainer(
        create_single_feature_rows(spark, 4), 50_000
    ) as trainer, collected_bytes(spark) as result_sizes:
        fit = trainer.fit(max_iterations=1)
    assert fit.objectives[1] < fit.objectives[0]
    assert max(result_sizes) < 1.01 * fit.coefficients[1:].nbytes


def test_extra_shuffle_partitions_do_not_increase_training_task_count(
    spark, monkeypatch
):
    original_sum = softmax.sum_over_partitions
    task_counts = set()

    def record_task_count(rows, n_tasks, *args):
        task_counts.add(n_tasks)
        return original_sum(rows, n_tasks, *args)

    shuffle_settings = session_settings(spark, {"spark.sql.shuffle.partitions": "24"})
    with shuffle_settings, SoftmaxTrainer(
        create_single_feature_rows(spark, 24), 7
    ) as trainer:
        monkeypatch.setattr(softmax, "sum_over_partitions", record_task_count)
        fit = trainer.fit(max_iterations=1)
    assert task_counts == {spark.sparkContext.defaultParallelism}
    assert fit.objectives[0] == pytest.approx(240_000 * np.log(6))


@pytest.mark.parametrize(
    ("sizes", "n_terms"), [((1, 2), 20), ((1, 3), 500), ((1, 2), 0)]
)
def test_feature_vector_lookup_avoids_explode_and_matches_join(
    spark, monkeypatch, sizes, n_terms
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (99, "so very so"),
        (99, "so very so"),
        (99, None),
        (None, "so so"),
    ]
    texts_df = frame(spark, "post_id long, text string", rows)
    vocabulary_df = spark.createDataFrame(
        fit_vocabulary(texts_df, n_terms, sizes).toArrow()
    )
    lookup_result = tfidf.build_feature_vectors(
        texts_df, vocabulary_df, n_terms, "post_id", sizes
    )
    assert "explode" not in get_physical_plan(lookup_result)
    monkeypatch.setattr(tfidf, "MAX_BROADCAST_ROWS", -1)
    join_result = tfidf.build_feature_vectors(
        texts_df, vocabulary_df, n_terms, "post_id", sizes
    ).toArrow()
    assert_tables_equal(lookup_result, join_result)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_tables_equal(lookup_result.select("*"), join_result)


def compute_held_out_auc(scored_pdf):
    """Compute ROC AUC by comparing every held-out request with every held-out post."""
    post_scores, request_scores = (
        group.request_probability.to_numpy()
        for _, group in scored_pdf[scored_pdf.held_out].groupby("origin")
    )
    return (np.sign(request_scores[:, None] - post_scores) + 1).mean() / 2


def test_drift_classifier_distinguishes_requests_from_posts(spark, data_dir):
    scored_pdf = drift.text_drift_classifier(spark, data_dir).toPandas()
    for _, group in scored_pdf.groupby("origin"):
        assert (
            group.held_out.sum() == pytest.approx(len(group) / 5, abs=1)
            and group.text_id.is_unique
        )
    assert compute_held_out_auc(scored_pdf) > 0.7


def test_drift_score_equals_held_out_auc(spark, odd_dir, tmp_path):
    input_dfs = inputs.processed_posts(spark, odd_dir), inputs.load_accepted_requests(
        spark, odd_dir
    )
    scored_df, drift_score = experiments.detect_text_drift(
        ModelRegistry(spark, str(tmp_path)), *input_dfs
    )
    assert drift_score == pytest.approx(compute_held_out_auc(scored_df.toPandas()))


def test_saved_model_preserves_ngram_sizes(spark, tmp_path):
    # Both texts have the same unigrams and bigrams, so only trigrams can distinguish them.
    texts = "aa bb aa cc aa", "aa cc aa bb aa"
    processed_path = write_parquet_file(
        tmp_path / "1.parquet",
        "streamed_posts",
        [(texts[i % 2], i % 2) for i in range(40)],
    )
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    run = training.train_linear(
        registry, processed_path, str(tmp_path / "model"), words_per_term=[1, 2, 3]
    )
    assert run.accuracy == 1 and LinearModel.load(
        spark, str(tmp_path / "model")
    ).term_sizes == [1, 2, 3]


def test_vocabulary_too_large_to_broadcast_gives_same_scores(
    spark, odd_dir, monkeypatch
):
    model = ModelRegistry(spark, catalog_dir=odd_dir).model("linear")
    requests_df = inputs.load_accepted_requests(spark, odd_dir)
    broadcast_result = model.classify(requests_df)
    monkeypatch.setattr(terms, "MAX_BROADCAST_ROWS", 0)
    assert_tables_equal(model.classify(requests_df), broadcast_result)
