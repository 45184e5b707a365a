import numpy as np
import pytest

from moodmill.llm import queries
from moodmill.llm.labellers import BAD, GOOD, LabelModel
from moodmill.llm.quality import (
    classify_documents,
    drop_low_quality,
    train_quality_model,
)
from moodmill.sources.tables import table_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    prose,
    with_clashing_columns,
)


def junk(seed):
    """Generate synthetic prose, deliberately corrupted in one of four ways."""
    words = prose(seed).split()
    return [
        " ".join(f"{word}@#~" for word in words),
        " ".join(f"{word.upper()}!!!" for word in words),
        " > ".join(word for word in words if len(word) > 4),
        " ".join(words[:4] * 30),
    ][seed % 4]


@pytest.fixture(scope="module")
def model(spark):
    texts = [junk(i) if i % 5 == 0 else prose(i, 5 + i % 200) for i in range(1500)]
    return train_quality_model(documents(spark, texts), max_examples=600)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.6, 0.5])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.95, 0.5])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD) * (
        rng.random((200_000, 5)) < 0.8
    )
    label_model = LabelModel.fit(
        *np.unique(votes, axis=0, return_counts=True), ["noise"] * 5
    )
    assert label_model.shares == pytest.approx([0.7, 0.3], abs=0.01)
    assert label_model.accuracies.ravel() == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.015
    )
    model_predictions = label_model.posterior(votes) > 0.5
    majority_predictions = votes.sum(axis=1) >= 0
    assert np.mean(model_predictions == is_good[:, 0]) > np.mean(
        majority_predictions == is_good[:, 0]
    )


def test_classifies_unseen_texts(spark, model):
    texts = [(junk if i < 40 else prose)(5000 + i) for i in range(200)]
    rows_by_id = collect_by_key(classify_documents(documents(spark, texts), model))
    assert [rows_by_id[i].kept for i in range(200)] == [i >= 40 for i in range(200)]


def test_quality_filter_scores_full_text(spark, model):
    texts = [f"{prose(1, 3000)} {junk(0) * 300}", f"{junk(0)} {prose(1, 3000)}"]
    assert list(collect_by_key(drop_low_quality(documents(spark, texts), model))) == [1]


def test_query_agrees_with_held_out_manual_labels(spark, data_dir):
    labels_df = spark.read.parquet(table_path(data_dir, "labels"))
    keep_rates = (
        queries.quality_scores(spark, data_dir)
        .join(labels_df, "doc_id")
        .toPandas()
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_clean_corpus_retains_all_documents(spark):
    assert (
        drop_low_quality(
            documents(spark, [prose(i, 1 + i) for i in range(300)])
        ).count()
        == 300
    )


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(20)), prose(0), prose(1)]
    ids = [*range(len(EDGE_CASE_TEXTS) + 20), 9, None]
    docs_df = with_clashing_columns(documents(spark, texts, ids))
    rows = classify_documents(docs_df).collect()
    assert len(rows) == len(texts) and all(0 <= row.quality_score <= 1 for row in rows)
    assert {row.doc_id for row in rows if not row.quality_score} == {0, 1, 2}
    assert {8, 9, None} < {row.doc_id for row in rows if row.kept}
    assert len({row for row in rows if row.doc_id == 9}) == 1
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == sum(
        row.kept for row in rows
    )


def test_handles_empty_input_and_empty_texts(spark):
    assert classify_documents(documents(spark, [])).isEmpty()
    assert drop_low_quality(documents(spark, [None, ""])).isEmpty()
