import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from moodmill.llm import queries
from moodmill.llm.language_model import score_documents
from moodmill.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    with_clashing_columns,
)

END = None


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


def generate_markov_text(rng, n_words):
    """Generate synthetic text in which each word is usually determined by the previous two."""
    words = [rng.randrange(8), rng.randrange(8)]
    while len(words) < n_words:
        words.append(
            (3 * words[-2] + words[-1]) % 8
            if rng.random() < 0.7
            else int(rng.paretovariate(0.7))
        )
    return " ".join(f"w{word}" for word in words)


class ReferenceLanguageModel:
    """Dictionary-based n-gram model with deleted interpolation and no rounding."""

    def __init__(self, texts, order):
        self.order = order
        counts_per_doc = [
            Counter(
                key for event in self.events(text) for pair in event for key in pair
            )
            for text in texts
        ]
        self.counts = sum(counts_per_doc, Counter())
        held_out = defaultdict(list)
        self.uniform = 1 / (
            len({token for text in texts for token in tokens(text)}) + 1
        )
        for text, doc_counts in zip(texts, counts_per_doc):
            for bucket, estimates in self.estimates(text, doc_counts):
                held_out[bucket].append(estimates)
        self.weights = {
            bucket: self.fit(bucket, np.array(rows))
            for bucket, rows in held_out.items()
        }

    def events(self, text):
        padded = ["start"] * self.order + tokens(text)
        for i in range(self.order, len(padded)):
            yield [
                ((*padded[i - n : i], padded[i]), (*padded[i - n : i], "any"))
                for n in range(self.order)
            ]

    def estimates(self, text, deleted):
        for event in self.events(text):
            counts = [
                [self.counts[key] - deleted[key] for key in pair] for pair in event
            ]
            bucket = max(
                (n, context_count.bit_length())
                for n, (_, context_count) in enumerate(counts, 1)
                if context_count
            )
            yield bucket, [
                self.uniform,
                *(count / max(context_count, 1) for count, context_count in counts),
            ]

    def fit(self, bucket, estimates):
        order_mask = np.arange(self.order + 1) <= bucket[0]
        weights = order_mask / order_mask.sum()
        for _ in range(300 if len(estimates) else 0):
            weighted_probs = estimates * weights
            weights = (weighted_probs / weighted_probs.sum(axis=1, keepdims=True)).sum(
                axis=0
            ) + order_mask
            weights /= weights.sum()
        return weights

    def score(self, text):
        probs = (
            self.weights.get(bucket, self.fit(bucket, [])) @ p
            for bucket, p in self.estimates(text, Counter())
        )
        return sum(map(math.log10, probs))


def assert_unigram_metrics(rows, texts, is_held_out):
    counts = Counter(
        token for i, text in texts if not is_held_out(i) for token in tokens(text)
    )
    n_train = counts.total()
    rows = sorted(rows, key=lambda row: repr(row.doc_id))
    assert len(rows) == len(texts)
    for row, (i, text) in zip(rows, sorted(texts, key=lambda pair: repr(pair[0]))):
        train_counts = [counts[token] for token in tokens(text)]
        assert row[:5] == (
            i,
            is_held_out(i),
            len(train_counts),
            sum(map(bool, train_counts)),
            n_train,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / (n_train + len(counts) + 1)) for c in train_counts)
        )
        assert -math.inf < row.score <= 0


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert_unigram_metrics(rows, texts, lambda i: zlib.crc32(str(i).encode()) % 7 == 2)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 4 << 20), (3, 2000), (4, 4 << 20)]
)
def test_scores_match_reference_model(spark, order, block_bytes):
    rng = random.Random(order)
    texts = [generate_markov_text(rng, rng.randint(2, 150)) for _ in range(120)]
    rows = collect_by_key(
        score_documents(
            documents(spark, texts), col("doc_id") >= 100, order, block_bytes
        )
    )
    model = ReferenceLanguageModel(texts[:100], order)
    assert [rows[i].score for i in range(120)] == pytest.approx(
        [model.score(text) for text in texts], rel=0.03
    )


def test_held_out_texts_do_not_affect_model_and_shuffled_words_score_lower(spark):
    rng = random.Random(0)
    texts = [generate_markov_text(rng, 200) for _ in range(61)]
    shuffled = " ".join(rng.sample(texts[60].split(), 200))
    baseline = collect_by_key(
        score_documents(documents(spark, texts), col("doc_id") >= 60)
    )
    rows = collect_by_key(
        score_documents(
            documents(spark, [*texts, shuffled]), col("doc_id") >= 60, block_bytes=5000
        )
    )
    assert [rows[i].score for i in baseline] == pytest.approx(
        [row.score for row in baseline.values()], rel=1e-12
    )
    assert (
        rows[61].base_score == pytest.approx(rows[60].base_score)
        and rows[61].perplexity > 2 * rows[60].perplexity
    )


def test_handles_edge_case_rows(spark):
    texts = [*enumerate(EDGE_CASE_TEXTS * 2), (4, EDGE_CASE_TEXTS[4]), (None, "no id")]
    df = with_clashing_columns(
        documents(spark, [text for _, text in texts], [i for i, _ in texts])
    )
    rows = score_documents(df, col("doc_id") % 4 == 1).collect()
    assert_unigram_metrics(rows, texts, lambda i: (i or 0) % 4 == 1)


def test_handles_one_or_zero_training_rows_and_empty_input(spark):
    df = documents(spark, ["a b", "a c"])
    assert_unigram_metrics(
        score_documents(df, col("doc_id") > 0).collect(), [(0, "a b"), (1, "a c")], bool
    )
    assert {row[3:7] for row in score_documents(df, lit(True)).collect()} == {
        (0, 0, 0.0, 0.0)
    }
    assert score_documents(documents(spark, [])).isEmpty()
