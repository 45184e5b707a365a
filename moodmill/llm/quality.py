"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristics vote on every document. Expectation-maximisation over those votes estimates how accurate
each heuristic is, and the resulting posterior labels train a linear scorer on hashed features. The scorer also
covers the texts on which the heuristics abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from moodmill.llm.labellers import (
    LABELLERS,
    Labeller,
    LabelModel,
    WordFeatures,
    apply_labellers,
)
from moodmill.llm.packing import pack_fixed, unpack_fixed
from moodmill.llm.words import chunk_batches, mix64, make_text_udf
from moodmill.operators.bounded import collect_table

MAX_LABELLERS = 12

_BUCKETS = 4096
_STEPS = 1200
_BATCH_SIZE = 128
_LEARNING_RATE = 1.0
_MOMENTUM = 0.9
_PENALTY = 1e-5
# Added to the word count when normalising feature counts, so that very short texts score close to the prior.
_SHRINKAGE = 4


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _features(words: WordFeatures) -> list[np.ndarray]:
    """Hash four features per word into buckets: the word, its shape, its shape bigram, and its repetition pattern.

    The first half of the buckets is reserved for words, so the large vocabulary cannot collide with other features.
    """
    kinds = words.kinds.astype(np.int64)
    features = (
        kinds << 4 | np.minimum(words.sizes // 4, 5),
        kinds << 5 | words.previous(kinds),
        2 * words.echoes + words.ends_known_phrase,
    )
    hashed = [
        _BUCKETS + mix64(4 * feature + family) % _BUCKETS
        for family, feature in enumerate(features, 1)
    ]
    return [
        buckets.astype(np.int64) for buckets in (words.word_hashes % _BUCKETS, *hashed)
    ]


def _build_feature_vectors(words: WordFeatures) -> dict[str, pa.Array]:
    """Build a sparse feature vector for each text, as packed bucket indices and values."""
    offsets = words.owners() * 2 * _BUCKETS
    keys, counts = np.unique(
        np.concatenate([offsets + buckets for buckets in _features(words)]),
        return_counts=True,
    )
    text_indices, buckets = np.divmod(keys, 2 * _BUCKETS)
    bounds = np.searchsorted(text_indices, np.arange(len(words.counts) + 1))
    values = counts / (words.counts[text_indices] + _SHRINKAGE)
    return {
        "buckets": pack_fixed(buckets.astype(np.uint16), bounds),
        "values": pack_fixed(values.astype(np.float16), bounds),
    }


def _fit_scorer(examples: pa.Table, intercept: float) -> np.ndarray:
    """Fit logistic regression on soft labels, using mini-batch gradient descent with momentum in a fixed order."""
    batches = []
    for start in range(0, examples.num_rows, _BATCH_SIZE):
        batch = examples.slice(start, _BATCH_SIZE)
        sizes = pc.binary_length(batch["buckets"]).to_numpy() // 2
        values = unpack_fixed(batch["values"], np.float16).astype(np.float32)
        batches.append(
            (
                sizes,
                unpack_fixed(batch["buckets"], np.uint16),
                values,
                batch["label"].to_numpy(),
            )
        )

    weights, velocity = np.zeros((2, 2 * _BUCKETS))
    for step, (sizes, buckets, values, labels) in enumerate(
        islice(cycle(batches), _STEPS)
    ):
        rows = np.repeat(np.arange(len(sizes)), sizes)
        buckets = buckets.astype(np.int64)
        errors = (
            _logistic(
                np.bincount(rows, weights[buckets] * values, len(sizes)) + intercept
            )
            - labels
        )
        gradient = np.bincount(buckets, errors[rows] * values, 2 * _BUCKETS)
        velocity = (
            _MOMENTUM * velocity
            + gradient / min(_BATCH_SIZE, examples.num_rows)
            + _PENALTY * weights
        )
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * velocity
    return weights


@dataclass(frozen=True)
class QualityModel:
    """A trained scorer and the label model (estimated labeller accuracies) that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is good prose, or 0 if it is null or has no words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            words = WordFeatures(texts)
            weight_sums = words.total(
                sum(self.weights[buckets] for buckets in _features(words))
            )
            log_odds = self.labels.prior_log_odds + weight_sums / (
                words.counts + _SHRINKAGE
            )
            return pa.array(_logistic(log_odds) * (words.counts > 0))

        return make_text_udf(score_batch, "double")(text)


def train_quality_model(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_examples: int = 10_000,
) -> QualityModel:
    """Train a quality model on ``doc_id, text`` rows.

    Labeller accuracies are estimated from all rows, but only the count of each vote pattern is collected to the
    driver. The scorer is fitted to a pseudo-random sample of at most ``max_examples`` rows, each with at most
    32 kB of features.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give between 1 and {MAX_LABELLERS} labellers")

    def compute_votes(texts: pa.Array) -> pa.Array:
        return pack_fixed(
            apply_labellers(WordFeatures(texts), labellers).ravel(),
            np.arange(len(texts) + 1) * len(labellers),
        )

    pattern_counts = documents.groupBy(
        make_text_udf(compute_votes, "binary")("text").alias("votes")
    ).count()
    patterns = collect_table(
        pattern_counts, "patterns of votes", 3 ** len(labellers)
    ).sort_by("votes")
    votes = unpack_fixed(patterns["votes"], np.int8).reshape(-1, len(labellers))
    n_texts = patterns["count"].to_numpy()
    label_model = LabelModel.fit(
        votes, n_texts, [labeller.fault for labeller in labellers]
    )

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = WordFeatures(chunk["text"])
            posterior = label_model.posterior(apply_labellers(words, labellers))
            yield pa.record_batch(
                {
                    "draw": chunk["draw"],
                    "label": posterior,
                    **_build_feature_vectors(words),
                }
            )

    sample_key = xxhash64("doc_id", "text") / 2.0**64 + 0.5
    sample = documents.select(sample_key.alias("draw"), "text").filter(
        col("draw") * int(n_texts.sum()) <= max_examples
    )
    examples = sample.mapInArrow(
        build_examples, "draw double, label double, buckets binary, values binary"
    )
    training_set = examples.orderBy("draw").limit(max_examples).toArrow()
    return QualityModel(
        label_model, _fit_scorer(training_set, label_model.prior_log_odds)
    )


def classify_documents(
    documents: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``quality_score`` and ``kept`` (score >= ``threshold``) for each ``doc_id, text`` row.

    If no ``model`` is given, one is trained on the input documents. Texts that are null or have no words score 0.
    Each row is scored on its text alone, so duplicate rows and null ids need no special handling. Other columns
    are ignored.
    """
    score = (model or train_quality_model(documents)).score("text")
    scored = documents.select("doc_id", score.alias("quality_score"))
    return scored.withColumn("kept", col("quality_score") >= threshold)


def drop_low_quality(
    documents: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that :func:`classify_documents` keeps, preserving all columns. No text is shuffled."""
    return documents.filter(
        (model or train_quality_model(documents)).score("text") >= threshold
    )
