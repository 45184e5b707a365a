"""Document scoring with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of each order.
The mixture weights depend on the token's *bucket*: the longest context seen in training and its frequency.
They are fitted by expectation-maximization on the training documents, each of which is predicted from
leave-one-out counts. Counts are never pruned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from moodmill.llm.ngram_counts import TokenBlock, NgramCounts
from moodmill.llm.passes import materialize_pass
from moodmill.operators.bounded import collect_small

MAX_ORDER = 4

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_BUCKETS_PER_ORDER = 64
# To fit the weights, estimates are quantized in steps of 0.5 on a log2 scale. This reduces any number of tokens to
# a histogram of bounded size. Level 0 represents an estimate of zero.
_LEVELS, _LEVELS_PER_HALVING = 128, 2
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-6


@dataclass(frozen=True)
class _Estimator:
    order: int
    n_documents: int
    n_tokens: int
    n_distinct: int

    @property
    def uniform(self) -> float:
        """The uniform probability over the vocabulary plus one entry for all out-of-vocabulary words."""
        return 1 / (self.n_distinct + 1)

    def estimates(
        self, block: TokenBlock, counts: list[np.ndarray], deleted: bool
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket and per-order estimates, given the counts of the n-grams ending at that token.

        The context count equals the count of the (n-1)-gram ending at the previous token.
        """
        n_tokens = self.n_tokens - deleted * np.repeat(block.lengths, block.lengths)
        context_counts = [
            n_tokens,
            *(block.before(count, self.n_documents - deleted) for count in counts[:-1]),
        ]
        buckets = np.zeros(len(n_tokens), np.int64)
        for order, context_count in enumerate(context_counts, 1):
            np.copyto(
                buckets,
                order * _BUCKETS_PER_ORDER + np.frexp(context_count)[1],
                where=context_count > 0,
            )
        return buckets, [
            count / np.maximum(context_count, 1)
            for count, context_count in zip(counts, context_counts)
        ]

    def held_out_events(self, block: TokenBlock, totals: pa.Table) -> pa.Table:
        """Count training tokens by bucket and quantized estimates, using leave-one-document-out counts."""
        doc_indices = np.repeat(np.arange(len(block.lengths)), block.lengths)
        counts = []
        for order in range(1, self.order + 1):
            ngram_indices, corpus_counts = block.counts(totals, order)
            _, inverse, in_doc_counts = np.unique(
                doc_indices << 32 | ngram_indices,
                return_inverse=True,
                return_counts=True,
            )
            counts.append(corpus_counts - in_doc_counts[inverse])
        buckets, estimates = self.estimates(block, counts, deleted=True)
        bin_ids = buckets[block.trains]
        for estimate in estimates:
            estimate = estimate[block.trains]
            neg_log_probs = -np.log2(
                estimate, where=estimate > 0, out=np.zeros(len(estimate))
            )
            bin_ids = (
                bin_ids * _LEVELS
                + np.rint(neg_log_probs * _LEVELS_PER_HALVING).astype(np.int64)
                + (estimate > 0)
            )
        bin_ids, bin_counts = np.unique(bin_ids, return_counts=True)
        bucket, levels = np.divmod(bin_ids, _LEVELS**self.order)
        return pa.table({"bucket": bucket, "levels": levels, "n": bin_counts})

    def even_weights(self, bucket: int) -> np.ndarray:
        """Return equal weights for the orders whose context was seen, so the mixture remains a valid distribution."""
        is_usable = np.arange(self.order + 1) <= bucket // _BUCKETS_PER_ORDER
        return is_usable / is_usable.sum()

    def fit_bucket(self, events: pa.Table) -> pa.Table:
        """Fit one bucket's weights by expectation-maximization. One pseudo-count per order keeps them positive."""
        events = events.sort_by("levels")
        bucket = events["bucket"][0].as_py()
        bin_counts = events["n"].to_numpy()
        levels = np.column_stack(
            np.unravel_index(events["levels"].to_numpy(), [_LEVELS] * self.order)
        )
        estimates = np.where(levels > 0, 0.5 ** ((levels - 1) / _LEVELS_PER_HALVING), 0)
        estimates = np.column_stack([np.full(len(bin_counts), self.uniform), estimates])
        weights = self.even_weights(bucket)
        for _ in range(_MAX_ITERATIONS):
            expected_counts = weights * (
                bin_counts / (estimates @ weights) @ estimates
            ) + (weights > 0)
            prev_weights = weights
            weights = expected_counts / expected_counts.sum()
            if np.abs(weights - prev_weights).max() < _TOLERANCE:
                break
        return pa.table({"bucket": [bucket], "weights": [weights]})

    def scores(
        self, block: TokenBlock, totals: pa.Table, weights: np.ndarray
    ) -> pa.Table:
        counts = [block.counts(totals, order)[1] for order in range(1, self.order + 1)]
        buckets, estimates = self.estimates(block, counts, deleted=False)
        token_probs = sum(
            weight[buckets] * estimate
            for weight, estimate in zip(weights.T, [self.uniform, *estimates])
        )
        baseline_probs = (counts[0] + 1) / (self.n_tokens + self.n_distinct + 1)
        return pa.table(
            {
                **{
                    name: block.documents[name] for name in block.documents.column_names
                },
                "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
                "train_tokens": np.full(len(block.starts), self.n_tokens),
                "base_score": np.add.reduceat(np.log10(baseline_probs), block.starts),
                "score": np.add.reduceat(np.log10(token_probs), block.starts),
            }
        )


def _fit_weights(counts: NgramCounts, estimator: _Estimator) -> np.ndarray:
    """Fit the interpolation weights, one row per bucket: the uniform weight followed by the weight of each order."""
    events_df = counts.map_blocks(
        estimator.held_out_events, "bucket long, levels long, n long"
    )
    histogram_df = events_df.groupBy("bucket", "levels").agg(F.sum("n").alias("n"))
    weights_df = histogram_df.groupBy("bucket").applyInArrow(
        lambda bucket_events: estimator.fit_bucket(bucket_events),
        "bucket long, weights array<double>",
    )
    weights = np.array(
        [
            estimator.even_weights(i)
            for i in range((estimator.order + 1) * _BUCKETS_PER_ORDER)
        ]
    )
    for row in collect_small(materialize_pass(weights_df), "buckets", len(weights)):
        weights[row.bucket] = row.weights
    return weights


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Train a model on the rows of ``doc_id, text`` where ``held_out`` is not true, then score all rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The result has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under an add-one smoothed unigram baseline), ``score`` (log10 probability under the model) and
    ``perplexity``. Held-out rows affect neither counts nor weights. The model has seen every n-gram in its training
    rows, so their scores are only comparable with each other.

    A null or empty text contains only the end token. Every row is counted and returned, including duplicates and
    rows with a null id. With no training rows, every token is out of vocabulary and all scores are 0. Other columns
    are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {MAX_ORDER}")
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    docs_df = documents.select(
        col("doc_id").cast("long"), is_held_out.alias("held_out"), "text"
    )
    counts = NgramCounts(docs_df, order, block_bytes)
    estimator = _Estimator(
        order, counts.n_documents, counts.n_tokens, counts.n_distinct
    )
    weights = _fit_weights(counts, estimator)
    scores_df = counts.map_blocks(
        lambda block, totals: estimator.scores(block, totals, weights), _SCORES_SCHEMA
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )
