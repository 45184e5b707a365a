"""Stratified corpus sampling to match target token shares by source, language and topic simultaneously.

Token counts are aggregated per *cell*, a (source, language, topic) combination. Raking (iterative proportional
fitting) turns these counts into a sampling probability for each cell, which is applied to each of its documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, shiftrightunsigned, struct, when, xxhash64

from moodmill.llm.raking import Targets, fit_probabilities
from moodmill.llm.salting import lookup_join
from moodmill.llm.words import Words, make_text_udf
from moodmill.sources.scratch import stored

MARGINS = ("source", "lang", "topic")

_MIN_TOPIC_WORD_BYTES = 5


@dataclass(frozen=True)
class MixtureConfig(Targets):
    """Sampling configuration: the :class:`Targets`, how topics are assigned, and the random ``seed``.

    If ``topic_column`` is not set, longer words are hashed into ``n_topics`` buckets, and a text's topic is its most
    frequent bucket.
    """

    topic_column: str | None = None
    n_topics: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not set(self.weights) <= set(MARGINS):
            raise ValueError(f"weights can be given for {', '.join(MARGINS)}")
        if not 0 < self.token_share <= 1 or any(
            w < 0 for weights in self.weights.values() for w in weights.values()
        ):
            raise ValueError(
                "the token share must be above 0 and at most 1, and no weight negative"
            )
        if min(self.max_sweeps, self.n_topics) < 1:
            raise ValueError("it takes at least one sweep and one topic")


def _assign_cells(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each document as a ``row`` struct, along with its ``cell`` and ``n_tokens``."""
    n_topics = config.n_topics

    def profile_texts(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        bucket_ids = words.owners() * n_topics + (words.hashes() % n_topics).astype(
            np.int64
        )
        bucket_counts = np.bincount(
            bucket_ids, words.sizes >= _MIN_TOPIC_WORD_BYTES, len(texts) * n_topics
        )
        topics = bucket_counts.reshape(-1, n_topics).argmax(axis=1)
        return pa.StructArray.from_arrays([words.counts, topics], ["n_tokens", "topic"])

    profile = make_text_udf(profile_texts, "n_tokens long, topic long")("text")
    profiled_df = documents.select(struct("*").alias("row"), profile.alias("profile"))
    topic = (
        F.col("row")[config.topic_column]
        if config.topic_column
        else F.col("profile.topic")
    )
    margin_cols = F.col("row.source"), F.col("row.lang"), topic
    cell = struct(
        *(col.cast("string").alias(name) for name, col in zip(MARGINS, margin_cols))
    )
    return profiled_df.select("row", cell.alias("cell"), "profile.n_tokens")


def _with_sampling_decisions(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    sample_hash = xxhash64(
        "row.doc_id",
        when(F.col("row.doc_id").isNull(), F.col("row.text")),
        lit(config.seed),
    )
    assigned_df = _assign_cells(documents, config).withColumn(
        "chance", shiftrightunsigned(sample_hash, 11) / 2.0**53
    )
    cells_df = stored(
        assigned_df.groupBy(*(f"cell.{name}" for name in MARGINS))
        .agg(F.sum("n_tokens").alias("tokens"), count("*").alias("count"))
        .select(struct(*MARGINS).alias("cell"), "tokens", "count")
    )
    n_cells = cells_df.count()
    probabilities_df = fit_probabilities(cells_df, n_cells, config)
    joined_df = lookup_join(
        assigned_df, probabilities_df, n_cells, ["cell"], ["chance"], cells_df, "left"
    )
    return joined_df.withColumn("kept", F.col("chance") < F.col("probability"))


def compute_sampling_decisions(
    documents: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the id, cell, ``n_tokens``, ``probability`` and ``kept`` for each row of ``doc_id, text, source, lang``.

    Tokens are whitespace-separated words. Sampling uses a hash of the id, or of the text if the id is null, so it
    is deterministic across runs and duplicate rows. Any number of cells is supported, as are heavily skewed cells.
    If the targets conflict, the source targets take precedence and a warning is logged.

    A null source, language or topic is treated as a regular value. A null or empty text has no tokens and is sampled
    with its cell's probability; cells with no tokens are excluded from the sample. Other columns are ignored.
    """
    return _with_sampling_decisions(documents, config).select(
        "row.doc_id", "cell.*", "n_tokens", "probability", "kept"
    )


def mix_documents(
    documents: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the rows that :func:`compute_sampling_decisions` marks as ``kept``, with all their original columns."""
    return _with_sampling_decisions(documents, config).filter("kept").select("row.*")
