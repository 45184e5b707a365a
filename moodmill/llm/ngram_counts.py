"""Corpus-wide n-gram counts for every token position in every document.

One row per n-gram would shuffle many times the size of the corpus, and frequent words would skew individual tasks.
Instead, documents are stored in blocks. Each block emits its distinct n-grams as 64-bit hashes with local counts
and receives their global totals. Each n-gram is therefore shuffled once per block regardless of its frequency, and
neither the counts nor the vocabulary are ever collected on a single node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, monotonically_increasing_id

from moodmill.llm.key_totals import KeyCounts, exchange_totals, unpack_totals
from moodmill.llm.packing import pack_fixed, pack_varints, unpack_fixed, unpack_varints
from moodmill.llm.passes import materialize_pass
from moodmill.llm.words import Words, combine_hashes, chunk_batches
from moodmill.session import get_parallelism
from moodmill.sources.scratch import stored

_BLOCKS = "documents array<struct<doc_id: long, held_out: boolean, n_tokens: long>>, vocabulary binary, codes binary"
_START, _END = np.uint64(1), np.uint64(2)
_BYTES_PER_KEY = 3


class TokenBlock:
    """A batch of documents concatenated into one token sequence, with an end token after each document."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.documents = pa.Table.from_struct_array(row["documents"][0].values)
        self.lengths = self.documents["n_tokens"].to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.trains = np.repeat(~self.documents["held_out"].to_numpy(), self.lengths)
        self._vocabulary = unpack_fixed(row["vocabulary"], np.uint64)
        self._codes = unpack_varints(row["codes"])

    def before(self, values: np.ndarray, fill_value: object) -> np.ndarray:
        """Lag per-token values by one position, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        if order == 1:
            keys, inverse = np.unique(self._vocabulary, return_inverse=True)
            return keys, inverse[self._codes]
        keys = tokens = self._vocabulary[self._codes]
        for _ in range(order - 1):
            keys = combine_hashes(self.before(keys, _START), tokens)
        return np.unique(keys, return_inverse=True)

    def counts(self, totals: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the n-gram ending at each token and its count across all training documents."""
        ngram_indices = self.ngrams(order)[1]
        return (
            ngram_indices,
            unpack_totals(totals.filter(pc.equal(totals["order"], order)))[
                ngram_indices
            ],
        )


def _pack_block(piece: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(piece["text"])
    tokens = np.insert(words.hashes(), words.bounds[1:], _END)
    vocabulary, token_indices, frequencies = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    frequency_order = np.argsort(-frequencies)
    documents = pa.StructArray.from_arrays(
        [piece["doc_id"], piece["held_out"], pa.array(words.counts + 1)],
        ["doc_id", "held_out", "n_tokens"],
    )
    return pa.record_batch(
        {
            "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
            "vocabulary": pack_fixed(vocabulary[frequency_order], [0, len(vocabulary)]),
            "codes": pack_varints(
                np.argsort(frequency_order)[token_indices], [0, len(token_indices)]
            ),
        }
    )


class NgramCounts:
    """N-gram counts of orders 1 to ``order`` over the rows of ``doc_id, held_out, text`` that are not held out.

    ``n_documents``, ``n_tokens`` and ``n_distinct`` describe those training rows. Each task processes about
    ``block_bytes`` of text, or the equivalent in n-grams, at a time. Blocks and totals are materialized to shared
    storage, so every pass reads the same blocks even after executor loss.
    """

    def __init__(self, documents: DataFrame, order: int, block_bytes: int):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(_pack_block, chunk_batches(batches, block_bytes))

        spark = documents.sparkSession
        self._blocks = stored(
            documents.mapInArrow(pack, _BLOCKS).withColumn(
                "block", monotonically_increasing_id()
            )
        )
        self.n_documents, self.n_tokens, n_total_tokens = (
            self._blocks.select(inline("documents"))
            .selectExpr(
                "count_if(NOT held_out)",
                "coalesce(sum(n_tokens) FILTER (WHERE NOT held_out), 0)",
                "coalesce(sum(n_tokens), 0)",
            )
            .first()
        )
        n_tasks = max(
            get_parallelism(spark), n_total_tokens * _BYTES_PER_KEY // block_bytes
        )
        totals_by_order = [
            materialize_pass(self._exchange(n, n_tasks)) for n in range(1, order + 1)
        ]
        self.n_distinct = totals_by_order[0].agg(F.sum("n_positive")).first()[0] or 0
        self._totals = reduce(DataFrame.union, totals_by_order).drop("n_positive")

    def _exchange(self, order: int, n_tasks: int) -> DataFrame:
        def count_ngrams(row: pa.RecordBatch) -> KeyCounts:
            block = TokenBlock(row)
            keys, ngram_indices = block.ngrams(order)
            return (
                row["block"][0].as_py(),
                keys,
                np.bincount(ngram_indices[block.trains], minlength=len(keys)),
            )

        return exchange_totals(self._blocks, count_ngrams, n_tasks).withColumn(
            "order", lit(order)
        )

    def map_blocks(
        self, func: Callable[[TokenBlock, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its totals, in the format expected by :meth:`TokenBlock.counts`."""

        def apply_to_block(row: pa.Table, totals: pa.Table) -> pa.Table:
            return func(TokenBlock(row), totals)

        return (
            self._blocks.groupBy("block")
            .cogroup(self._totals.groupBy("sender"))
            .applyInArrow(apply_to_block, schema)
        )
