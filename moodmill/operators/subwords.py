"""Subword tokenization, padded batches and token length statistics for the encoders."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    floor,
    greatest,
    lit,
    size,
    when,
)
from tokenizers.models import WordPiece

from moodmill.operators.bounded import collect_table
from moodmill.operators.ordering import percentile, build_size_histogram, with_position

MAX_TOKENS = 128
MAX_PIECES = MAX_TOKENS - 2
BATCH_SIZE = 32
MAX_VOCABULARY = 1_000_000

_WORD_CACHE_SIZE = 200_000


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _is_control_char(character: str) -> bool:
    """Check for control (except tab, CR and LF), format, private-use or Unicode replacement characters."""
    is_control = (
        unicodedata.category(character) in ("Cc", "Cf", "Co")
        and character not in "\t\r\n"
    )
    return is_control or character == "\N{REPLACEMENT CHARACTER}"


def _is_standalone_char(character: str) -> bool:
    """Check for CJK ideographs, ASCII symbols and punctuation, which are tokenized as separate words."""
    is_ideograph = unicodedata.name(character, "").startswith(
        ("CJK UNIFIED", "CJK COMPATIBILITY")
    )
    return (
        is_ideograph
        or character in string.punctuation
        or unicodedata.category(character).startswith("P")
    )


class _NormalizationTable(dict):
    """A ``str.translate`` table that strips accents, lowercases, and pads standalone characters with spaces."""

    def __missing__(self, code: int) -> str:
        decomposed = (
            ""
            if _is_control_char(chr(code))
            else unicodedata.normalize("NFD", chr(code))
        )
        base_chars = (char for char in decomposed if unicodedata.category(char) != "Mn")
        self[code] = "".join(
            f" {char} " if _is_standalone_char(char) else char.lower()
            for char in base_chars
        )
        return self[code]


def collect_vocabulary(vocabulary_df: DataFrame) -> pa.Table:
    """Collect a ``subword_vocab`` table to the driver, sorted by token id."""
    return collect_table(vocabulary_df, "subwords", MAX_VOCABULARY).sort_by("token_id")


class SubwordTokenizer:
    """Uncased WordPiece tokenizer for Arrow batches. A token's id is its index in ``tokens``."""

    def __init__(self, tokens: Sequence[str]):
        token_to_id = {token: i for i, token in enumerate(tokens)}
        self.unknown, self.opener, self.closer = (
            token_to_id[token] for token in ("[UNK]", "[CLS]", "[SEP]")
        )
        self._wordpiece = WordPiece(
            token_to_id, unk_token="[UNK]", max_input_chars_per_word=100
        )
        self._plain_forms = _NormalizationTable()
        self._cuts: dict[str, list[int]] = {}

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        """Return all subword ids of each text. Subwords never span a space, so each distinct word is tokenized once."""
        words = pc.split_pattern(texts.fill_null(""), " ")
        encoded = words.flatten().dictionary_encode()
        ids_per_word = pa.array(
            self._cut(encoded.dictionary.to_pylist()), pa.list_(pa.int32())
        ).take(encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def frame(self, subword_ids: pa.ListArray) -> pa.ListArray:
        """Build the encoder input: truncate each sequence to ``MAX_PIECES`` and add [CLS] and [SEP]."""
        source_offsets = subword_ids.offsets.to_numpy()
        offsets = _offsets(np.minimum(np.diff(source_offsets), MAX_PIECES) + 2)
        row_indices = subword_ids.value_parent_indices().to_numpy()
        positions = np.arange(len(row_indices)) - source_offsets[row_indices]
        keep_mask = positions < MAX_PIECES
        input_ids = np.full(offsets[-1], self.closer, np.int32)
        input_ids[offsets[:-1]] = self.opener
        input_ids[offsets[row_indices[keep_mask]] + 1 + positions[keep_mask]] = (
            subword_ids.flatten().to_numpy()[keep_mask]
        )
        return pa.ListArray.from_arrays(offsets, input_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self.frame(self.pieces(texts))

    def _cut(self, words: list[str]) -> list[list[int]]:
        """Tokenize each word into subword ids, using a bounded cache shared across batches."""
        if len(self._cuts) > _WORD_CACHE_SIZE:
            self._cuts.clear()
        for word in words:
            if word not in self._cuts:
                parts = word.translate(self._plain_forms).split()
                self._cuts[word] = [
                    subword.id
                    for part in parts
                    for subword in self._wordpiece.tokenize(part)
                ]
        return [self._cuts[word] for word in words]


def subwords(text: Column, vocabulary: pa.Table) -> Column:
    """Tokenize text into a struct of ``token_ids``, ``n_pieces`` and ``n_unknown``. Counts are taken before truncation."""
    tokenizer = SubwordTokenizer(vocabulary["token"].to_pylist())
    vocabulary_ids = vocabulary["token_id"].to_numpy()

    @arrow_udf("token_ids array<bigint>, n_pieces int, n_unknown int")
    def tokenize(texts: pa.Array) -> pa.Array:
        subword_ids = tokenizer.pieces(texts)
        input_ids = tokenizer.frame(subword_ids)
        unknown_row_indices = subword_ids.value_parent_indices().to_numpy()[
            subword_ids.flatten().to_numpy() == tokenizer.unknown
        ]
        columns = {
            "token_ids": pa.ListArray.from_arrays(
                input_ids.offsets, vocabulary_ids[input_ids.values.to_numpy()]
            ),
            "n_pieces": subword_ids.value_lengths(),
            "n_unknown": pa.array(
                np.bincount(unknown_row_indices, minlength=len(texts)), pa.int32()
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return tokenize(text)


def build_padded_batches(
    tokenized_df: DataFrame,
    pad_id: int,
    key: str = "post_id",
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Assign rows to batches in key order and pad ``token_ids`` to the longest sequence in each batch."""
    n_tokens = size("token_ids")
    batched_df = (
        with_position(tokenized_df, key)
        .withColumn("batch_no", floor((col("position") - 1) / batch_size))
        .withColumn(
            "n_pads", F.max(n_tokens).over(Window.partitionBy("batch_no")) - n_tokens
        )
    )
    return batched_df.select(
        key,
        "batch_no",
        concat("token_ids", array_repeat(lit(pad_id).cast("long"), "n_pads")).alias(
            "input_ids"
        ),
        concat(array_repeat(lit(1), n_tokens), array_repeat(lit(0), "n_pads")).alias(
            "attention_mask"
        ),
    )


def compute_length_profile(posts_df: DataFrame, vocabulary: pa.Table) -> DataFrame:
    """Compute subword sequence length and truncation statistics per label."""
    lengths_df = posts_df.select(
        "label", subwords(col("text"), vocabulary)["n_pieces"].alias("n_pieces")
    )
    n_posts = col("n")
    overflow = greatest(col("n_pieces") - MAX_PIECES, lit(0))
    return (
        build_size_histogram(lengths_df, ["label"], "n_pieces")
        .groupBy("label")
        .agg(
            F.sum(n_posts).alias("n_posts"),
            F.sum(n_posts * col("n_pieces")).alias("total_pieces"),
            F.sum(when(overflow > 0, n_posts).otherwise(0)).alias("n_truncated"),
            F.sum(n_posts * overflow).alias("lost_pieces"),
            percentile("n_pieces", 50).alias("p50_pieces"),
            percentile("n_pieces", 99).alias("p99_pieces"),
        )
    )
