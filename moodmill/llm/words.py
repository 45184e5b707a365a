"""Finding and hashing the words of many texts at once, inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SPACE = 0x20

# Byte translations that decide what a word is: every byte that becomes a space separates words.
CASE_PRESERVING_TABLE = bytes(
    SPACE if byte in b"\t\n\v\f\r" else byte for byte in range(256)
)
LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

_CHUNK_BYTES = 1 << 19
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit numbers in which every bit depends on every other."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of ordered pairs, of which ``second`` holds hashes already."""
    return mix64(first.astype(np.uint64, copy=False) * _GOLDEN_RATIO_64 + second)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The Karp-Rabin hash of every ``length`` consecutive words."""
    n_windows = max(len(hashes) - length + 1, 0)
    windows = np.zeros(n_windows, np.uint64)
    for offset in range(length):
        windows *= _GOLDEN_RATIO_64
        windows += hashes[offset : offset + n_windows]
    return windows


class Words:
    """The words of some texts, numbered through all of them. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``bounds[t]`` to ``bounds[t + 1] - 1``.
    """

    def __init__(self, texts: pa.Array, translation: bytes = LOWERCASE_TABLE):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(translation), np.uint8
        )
        inside = self.data != SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.sizes = self.ends - self.starts
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
        )
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum one value per word into one per text."""
        totals = np.zeros(len(self.counts))
        filled = self.counts > 0
        totals[filled] = np.add.reduceat(
            values, self.bounds[:-1][filled], dtype=np.float64
        )
        return totals

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, taken eight bytes at a time."""
        eight_bytes_at = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = combine_hashes(
            self.sizes,
            eight_bytes_at[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.sizes, 8)],
        )
        longer = np.flatnonzero(self.sizes > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = self.sizes[longer] - done
            chunks = (
                eight_bytes_at[self.starts[longer] + done]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = combine_hashes(hashes[longer], chunks)
            longer = longer[left > 8]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes


def _chunk_bounds(texts: pa.Array, piece_bytes: int) -> Iterable[tuple[int, int]]:
    piece = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // piece_bytes
    )
    return pairwise([*np.flatnonzero(np.diff(piece, prepend=-1)), len(texts)])


def chunk_batches(
    batches: Iterable[pa.RecordBatch], piece_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``piece_bytes`` in its ``text`` column. No text is cut."""
    for batch in batches:
        for start, end in _chunk_bounds(batch["text"], piece_bytes):
            yield batch[start:end]


def make_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Make a column function of one that maps texts to results, and feed it pieces of bounded size."""

    def by_piece(texts: pa.Array) -> pa.Array:
        pieces = [texts[start:end] for start, end in _chunk_bounds(texts, _CHUNK_BYTES)]
        return pa.concat_arrays([function(piece) for piece in pieces or [texts]])

    return arrow_udf(by_piece, result_type)
