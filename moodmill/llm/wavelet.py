"""Token shard file format: a wavelet matrix (Claude and Navarro 2012) over the token ids of a set of documents.

Each token id is mapped to a symbol, its frequency rank. The first bit plane stores the most significant bit of every
symbol; the sequence is then stably sorted by that bit, and the next plane stores the next bit. Mapping a position
between planes needs only *rank* (the number of ones before a position) and *select* (the position of the k-th one),
so the planes serve as both the data and its index.

    header      magic bytes, followed by the sizes listed at ``_HEADER``
    directory   one Zstandard frame of 64-bit integers: the alphabet, document ids and end offsets, the number of
                ones before each block of each plane, and the offset of each block
    blocks      the planes in blocks of ``block_bits``, each a Zstandard frame, so lookups read only the blocks needed
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
import zstandard

_MAGIC = b"WAVELET1"
# Magic bytes; counts of tokens, distinct tokens, documents and null document ids; bits per block; directory bytes.
_HEADER = "<8s6q"


def _n_planes(n_symbols: int) -> int:
    return max(n_symbols - 1, 1).bit_length()


def write_shard(
    file: BinaryIO,
    tokens: np.ndarray,
    doc_ids: Sequence[int | None],
    lengths: Sequence[int],
    block_bits: int = 1 << 16,
) -> None:
    """Write ``tokens`` as a shard with the given document ids and lengths. Documents with null ids must come first."""
    chunks = [
        slice(start, start + block_bits) for start in range(0, len(tokens), block_bits)
    ]
    n_ids = int(tokens.max()) + 1
    frequencies = sum(np.bincount(tokens[chunk], minlength=n_ids) for chunk in chunks)
    alphabet = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    ranks = np.zeros(n_ids, np.min_scalar_type(len(alphabet)))
    ranks[alphabet] = np.arange(len(alphabet))
    symbols = np.concatenate([ranks.take(tokens[chunk]) for chunk in chunks])

    compressor = zstandard.ZstdCompressor(1, write_checksum=True)
    frames = []
    ones_before = []
    for shift in reversed(range(_n_planes(len(alphabet)))):
        zero_chunks, one_chunks = [], []
        for chunk in chunks:
            bits = symbols[chunk] & 1 << shift != 0
            frames.append(compressor.compress(np.packbits(bits)))
            zero_chunks.append(symbols[chunk].compress(~bits))
            one_chunks.append(symbols[chunk].compress(bits))
        ones_before.append(np.cumsum([0, *map(len, one_chunks)]))
        np.concatenate(zero_chunks + one_chunks, out=symbols)

    non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
    tables = [
        alphabet,
        non_null_ids,
        np.cumsum(lengths),
        *ones_before,
        np.cumsum([0, *map(len, frames)]),
    ]
    directory = compressor.compress(
        np.concatenate([np.asarray(table, "<i8") for table in tables])
    )
    sizes = (
        len(tokens),
        len(alphabet),
        len(doc_ids),
        len(doc_ids) - len(non_null_ids),
        block_bits,
        len(directory),
    )
    for part in (struct.pack(_HEADER, _MAGIC, *sizes), directory, *frames):
        file.write(part)


class Shard:
    """Reader for one shard. Token positions are zero-based; ``doc_ends[i]`` is the exclusive end of document ``i``."""

    def __init__(self, file: BinaryIO):
        magic, *sizes = struct.unpack(_HEADER, file.read(struct.calcsize(_HEADER)))
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        (
            self.n_tokens,
            n_symbols,
            n_documents,
            n_null_ids,
            self._block_bits,
            directory_bytes,
        ) = sizes
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._n_planes, self._n_blocks = _n_planes(n_symbols), -(
            -self.n_tokens // self._block_bits
        )
        directory = np.frombuffer(
            self._decompressor.decompress(file.read(directory_bytes)), "<i8"
        )
        lengths = [
            n_symbols,
            n_documents - n_null_ids,
            n_documents,
            self._n_planes * (self._n_blocks + 1),
        ]
        self._alphabet, non_null_ids, self.doc_ends, ones_before, offsets = np.split(
            directory, np.cumsum(lengths)
        )
        self.doc_ids = [None] * n_null_ids + non_null_ids.tolist()
        self._ones_before = ones_before.reshape(self._n_planes, -1)
        self._n_zeros = self.n_tokens - self._ones_before[:, -1]
        self._offsets = offsets + file.tell()

    def _bits(self, plane: int, block: int) -> np.ndarray:
        start, end = self._offsets[plane * self._n_blocks + block :][:2].tolist()
        self._file.seek(start)
        packed = np.frombuffer(
            self._decompressor.decompress(self._file.read(end - start)), np.uint8
        )
        return np.unpackbits(
            packed,
            count=min(self._block_bits, self.n_tokens - block * self._block_bits),
        ).view(bool)

    def _visit(
        self, plane: int, blocks: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each distinct block's number, its bits, and the indices in ``blocks`` that reference it."""
        order = np.argsort(blocks, kind="stable")
        unique_blocks, group_starts = np.unique(blocks[order], return_index=True)
        for block, indices in zip(
            unique_blocks.tolist(), np.split(order, group_starts[1:])
        ):
            yield block, self._bits(plane, block), indices

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        ranks = np.empty(len(positions), np.int64)
        for block, bits, indices in self._visit(
            plane, np.minimum(positions // self._block_bits, self._n_blocks - 1)
        ):
            local_ranks = np.searchsorted(
                np.flatnonzero(bits), positions[indices] - block * self._block_bits
            )
            ranks[indices] = self._ones_before[plane, block] + local_ranks
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        ones_before = self._ones_before[plane, :-1]
        block_ranks = (
            ones_before
            if bit
            else np.arange(self._n_blocks) * self._block_bits - ones_before
        )
        positions = np.empty(len(ranks), np.int64)
        for block, bits, indices in self._visit(
            plane, np.searchsorted(block_ranks, ranks, "right") - 1
        ):
            positions[indices] = (
                block * self._block_bits
                + np.flatnonzero(bits == bit)[ranks[indices] - block_ranks[block]]
            )
        return positions

    def _path(self, token: int) -> list[int]:
        """Return the token's bit in each plane, or an empty list if the token is not in the shard."""
        symbols = np.flatnonzero(self._alphabet == token).tolist()
        return [
            symbol >> shift & 1
            for symbol in symbols
            for shift in reversed(range(self._n_planes))
        ]

    def _descend(self, path: Sequence[int], end: int) -> range:
        """Return the range that a token's occurrences before ``end`` occupy after sorting by the last plane."""
        bounds = np.array([0, min(max(end, 0), self.n_tokens) if path else 0])
        for plane, bit in enumerate(path):
            ranks = self._rank(plane, bounds)
            bounds = self._n_zeros[plane] + ranks if bit else bounds - ranks
        return range(*bounds)

    def access(self, positions: Sequence[int]) -> np.ndarray:
        """Return the tokens at the given positions."""
        plane_positions = np.asarray(positions, np.int64)
        if ((plane_positions < 0) | (plane_positions >= self.n_tokens)).any():
            raise IndexError("position outside the shard")
        symbols = np.zeros(len(plane_positions), np.int64)
        for plane in range(self._n_planes):
            ranks, next_ranks = self._rank(
                plane, np.concatenate([plane_positions, plane_positions + 1])
            ).reshape(2, -1)
            symbols = symbols << 1 | next_ranks - ranks
            plane_positions = np.where(
                next_ranks > ranks,
                self._n_zeros[plane] + ranks,
                plane_positions - ranks,
            )
        return self._alphabet[symbols]

    def count(self, token: int, end: int | None = None) -> int:
        """Count a token's occurrences in the whole shard, or before position ``end`` if given."""
        return len(
            self._descend(self._path(token), self.n_tokens if end is None else end)
        )

    def positions(self, token: int, selection: slice = slice(None)) -> np.ndarray:
        """Return a token's positions in ascending order; ``selection`` slices them without resolving the rest."""
        path = self._path(token)
        selected_range = self._descend(path, self.n_tokens)[selection]
        plane_positions = np.arange(
            selected_range.start, selected_range.stop, selected_range.step
        )
        for plane, bit in reversed(list(enumerate(path))):
            plane_positions = self._select(
                plane, bit, plane_positions - bit * self._n_zeros[plane]
            )
        return plane_positions

    def tokens(self) -> np.ndarray:
        """Decode all tokens as unsigned 32-bit integers by inverting the sorts from the last plane to the first."""
        source, target = np.zeros(
            (2, self.n_tokens), np.min_scalar_type(len(self._alphabet))
        )
        for shift, plane in enumerate(reversed(range(self._n_planes))):
            source[self._n_zeros[plane] :] |= 1 << shift
            for block, ones_before in enumerate(self._ones_before[plane, :-1]):
                bits = self._bits(plane, block)
                start = block * self._block_bits
                for mask, source_start in (
                    (~bits, start - ones_before),
                    (bits, self._n_zeros[plane] + ones_before),
                ):
                    positions = np.flatnonzero(mask)
                    target[start:][positions] = source[
                        source_start : source_start + len(positions)
                    ]
            source, target = target, source
        return self._alphabet.astype("<u4")[source]
