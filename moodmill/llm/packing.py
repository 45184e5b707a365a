"""Pack numeric arrays into binary values, which Spark stores and shuffles far more cheaply than one row per number."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack_fixed(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each slice ``values[bounds[i]:bounds[i + 1]]`` into one binary value, using its in-memory byte layout."""
    offsets = (np.asarray(bounds) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_fixed(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a column written by :func:`pack_fixed` into one flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def pack_varints(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack mostly small, non-negative integers like :func:`pack_fixed`, but as varints (seven bits per byte)."""
    values = values.astype(np.int64, copy=False)
    widths = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    offsets = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])
    packed = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        packed[positions] = values
        continued = np.flatnonzero(values > 0x7F)
        packed[positions[continued]] |= 0x80
        values = values[continued] >> 7
        positions = positions[continued] + 1
    return pack_fixed(packed, offsets[bounds])


def unpack_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column written by :func:`pack_varints` into one flat array."""
    packed = unpack_fixed(column, np.uint8)
    positions = np.flatnonzero(packed <= 0x7F)
    values = packed[positions].astype(np.int64)
    indices = np.arange(len(positions))
    # Decode each varint backwards from its last byte. For the first varint, index -1 wraps around to the final
    # byte of the buffer, which has no continuation bit.
    while len(indices):
        continued = np.flatnonzero(packed[positions - 1] > 0x7F)
        indices = indices[continued]
        positions = positions[continued] - 1
        values[indices] = values[indices] << 7 | packed[positions] & 0x7F
    return values
