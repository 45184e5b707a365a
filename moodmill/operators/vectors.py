"""Transfer of numeric vectors, such as training gradients and weights, between NumPy and Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SCHEMA = "start long, numbers binary"
_CHUNK_SIZE = 1 << 12
_CHUNKS_PER_BATCH = 256
_MAX_COLLECTED_BYTES = 64 << 20


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list of doubles per row."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * n_cols
    return pa.ListArray.from_arrays(offsets, np.asarray(matrix, np.float64).ravel())


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    start, total = 0, 0.0
    for batch in batches:
        start = batch["start"][0].as_py()
        total += sum(np.frombuffer(chunk.as_buffer()) for chunk in batch["numbers"])
    yield pa.record_batch({"start": [start], "numbers": [total.tobytes()]})


def sum_over_partitions(
    rows: DataFrame,
    n_tasks: int,
    size: int,
    summarize: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    max_collected_bytes: int = _MAX_COLLECTED_BYTES,
) -> np.ndarray:
    """Sum the length-``size`` vectors that ``summarize`` returns per partition of ``rows``, in at most ``n_tasks`` tasks.

    If the partial vectors would exceed ``max_collected_bytes`` in total, a shuffle first sums them by chunk,
    so only one vector is collected to the driver.
    """

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.asarray(summarize(batches), np.float64)
        for starts in batched(range(0, size, _CHUNK_SIZE), _CHUNKS_PER_BATCH):
            yield pa.record_batch(
                {
                    "start": starts,
                    "numbers": [vector[i : i + _CHUNK_SIZE].tobytes() for i in starts],
                }
            )

    chunks_df = rows.coalesce(n_tasks).mapInArrow(to_chunks, _SCHEMA)
    if n_tasks * size * 8 > max_collected_bytes:
        chunks_df = chunks_df.groupBy("start").applyInArrow(_sum_chunks, _SCHEMA)
    collected = chunks_df.toArrow()
    total = np.zeros(size)
    for start, chunk in zip(collected["start"].to_pylist(), collected["numbers"]):
        total[start : start + _CHUNK_SIZE] += np.frombuffer(chunk.as_buffer())
    return total
