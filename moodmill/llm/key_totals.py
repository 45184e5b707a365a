"""Distributed aggregation of counts by 64-bit key, returning to each sender the global totals for its keys.

Each sender's sorted keys are packed into one row per hash range and shuffled to the task that owns that range.
Responses contain only the totals, in request order. Keys are hashes and are unique per sender, so the ranges are
not skewed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from moodmill.llm.packing import pack_fixed, pack_varints, unpack_fixed, unpack_varints

KeyCounts = tuple[int, np.ndarray, np.ndarray]

_REQUESTS = "sender long, range long, keys binary, counts binary"
_ANSWERS = "sender long, range long, totals binary, n_positive long"
# With more ranges than this, each request would hold too few keys to justify the per-row overhead.
_MAX_FAN_OUT = 8192


def unpack_totals(answers: pa.Table) -> np.ndarray:
    """Decode all responses to one sender into an array of totals, in key order."""
    return unpack_varints(answers.sort_by("range")["totals"])


def _build_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, n_ranges: int
) -> pa.RecordBatch:
    range_ids = ((keys >> 32) * np.uint64(n_ranges) >> 32).astype(np.int64)
    range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    offsets = np.append(range_starts, len(keys))
    packed = {
        "keys": pack_fixed(keys, offsets),
        "counts": pack_varints(counts, offsets),
    }
    return pa.record_batch(
        {
            "sender": np.full(len(range_starts), sender),
            "range": range_ids[range_starts],
            **packed,
        }
    )


class _MergedRequests:
    """A group of requests merged into distinct ``keys`` and summed ``counts``."""

    def __init__(self, requests: pa.Table):
        self._requests = requests
        self.keys, self._places = np.unique(
            unpack_fixed(requests["keys"], np.uint64), return_inverse=True
        )
        self.counts = np.bincount(
            self._places, unpack_varints(requests["counts"])
        ).astype(np.int64)

    def answers(self, totals: np.ndarray, n_positive: int) -> pa.Table:
        offsets = np.append(
            0, np.cumsum(pc.binary_length(self._requests["keys"]).to_numpy() // 8)
        )
        return pa.table(
            {
                "sender": self._requests["sender"],
                "range": self._requests["range"],
                "totals": pack_varints(totals[self._places], offsets),
                "n_positive": np.pad([n_positive], (0, self._requests.num_rows - 1)),
            }
        )


def _aggregate_requests(requests: pa.Table) -> pa.Table:
    merged = _MergedRequests(requests)
    return merged.answers(merged.counts, np.count_nonzero(merged.counts))


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    return _MergedRequests(requests).answers(
        unpack_totals(answers), pc.sum(answers["n_positive"]).as_py()
    )


def _resolve_requests(requests: DataFrame, n_ranges: int, n_tasks: int) -> DataFrame:
    """Compute the responses to requests partitioned into ``n_ranges`` hash ranges.

    A range too large for one task is split across relays, which pre-aggregate it and recurse with finer ranges.
    """
    if n_ranges >= n_tasks:
        return requests.groupBy("range").applyInArrow(_aggregate_requests, _ANSWERS)
    n_relays = -(-n_tasks // n_ranges)
    n_subranges = min(n_ranges * _MAX_FAN_OUT, n_tasks)

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(relay_requests)
        return pa.table(
            _build_requests(
                relay_requests["relay"][0].as_py(),
                merged.keys,
                merged.counts,
                n_subranges,
            )
        )

    relay_id = col("range") * n_relays + pmod(xxhash64("sender"), lit(n_relays))
    relay_groups = requests.withColumn("relay", relay_id).groupBy("relay")
    responses_df = _resolve_requests(
        relay_groups.applyInArrow(forward_requests, _REQUESTS), n_subranges, n_tasks
    )
    return relay_groups.cogroup(responses_df.groupBy("sender")).applyInArrow(
        _relay_responses, _ANSWERS
    )


def exchange_totals(
    rows: DataFrame, count_keys: Callable[[pa.RecordBatch], KeyCounts], n_tasks: int
) -> DataFrame:
    """Sum counts by key and return the totals for each ``sender``, to be decoded with :func:`unpack_totals`.

    ``count_keys`` maps one row to a sender id, its sorted distinct keys and their counts. The ``n_positive`` column
    sums to the number of keys with a positive total. Each task holds at most about ``1 / n_tasks`` of the shuffled
    data.
    """
    n_ranges = min(n_tasks, _MAX_FAN_OUT)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_requests(*count_keys(batch.slice(i, 1)), n_ranges)
            for batch in batches
            for i in range(batch.num_rows)
        )

    return _resolve_requests(
        rows.mapInArrow(emit_requests, _REQUESTS), n_ranges, n_tasks
    )
