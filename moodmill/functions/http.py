"""Column expressions for HTTP status codes and latency histograms."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, try_divide, when

PREDICT_HANDLER = "/predict"

# Inclusive upper bounds of the latency buckets in seconds, keyed by the counters' bucket labels.
LATENCY_BOUNDS = {"0.1": 0.1, "0.5": 0.5, "1.0": 1.0, "+Inf": math.inf}


def is_error(status: Column) -> Column:
    """Return true for any non-2xx status, including redirects, client errors and null."""
    return status.isNull() | ~status.between(200, 299)


def status_class(status: Column) -> Column:
    """Return the status class (``2xx``, ``4xx``, etc.), or ``unknown`` for null or out-of-range codes."""
    first_digit = substring(status.cast("string"), 1, 1)
    return when(status.between(100, 599), concat(first_digit, lit("xx"))).otherwise(
        "unknown"
    )


def bucket_quantile(quantile: float, cumulative_counts: Sequence[Column]) -> Column:
    """Interpolate a latency quantile from cumulative counts, one per entry of ``LATENCY_BOUNDS``.

    Assumes latencies are uniformly distributed within the first bucket that reaches the quantile. Returns
    the highest finite bound for the ``+Inf`` bucket, and null if the total count is zero.
    """
    total = cumulative_counts[-1]
    rank = total * quantile
    result = when(total == 0, lit(None).cast("double"))
    lower, prev_count = 0.0, lit(0)
    for upper, count in zip(LATENCY_BOUNDS.values(), cumulative_counts[:-1]):
        result = result.when(
            count >= rank,
            lower
            + try_divide((upper - lower) * (rank - prev_count), count - prev_count),
        )
        lower, prev_count = upper, count
    return result.otherwise(lower)
