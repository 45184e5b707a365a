"""Exact, deterministic stratified holdout splits that avoid shuffling the input rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from moodmill.functions.columns import lookup
from moodmill.operators.bounded import collect_small

HOLDOUT_FRACTION = Fraction(1, 5)
SEED = 42

_BUCKET_BITS = 12
_MAX_STRATA = 100

StratumSizes = Mapping[Hashable, int]


def proportional_quotas(
    sizes: StratumSizes, share: Fraction = HOLDOUT_FRACTION
) -> StratumSizes:
    """Allocate ceil(share * n) holdout rows across classes by largest remainder; ties go to the lower class."""
    if singleton_labels := [label for label, size in sizes.items() if size < 2]:
        raise ValueError(
            f"cannot split classes that have a single row: {sorted(singleton_labels)}"
        )
    n = sum(sizes.values())
    n_holdout = math.ceil(share * n)
    quotas = {label: n_holdout * size // n for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(n_holdout * sizes[label] % n), label)
    )
    for label in by_remainder[: n_holdout - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def independent_quotas(
    sizes: StratumSizes, share: Fraction = HOLDOUT_FRACTION
) -> StratumSizes:
    """Compute each stratum's holdout size independently, rounding ``share * size`` to the nearest integer."""
    return {stratum: round(share * size) for stratum, size in sizes.items()}


def _locate_bucket(histogram: Sequence[Row], rank: int) -> tuple[int, int]:
    """Return the bucket containing the row at the 1-based ``rank``, and that row's rank within the bucket."""
    for bucket, size in histogram:
        if rank <= size:
            return bucket, rank
        rank -= size
    raise ValueError("a quota is larger than its stratum")


def with_holdout_flag(
    df: DataFrame,
    stratum_name: str = "label",
    key: str = "post_id",
    quotas: Callable[[StratumSizes], StratumSizes] = proportional_quotas,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``held_out`` flag that selects exactly the quota of rows from each stratum.

    Rows are ordered by a seeded hash of ``key``, which must be an integer unique within the stratum. The hash
    is injective on 64-bit integers, so there are no ties. The rows with the lowest hashes are held out. One pass
    counts hashes in 4,096 range buckets, and a second ranks only the bucket containing each stratum's cutoff.
    The flag is then a simple comparison against that threshold. Both passes read only the stratum and key columns.
    """
    key_hash = xxhash64(lit(seed), col(key).cast("long"))
    stratum_col = col(stratum_name)
    hashes_df = df.select(
        stratum_col,
        key_hash.alias("draw"),
        shiftright(key_hash, 64 - _BUCKET_BITS).alias("bucket"),
    )

    counts_df = hashes_df.groupBy(stratum_name, "bucket").count()
    histograms_df = counts_df.groupBy(stratum_name).agg(
        sort_array(collect_list(struct("bucket", "count")))
    )
    histograms = dict(collect_small(histograms_df, "strata", _MAX_STRATA))
    holdout_sizes = quotas(
        {
            stratum: sum(size for _, size in histogram)
            for stratum, histogram in histograms.items()
        }
    )
    cutoffs = {
        stratum: _locate_bucket(histograms[stratum], quota)
        for stratum, quota in holdout_sizes.items()
        if quota
    }

    thresholds_df = (
        hashes_df.filter(
            col("bucket")
            == lookup(
                stratum_col,
                {stratum: bucket for stratum, (bucket, _) in cutoffs.items()},
            )
        )
        .withColumn(
            "position",
            row_number().over(
                Window.partitionBy(stratum_name, "bucket").orderBy("draw")
            ),
        )
        .filter(
            col("position")
            == lookup(
                stratum_col, {stratum: rank for stratum, (_, rank) in cutoffs.items()}
            )
        )
    )
    thresholds = dict(thresholds_df.select(stratum_name, "draw").collect())
    return df.withColumn(
        "held_out", coalesce(key_hash <= lookup(stratum_col, thresholds), lit(False))
    )
