"""Salted joins for skewed data, where a few hot keys may account for a large share of the rows.

Adaptive query execution splits a skewed join only in some plans and above a size threshold in bytes. The operators
already have key counts by the time they join, so they can salt exactly the keys that need it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from moodmill.operators.bounded import MAX_BROADCAST_ROWS
from moodmill.sources.scratch import stored

_MIN_ROWS_PER_SALT = 4096
_MAX_CROWDED_KEYS = 50_000


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti ``rows.join(table, keys, how)``, salting hot keys to avoid skewed tasks.

    The rows of a hot key are hashed on ``salt_cols`` into as many salts as needed, and that key's rows in ``table``
    are replicated to each salt. ``counts`` is a materialized DataFrame of the keys with their ``count`` in ``rows``
    and may omit rare keys. If it is not given, the rows are counted first.

    A key is hot only if it has more than ``1 / _MAX_CROWDED_KEYS`` of the counted rows, which limits the broadcast
    to ``_MAX_CROWDED_KEYS`` hashes.
    """
    counts = stored(rows.groupBy(*keys).count()) if counts is None else counts
    n_rows, max_count = counts.agg(F.sum("count"), F.max("count")).first()
    rows_per_salt = max(_MIN_ROWS_PER_SALT, (n_rows or 0) // _MAX_CROWDED_KEYS)
    if (max_count or 0) <= rows_per_salt:
        return rows.join(table, list(keys), how)

    key_hash = xxhash64(*keys)
    n_salts = coalesce("_n_salts", lit(1))
    hot_keys = (
        counts.filter(col("count") > rows_per_salt)
        .groupBy(key_hash.alias("_key_hash"))
        .agg(ceil(F.sum("count") / rows_per_salt).alias("_n_salts"))
    )
    left, right = (
        side.join(broadcast(hot_keys), key_hash == col("_key_hash"), "left")
        for side in (rows, table)
    )
    salted = left.select(
        *rows.columns, pmod(xxhash64(*salt_cols), n_salts).alias("_salt")
    )
    replicated = right.select(
        *table.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    n_table_rows: int,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join a small ``table`` to avoid shuffling ``rows``; fall back to :func:`salted_join` otherwise."""
    if n_table_rows <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, salt_cols, counts, how)
