"""Size-limited broadcasts and collects, and a cap on the number of partial aggregates."""

from __future__ import annotations

import pickle

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from moodmill.session import shuffle_width

MAX_BROADCAST_ROWS = 500_000
MAX_COLLECTED_ROWS = 100_000
MAX_MODEL_BYTES = 1 << 30


class _PickledWithCode:
    """Wrapper that unpickles to a cloudpickled object, so its classes are serialised as in a task closure."""

    def __init__(self, payload: bytes):
        self._packed = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._packed,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model. Every worker holds a full copy, so models over ``MAX_MODEL_BYTES`` are rejected."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(f"the model is larger than {MAX_MODEL_BYTES} bytes")
    return spark.sparkContext.broadcast(_PickledWithCode(payload))


def broadcast_if_small(table: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table is small; otherwise joins with it shuffle as usual.

    Triggers a count unless ``n_rows`` is given.
    """
    return (
        broadcast(table)
        if (table.count() if n_rows is None else n_rows) <= MAX_BROADCAST_ROWS
        else table
    )


def broadcast_summary(
    summary: DataFrame, max_rows: int = MAX_COLLECTED_ROWS
) -> DataFrame:
    """Like :func:`broadcast_if_small`, for an aggregate that should be computed only once."""
    head = summary.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return summary
    return broadcast(summary.sparkSession.createDataFrame(head, summary.schema))


def collect_small(
    table: DataFrame, what: str, max_rows: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small table to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = table.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {what}")
    return rows


def collect_table(
    table: DataFrame, what: str, max_rows: int = MAX_COLLECTED_ROWS
) -> pa.Table:
    """Like :func:`collect_small`, but return an Arrow table."""
    head = table.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        raise ValueError(f"expected at most {max_rows} {what}")
    return head


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce input splits so that the number of partial aggregates does not grow with the table."""
    return df.coalesce(2 * shuffle_width(df.sparkSession))
