"""Discovery of named queries for the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodmill.plans import (
    corpus,
    drift,
    evaluation,
    features,
    live,
    messages,
    prediction_log,
    scoring,
    service,
    steps,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    corpus,
    messages,
    features,
    training,
    scoring,
    evaluation,
    prediction_log,
    service,
    drift,
    live,
    steps,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
