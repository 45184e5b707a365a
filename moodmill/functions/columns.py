"""General-purpose helpers for column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    explode,
    get,
    lit,
    pmod,
    rint,
    sort_array,
    transform,
    when,
)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression into the predicate.
    A generator blocks this pushdown, and exploding a single-element array leaves the rows unchanged.
    """
    return explode(array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, even if ``func`` uses it inside an array lambda."""
    return transform(array(value), func)[0]


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def is_finite_vector(vector: Column, size: int) -> Column:
    """Return true if the array contains exactly ``size`` elements, all finite."""
    # Nulls sort first and NaN sorts last, so checking the two extremes validates the whole array.
    min_value = get(sort_array(vector), 0)
    return (
        (F.size(vector) == size) & is_finite(min_value) & is_finite(array_max(vector))
    )


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step`` using only integer arithmetic."""
    return value - pmod(value, lit(step))


def ceil_to_multiple(value: Column, step: int) -> Column:
    """Round an integer up to a multiple of ``step``."""
    return value + pmod(-value, lit(step))


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def global_sum(df: DataFrame, column_name: str) -> Column:
    """Return a column's sum as a scalar subquery, avoiding the single-partition shuffle of a global window."""
    return df.agg(F.sum(column_name)).scalar()


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small mapping whose values may be columns. Return null if the key is missing."""
    result = lit(None)
    for entry_key, value in mapping.items():
        result = when(key == lit(entry_key), lit(value)).otherwise(result)
    return result


def to_fixed_point(value: Column, scale: int) -> Column:
    """Convert ``value`` to whole units of ``10 ** -scale``, giving a sort key that ignores floating-point noise."""
    return rint(value * float(10**scale))
