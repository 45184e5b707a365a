"""Classification metrics as aggregate expressions over the ``label`` and ``prediction`` columns.

Both columns contain class ids. Pass ``weight`` for pre-aggregated rows, such as confusion matrix counts.
All metrics are null for empty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    expr,
    lit,
    size,
    try_divide,
)

from moodmill.functions.labels import CLASS_IDS


def _weighted_count_sql(condition: str, weight: str) -> str:
    return f"sum(if({condition}, bigint({weight}), 0))"


def n_correct(weight: str = "1") -> Column:
    return expr(_weighted_count_sql("label = prediction", weight)).alias("n_correct")


def accuracy(weight: str = "1") -> Column:
    return try_divide(n_correct(weight), expr(f"sum({weight})")).alias("accuracy")


def macro_f1(weight: str = "1") -> Column:
    """Compute the unweighted mean F1 over the classes present in the labels or predictions."""

    def f1_sql(k: int) -> str:
        true_positives = _weighted_count_sql(
            f"label = {k} AND prediction = {k}", weight
        )
        return f"try_divide(2 * {true_positives}, {_weighted_count_sql(f'label = {k}', weight)} + {_weighted_count_sql(f'prediction = {k}', weight)})"

    scores = array_compact(array(*(expr(f1_sql(k)) for k in CLASS_IDS)))
    return try_divide(
        aggregate(scores, lit(0.0), lambda acc, x: acc + x), size(scores)
    ).alias("macro_f1")
