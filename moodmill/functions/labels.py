"""The six emotion classes, and column expressions for class ids and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    exp,
    get,
    lit,
    log,
)

from moodmill.functions.columns import sum_columns

# Class names, indexed by class id.
CLASS_NAMES = ("sadness", "joy", "love", "anger", "fear", "surprise")
N_CLASSES = len(CLASS_NAMES)
CLASS_IDS = range(N_CLASSES)

# Placeholder name used in profiles for an unknown class id.
UNNAMED_CLASS = "empty"


def is_class_id(label: Column) -> Column:
    return label.between(0, N_CLASSES - 1)


def class_name(label: Column) -> Column:
    """Return the name for a class id, or ``UNNAMED_CLASS`` if the id is unknown."""
    return coalesce(
        get(lit(list(CLASS_NAMES)), label.try_cast("int")), lit(UNNAMED_CLASS)
    )


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the largest element, breaking ties by lowest index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def _softmax_denominator(logits: Column) -> Column:
    """Compute the softmax denominator, subtracting the largest logit to prevent overflow."""
    max_logit = array_max(logits)
    return sum_columns(exp(logits[k] - max_logit) for k in CLASS_IDS)


def softmax(logits: Column) -> Column:
    """Convert the six logits to class probabilities."""
    max_logit = array_max(logits)
    denominator = _softmax_denominator(logits)
    return array(*(exp(logits[k] - max_logit) / denominator for k in CLASS_IDS))


def top_probability(logits: Column) -> Column:
    """Return the probability of the predicted class."""
    return 1 / _softmax_denominator(logits)


def cross_entropy(logits: Column, label: Column) -> Column:
    """Compute the label's negative log-likelihood in nats. The result stays finite even for tiny probabilities."""
    return log(_softmax_denominator(logits)) + (array_max(logits) - logits[label])
