"""Upper-tail probabilities for the distributions used in the drift tests.

The formulas come from Abramowitz and Stegun, Handbook of Mathematical Functions (7.1.6, 7.1.14,
26.4.4 and 26.4.5), and the two classical series for the Kolmogorov distribution.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    exp,
    floor,
    least,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

from moodmill.functions.columns import bind

_SERIES_TERMS = 60


def _sum_ratio_series(
    log_first_term: Column, ratio: Callable[[Column], Column], n_terms: Column
) -> Column:
    """Sum ``n_terms`` terms, where term ``i + 1`` is ``ratio(i)`` times term ``i``. Log space avoids underflow."""
    return aggregate(
        sequence(lit(1), n_terms),
        array(lit(0.0), log_first_term),
        lambda acc, i: array(acc[0] + exp(acc[1]), acc[1] + log(ratio(i))),
        lambda acc: acc[0],
    )


def _erfc(value: Column) -> Column:
    """Compute the complementary error function of a non-negative number."""

    def evaluate(x: Column) -> Column:
        series = _sum_ratio_series(
            log(x) - x * x, lambda i: x * x / (i + 0.5), lit(_SERIES_TERMS)
        )
        continued_fraction = aggregate(
            sequence(lit(_SERIES_TERMS), lit(1)), x, lambda acc, i: x + i / 2 / acc
        )
        return (
            when(x == 0, 1.0)
            .when(x < 2, 1 - 2 * series / math.sqrt(math.pi))
            .otherwise(exp(-x * x) / continued_fraction / math.sqrt(math.pi))
        )

    return bind(value, evaluate)


def normal_two_sided_p_value(z: Column) -> Column:
    """Compute the two-sided p-value of ``z`` under the standard normal distribution."""
    return _erfc(F.abs(z) / math.sqrt(2))


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Compute the chi-square upper-tail probability using the finite sum for integer degrees of freedom."""
    half_stat = statistic / 2
    is_odd = dof % 2 == 1
    n_terms = floor(dof / 2)
    log_first_term = (
        when(is_odd, log(half_stat) / 2 - math.lgamma(1.5)).otherwise(0.0) - half_stat
    )
    series = _sum_ratio_series(
        log_first_term, lambda i: half_stat / (i + dof % 2 / 2), n_terms
    )
    tail = when(is_odd, _erfc(sqrt(half_stat))).otherwise(0.0) + when(
        n_terms > 0, series
    ).otherwise(0.0)
    return when(statistic == 0, 1.0).when(statistic > 0, least(tail, lit(1.0)))


def kolmogorov_tail(statistic: Column) -> Column:
    """Compute the asymptotic p-value of the scaled Kolmogorov-Smirnov statistic using the faster-converging series."""

    def sum_series(term: Callable[[Column], Column]) -> Column:
        return aggregate(
            sequence(lit(1), lit(8)), lit(0.0), lambda acc, k: acc + term(k)
        )

    def evaluate(x: Column) -> Column:
        small_x_sum = sum_series(
            lambda k: exp(-F.pow((2 * k - 1) * math.pi / x, 2) / 8)
        )
        large_x_sum = sum_series(
            lambda k: F.pow(-1.0, k - 1) * exp(-2 * F.pow(k * x, 2))
        )
        return (
            when(x == 0, 1.0)
            .when(x < 1, 1 - math.sqrt(2 * math.pi) / x * small_x_sum)
            .otherwise(2 * large_x_sum)
        )

    return bind(statistic, evaluate)


def jensen_shannon_term(p: Column, q: Column) -> Column:
    """Compute the Jensen-Shannon divergence term, in nats, for a category with probabilities ``p`` and ``q``."""

    def kl_term(probability: Column) -> Column:
        return when(
            probability > 0, probability * log(2 * probability / (p + q))
        ).otherwise(0.0)

    return (kl_term(p) + kl_term(q)) / 2
