"""Fit sampling probabilities to several margins at once by iterative proportional fitting (Deming and Stephan 1940).

A *cell* is a combination of one value from each margin. A *sweep* rescales the cells to each margin's quotas in turn.
A cell's final scale is the sampling probability of its documents. Any scale of 1 or more counts as sampling the
whole cell exactly once.

Up to ``MAX_COLLECTED_CELLS`` cells are fitted as arrays on the driver, because a Spark job per step would cost far
more than the arithmetic. Above that, e.g. when every web host is a source, the same steps run as aggregations and joins.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, least, lit, struct, when

from moodmill.llm.salting import lookup_join
from moodmill.sources.scratch import stored
from moodmill.sources.tables import create_small_dataframe

MAX_COLLECTED_CELLS = 2_000_000
MAX_SWEEPS = 2000

_TOLERANCE, _MAX_SCALE = 1e-7, 1e12
# Treat the targets as infeasible once _PATIENCE sweeps reduce the maximum error by a fraction below _MIN_PROGRESS.
_PATIENCE, _MIN_PROGRESS = 25, 1e-4

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Targets:
    """The target token distribution of a sample.

    ``weights`` maps any of the margins to the relative weight of each of its values; omitted values get zero
    weight. In the other margins a value's weight is its share of the tokens to the power ``flattening``. The sample
    contains ``token_share`` of all tokens. Fitting runs for at most ``max_sweeps`` sweeps.
    """

    weights: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    flattening: float = 0.5
    token_share: float = 0.5
    max_sweeps: int = field(default=MAX_SWEEPS, kw_only=True)


def _tokens_per_weight(
    budget: float, totals_at_rate: Callable[[float], Sequence[float]]
) -> float:
    """Find the rate, in tokens per unit of weight, that allocates ``budget``.

    Documents are never repeated, so each value is capped at its available tokens and the surplus is redistributed.
    ``totals_at_rate(rate)`` returns the total tokens of the capped values and the total weight of the uncapped ones.
    """
    rate = 0.0
    while True:
        capped_tokens, uncapped_weight = totals_at_rate(rate)
        if not uncapped_weight or (
            next_rate := (budget - capped_tokens) / uncapped_weight
        ) <= rate * (1 + 1e-12):
            return rate
        rate = next_rate


def _rescale_until_converged(
    n_margins: int, rescale: Callable[[int], float], max_sweeps: int
) -> None:
    """Sweep the margins in reverse order until they converge. ``rescale`` returns a margin's relative error."""
    errors = []
    for _ in range(max_sweeps):
        errors.append(max(map(rescale, reversed(range(n_margins)))))
        if errors[-1] < _TOLERANCE:
            return
        if (
            len(errors) > _PATIENCE
            and errors[-1] > (1 - _MIN_PROGRESS) * errors[-1 - _PATIENCE]
        ):
            break
    _log.warning(
        "the targets cannot all be met in %d sweeps: one is off by %.2g of the sample",
        len(errors),
        errors[-1],
    )


def rake(
    tokens: np.ndarray,
    levels: Sequence[np.ndarray],
    quotas: Sequence[np.ndarray],
    max_sweeps: int = MAX_SWEEPS,
) -> np.ndarray:
    """Compute cell probabilities such that the expected tokens of each level of each margin meet its quota.

    ``levels[m][c]`` is the level of cell ``c`` in margin ``m``.
    """
    scales = np.ones(len(tokens))

    def rescale(margin: int) -> float:
        level, quota = levels[margin], quotas[margin]
        expected = np.bincount(level, tokens * np.minimum(scales, 1), len(quota))
        factors = np.divide(
            quota, expected, out=np.ones(len(quota)), where=expected > 0
        )
        np.minimum(scales * factors[level], _MAX_SCALE, out=scales)
        return np.abs(expected - quota).max(initial=0) / max(quota.sum(), 1)

    _rescale_until_converged(len(levels), rescale, max_sweeps)
    return np.minimum(scales, 1) * (tokens > 0)


def _fit_arrays(
    cells: DataFrame, margins: Sequence[str], targets: Targets
) -> DataFrame:
    table = (
        cells.select("cell.*", "tokens")
        .toArrow()
        .sort_by([(name, "ascending") for name in margins])
    )
    tokens = table["tokens"].to_numpy().astype(np.float64)
    budget = targets.token_share * tokens.sum()
    levels = []
    weights = []
    for name in margins:
        encoded = table[name].combine_chunks().dictionary_encode(null_encoding="encode")
        levels.append(encoded.indices.to_numpy())
        if name in targets.weights:
            weights.append(
                np.array(
                    [
                        targets.weights[name].get(v, 0)
                        for v in encoded.dictionary.to_pylist()
                    ],
                    float,
                )
            )
        else:
            weights.append(np.bincount(levels[-1], tokens) ** targets.flattening)
    for level, weight in zip(levels, weights):
        tokens[weight[level] == 0] = 0

    def compute_quota(level: np.ndarray, weight: np.ndarray) -> np.ndarray:
        available = np.bincount(level, tokens)

        def totals_at_rate(rate: float) -> Sequence[float]:
            is_capped = weight * rate > available
            return available[is_capped].sum(), weight[~is_capped].sum()

        return np.minimum(
            available, weight * _tokens_per_weight(budget, totals_at_rate)
        )

    probabilities = rake(
        tokens, levels, list(map(compute_quota, levels, weights)), targets.max_sweeps
    )
    sampling_plan = table.select(margins).append_column(
        "probability", pa.array(probabilities, pa.float64())
    )
    return cells.sparkSession.createDataFrame(sampling_plan).select(
        struct(*margins).alias("cell"), "probability"
    )


def _weighted_cells(
    cells: DataFrame, margins: Sequence[str], targets: Targets
) -> DataFrame:
    """Add a join key per margin, the configured weights, and ``usable`` tokens (0 for cells with a zero weight)."""
    # Wrap each key in a struct to make the join null-safe.
    keys = {name: struct(col("cell")[name].alias("value")) for name in margins}
    cells = cells.select("cell", "tokens", col("tokens").alias("usable")).withColumns(
        keys
    )
    for name, weights in targets.weights.items():
        entries = [({"value": value}, float(share)) for value, share in weights.items()]
        weight_col = f"{name}_weight"
        lookup = create_small_dataframe(
            cells.sparkSession,
            entries,
            f"{name} struct<value: string>, {weight_col} double",
        )
        cells = lookup_join(
            cells, lookup, len(entries), [name], ["cell"], how="left"
        ).fillna(0, [weight_col])
        cells = cells.withColumn(
            "usable", when(col(weight_col) > 0, col("usable")).otherwise(0)
        )
    return cells


def _quota_table(
    cells: DataFrame, name: str, budget: float, targets: Targets
) -> DataFrame:
    """Return the token ``quota`` and cell ``count`` for each value of a margin."""
    weight = (
        first(f"{name}_weight")
        if name in targets.weights
        else F.pow(F.sum("tokens"), targets.flattening)
    )
    aggregations = (
        weight.alias("weight"),
        F.sum("usable").alias("available"),
        count("*").alias("count"),
    )
    totals = stored(cells.groupBy(name).agg(*aggregations))

    def totals_at_rate(rate: float) -> Sequence[float]:
        is_capped = (col("weight") * rate > col("available")).cast("int")
        return totals.agg(
            F.sum(is_capped * col("available")), F.sum((1 - is_capped) * col("weight"))
        ).first()

    quota = least(
        "available", col("weight") * _tokens_per_weight(budget, totals_at_rate)
    )
    return totals.select(name, "count", quota.alias("quota"))


def _fit_distributed(
    cells: DataFrame, margins: Sequence[str], targets: Targets
) -> DataFrame:
    cells = stored(
        _weighted_cells(cells, margins, targets).withColumn("scale", lit(1.0))
    )
    budget = targets.token_share * cells.agg(F.sum("tokens")).first()[0]
    quotas = [_quota_table(cells, name, budget, targets) for name in margins]
    probability = when(col("usable") > 0, least("scale", lit(1.0))).otherwise(0.0)

    def rescale(margin: int) -> float:
        nonlocal cells
        name = margins[margin]
        expected = cells.groupBy(name).agg(
            F.sum(col("usable") * probability).alias("expected")
        )
        totals = stored(expected.join(quotas[margin], name))
        n_values, error = totals.selectExpr(
            "count(*)", "max(abs(expected - quota)) / greatest(sum(quota), 1)"
        ).first()
        factors = totals.selectExpr(
            name, "coalesce(try_divide(quota, expected), 1) AS factor"
        )
        joined = lookup_join(cells, factors, n_values, [name], ["cell"], totals)
        scale = least(col("scale") * col("factor"), lit(_MAX_SCALE))
        cells = stored(joined.select("cell", *margins, "usable", scale.alias("scale")))
        return error

    _rescale_until_converged(len(margins), rescale, targets.max_sweeps)
    return cells.select("cell", probability.alias("probability"))


def fit_probabilities(cells: DataFrame, n_cells: int, targets: Targets) -> DataFrame:
    """Return each ``cell`` with its fitted sampling ``probability``.

    ``cells`` is a materialized DataFrame of ``n_cells`` rows with ``tokens`` and ``cell``, a struct with one string
    field per margin. If the targets conflict, the first margin takes precedence and a warning is logged. A cell
    with no tokens, or with a zero-weight value, gets probability 0.
    """
    fit = _fit_arrays if n_cells <= MAX_COLLECTED_CELLS else _fit_distributed
    return fit(cells, cells.schema["cell"].dataType.names, targets)
