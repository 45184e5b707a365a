"""Probability calibration: temperature scaling and re-estimation of the class distribution."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from moodmill.functions.columns import sum_columns
from moodmill.functions.labels import CLASS_IDS, cross_entropy
from moodmill.operators.bounded import (
    broadcast_if_small,
    broadcast_summary,
    collect_small,
)
from moodmill.sources.scratch import checkpoint_dataframe
from moodmill.sources.tables import create_small_dataframe

MIN_TEMPERATURE = 0.05
MAX_TEMPERATURE = 20.0

_GRID_CELLS = 32
_MIX_TOLERANCE = 1e-4
_MAX_MIX_PASSES = 100
# Lower bound on each class proportion during optimisation, so that no row has zero likelihood.
_MIX_FLOOR = 1e-15


def _loss_slope(log_temperature: Column) -> Column:
    """Return a row's loss derivative with respect to inverse temperature; positive if the temperature is too low."""
    logits = col("logits")
    inverse_temperature = exp(-log_temperature)
    max_logit = array_max(logits)
    label_logit = logits[col("label")]
    weights = [exp((logits[k] - max_logit) * inverse_temperature) for k in CLASS_IDS]
    return sum_columns(
        weight * (logits[k] - label_logit) for k, weight in enumerate(weights)
    ) / sum_columns(weights)


def _narrow_brackets(bracketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each group's log-temperature bracket, ``low`` to ``high``, to a single cell by grid search.

    ``best`` is the root of the loss derivative, linearly interpolated within that cell.
    """
    grid_point = col("low") + (col("high") - col("low")) * col("step") / _GRID_CELLS
    slopes = (
        bracketed.withColumn("step", explode(sequence(lit(0), lit(_GRID_CELLS))))
        .withColumn("point", grid_point)
        .groupBy(*keys, "point")
        .agg(F.sum(_loss_slope(col("point"))).alias("slope"))
    )
    lower_bound = F.max(when(col("slope") > 0, struct("point", "slope")))
    upper_bound = F.min(when(col("slope") <= 0, struct("point", "slope")))
    low = coalesce(lower_bound, upper_bound)
    high = coalesce(upper_bound, lower_bound)
    fraction = coalesce(
        try_divide(low["slope"], low["slope"] - high["slope"]), lit(0.0)
    )
    return slopes.groupBy(*keys).agg(
        low["point"].alias("low"),
        high["point"].alias("high"),
        (low["point"] + fraction * (high["point"] - low["point"])).alias("best"),
    )


def fit_temperatures(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit the temperature that minimises cross-entropy for each group of rows with ``label`` and ``logits``.

    The loss is convex in the inverse temperature, so its derivative changes sign once (Guo et al., On
    Calibration of Modern Neural Networks, 2017). Two passes locate the root for all groups at once, and
    a third evaluates the loss there.
    """
    logits_df = checkpoint_dataframe(predictions.select(*keys, "label", "logits"))
    bracketed = logits_df.withColumns(
        {"low": lit(math.log(MIN_TEMPERATURE)), "high": lit(math.log(MAX_TEMPERATURE))}
    )
    for _ in range(2):
        bracketed = logits_df.join(
            broadcast_summary(_narrow_brackets(bracketed, keys)), list(keys)
        )

    logits, label = col("logits"), col("label")
    temperature = least(
        greatest(exp("best"), lit(MIN_TEMPERATURE)), lit(MAX_TEMPERATURE)
    )
    scaled_df = bracketed.withColumn(
        "cooled", array(*(logits[k] / temperature for k in CLASS_IDS))
    )
    has_nonuniform_logits = bool_or(array_max(logits) > array_min(logits))
    return scaled_df.groupBy(*keys).agg(
        count("*").alias("n_posts"),
        when(has_nonuniform_logits, F.max(temperature))
        .otherwise(1.0)
        .alias("temperature"),
        avg(cross_entropy(logits, label)).alias("loss_before"),
        avg(cross_entropy(col("cooled"), label)).alias("loss_after"),
    )


def _newton_step(
    mix: np.ndarray, gradient: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    """Maximise the quadratic approximation at ``mix`` over the simplex, trying each class subset as the support."""
    k = len(mix)
    curvature = curvature + 1e-10 * np.eye(k)
    linear_term = gradient + curvature @ mix
    best_mix, best_value = mix, -math.inf
    for size in range(1, k + 1):
        for support in map(list, itertools.combinations(range(k), size)):
            kkt_matrix = np.ones((size + 1, size + 1))
            kkt_matrix[:size, :size], kkt_matrix[size, size] = (
                curvature[np.ix_(support, support)],
                0,
            )
            candidate = np.zeros(k)
            try:
                candidate[support] = np.linalg.solve(
                    kkt_matrix, np.append(linear_term[support], 1)
                )[:size]
            except np.linalg.LinAlgError:
                continue
            value = linear_term @ candidate - candidate @ curvature @ candidate / 2
            if candidate.min() >= 0 and value > best_value:
                best_mix, best_value = candidate, value
    return best_mix


@dataclass
class _ClassMixSolver:
    """Newton's method with backtracking for one group; ``trial`` is the class distribution to evaluate next."""

    trial: np.ndarray
    accepted: np.ndarray | None = None
    likelihood: float = -math.inf
    is_done: bool = False

    def advance(
        self, log_likelihood: float, gradient: np.ndarray, curvature: np.ndarray
    ) -> None:
        if log_likelihood < self.likelihood - 1e-12:
            self.trial = (self.trial + self.accepted) / 2
            return
        self.accepted, self.likelihood = self.trial, log_likelihood
        next_mix = _newton_step(self.accepted, gradient, curvature)
        # No class has a mean gradient above 1 at the maximum; near zero, a small step does not imply convergence.
        self.is_done = (
            np.abs(next_mix - self.accepted).max() < _MIX_TOLERANCE
            and gradient.max() < 1.001
        )
        if not self.is_done:
            next_mix = np.maximum(next_mix, np.maximum(self.accepted / 100, _MIX_FLOOR))
        self.trial = next_mix / next_mix.sum()


def _mix_derivatives(
    ratios: DataFrame, mixes: DataFrame, key: str, k: int
) -> DataFrame:
    """Compute the mean log-likelihood, gradient and negative Hessian at each group's class distribution."""
    likelihood = " + ".join(f"mix[{i}] * ratio_{i}" for i in range(k))
    scaled_df = (
        ratios.join(mixes, key)
        .selectExpr("*", f"{likelihood} AS likelihood")
        .selectExpr(
            key,
            "likelihood",
            *(f"ratio_{i} / likelihood AS part_{i}" for i in range(k)),
        )
    )
    gradient = ", ".join(f"avg(part_{i})" for i in range(k))
    curvature = ", ".join(
        f"avg(part_{min(i, j)} * part_{max(i, j)})" for i in range(k) for j in range(k)
    )
    return scaled_df.groupBy(key).agg(
        avg(log("likelihood")), expr(f"array({gradient})"), expr(f"array({curvature})")
    )


def estimate_class_mix(
    predictions: DataFrame, key: str, priors: Mapping[int, float]
) -> DataFrame:
    """Return each group's predicted and estimated true class distribution, from ``logits`` and ``label_id``.

    ``priors`` are the class proportions at training time and must be positive. The estimate maximises the
    likelihood of Saerens, Latinne and Decaestecker (2002). Newton's method needs a few passes where
    their EM algorithm needs hundreds, and each pass updates all groups that have not converged yet.
    """
    classes = sorted(priors)
    schema = StructType([predictions.schema[key]]).add("mix", ArrayType(DoubleType()))
    logits = [col("logits")[label] for label in classes]
    max_logit = array_max(array(*logits).cast("array<double>"))
    ratio_cols = [
        (exp(logit - max_logit) / priors[classes[i]]).alias(f"ratio_{i}")
        for i, logit in enumerate(logits)
    ]
    ratios = checkpoint_dataframe(predictions.select(key, "label_id", *ratio_cols))

    shares = [avg((col("label_id") == label).cast("double")) for label in classes]
    groups = (
        collect_small(ratios.groupBy(key).agg(count("*"), *shares), "groups")
        if classes
        else []
    )
    solvers = {
        group[0]: _ClassMixSolver(
            (np.array(group[2:]) + [priors[c] for c in classes]) / 2
        )
        for group in groups
    }
    for _ in range(_MAX_MIX_PASSES):
        trials = [
            (group, solver.trial.tolist())
            for group, solver in solvers.items()
            if not solver.is_done
        ]
        if not trials:
            break
        mixes = broadcast_if_small(
            create_small_dataframe(predictions.sparkSession, trials, schema),
            len(trials),
        )
        for group, log_likelihood, gradient, curvature in _mix_derivatives(
            ratios, mixes, key, len(classes)
        ).collect():
            solvers[group].advance(
                log_likelihood,
                np.array(gradient),
                np.reshape(curvature, (len(classes), -1)),
            )
    else:
        raise ArithmeticError(
            f"the class mix did not settle in {_MAX_MIX_PASSES} passes"
        )

    rows = [
        (group, label, n, predicted_shares[i], float(solvers[group].trial[i]))
        for group, n, *predicted_shares in groups
        for i, label in enumerate(classes)
    ]
    stats_schema = StructType.fromDDL(
        "label_id int, n_requests long, predicted_share double, estimated_share double"
    )
    return create_small_dataframe(
        predictions.sparkSession,
        rows,
        StructType([predictions.schema[key], *stats_schema]),
    )
