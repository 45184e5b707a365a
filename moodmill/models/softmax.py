"""Multinomial logistic regression on sparse features, with one pass over the rows per iteration.

The objective is ``c`` times the summed cross-entropy plus half the summed squared weights; intercepts
are not penalised. MLlib supports the same objective, but it always standardises features internally,
which makes an L2 penalty on unscaled TF-IDF weights ill-conditioned and takes many times more passes.
Preconditioning each feature by its curvature, including the penalty, converges in 10 to 30 passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodmill.functions.labels import N_CLASSES
from moodmill.operators.bounded import broadcast_model
from moodmill.operators.vectors import sum_over_partitions
from moodmill.session import default_settings, shuffle_width, get_parallelism
from moodmill.sources.scratch import checkpoint_dataframe

MAX_ITERATIONS = 1000
# Convergence tolerance, relative to the objective value.
TOLERANCE = 1e-4

_MEMORY = 10
_PATIENCE = 5
_MAX_BACKTRACKS = 20
# Every task returns a full gradient, so avoid very small tasks.
_MIN_ROWS_PER_TASK = 10_000
# Add another task per core to each pass only once tasks reach this many rows.
_FULL_TASK_ROWS = 500_000
# A fit takes dozens of passes, so task results above this size are aggregated on the executors before collection.
_MAX_BYTES_PER_PASS = 4 << 20
# Co-occurring terms are correlated, so the Hessian diagonal overestimates the curvature in most directions.
_DIAGONAL_WEIGHT = 0.25

_BLOCK_SCHEMA = (
    "labels binary, lengths binary, features binary, values binary, copies binary"
)
# Small Arrow batches let Python process one block while the next is being transferred.
_BLOCK_BY_BLOCK = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


@dataclass(frozen=True)
class SoftmaxFit:
    """Fit result: one row of ``coefficients`` per observed class (intercept last) and the objective history."""

    classes: list[int]
    coefficients: np.ndarray
    objectives: list[float]


@dataclass(frozen=True)
class _OptimizerState:
    coefficients: np.ndarray
    objective: float
    gradient: np.ndarray
    curvature: np.ndarray


def _pack_batches(
    n_features: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one row of flat buffers that later passes can read without conversion.

    A constant feature of 1 is appended to every input row for the intercept.
    """
    for batch in batches:
        lengths = batch["indices"].value_lengths().to_numpy()
        block = {
            "labels": batch["label"].to_numpy(),
            "lengths": lengths + 1,
            "features": np.insert(
                batch["indices"].flatten().to_numpy(), np.cumsum(lengths), n_features
            ),
            "values": np.insert(
                batch["values"].flatten().to_numpy(), np.cumsum(lengths), 1.0
            ),
            "copies": batch["copies"].to_numpy(),
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in block.items()}
        )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for *int_buffers, values, counts in zip(*batch.columns):
            int_arrays = (
                np.frombuffer(buffer, np.int32).astype(np.intp)
                for buffer in int_buffers
            )
            yield *int_arrays, np.frombuffer(values), np.frombuffer(counts)


def _moments(width: int, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return a partition's class counts, feature sums and feature sums of squares, concatenated."""
    total = np.zeros(N_CLASSES + 2 * width)
    for labels, lengths, features, values, counts in _unpack_batches(batches):
        sums = (
            np.bincount(features, counts.repeat(lengths) * values**power, width)
            for power in (1, 2)
        )
        total += np.concatenate([np.bincount(labels, counts, N_CLASSES), *sums])
    return total


def _derivatives(
    classes: list[int], shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Return a partition's summed cross-entropy, per-class sums of p (1 - p) and gradient, concatenated.

    The first class's gradient is implied and omitted: softmax is shift-invariant and a row's residuals sum to zero.
    """
    coefficients = shared.value
    relative_weights = coefficients[1:] - coefficients[0]
    loss = 0.0
    variance = np.zeros(len(classes))
    gradient = np.zeros_like(relative_weights)
    for labels, lengths, features, values, counts in _unpack_batches(batches):
        offsets, label_idx = np.cumsum(lengths) - lengths, (
            np.searchsorted(classes, labels),
            np.arange(len(labels)),
        )
        scores = np.zeros((len(classes), len(labels)))
        scores[1:] = [
            np.add.reduceat(weights.take(features) * values, offsets)
            for weights in relative_weights
        ]
        scores -= scores.max(axis=0)
        scores -= np.log(np.exp(scores).sum(axis=0))
        loss -= (scores[label_idx] * counts).sum()
        residuals = np.exp(scores)
        variance += (residuals * (1 - residuals) * counts).sum(axis=1)
        residuals[label_idx] -= 1
        for class_gradient, residual in zip(gradient, residuals[1:] * counts):
            class_gradient += np.bincount(
                features, residual.repeat(lengths) * values, len(class_gradient)
            )
    return np.concatenate([[loss], variance, gradient.ravel()])


class SoftmaxTrainer:
    """Trainer that caches its data for repeated fits and unpersists it when the ``with`` block exits.

    Each row has a ``label``, sparse ``indices`` and ``values``, and a frequency weight, ``copies``.
    """

    def __init__(self, vectors: DataFrame, n_features: int):
        train_df = vectors.select(
            col("label").cast("int"), "indices", "values", col("copies").cast("double")
        )
        blocks = checkpoint_dataframe(
            train_df.mapInArrow(partial(_pack_batches, n_features), _BLOCK_SCHEMA)
        )
        max_tasks = shuffle_width(vectors.sparkSession)
        width = n_features + 1
        size = N_CLASSES + 2 * width
        summarize = partial(_moments, width)
        moments = sum_over_partitions(
            blocks, max_tasks, size, summarize, _MAX_BYTES_PER_PASS
        )
        class_counts, feature_sums, self._squares = np.split(
            moments, [N_CLASSES, N_CLASSES + width]
        )
        self.classes = np.flatnonzero(class_counts).tolist()
        if len(self.classes) < 2:
            raise ValueError("training needs rows of at least two classes")
        self.n_rows = int(class_counts.sum())
        self._sizes = class_counts[self.classes]
        self._means = np.append(feature_sums[:-1] / self.n_rows, 0.0)
        parallelism = get_parallelism(vectors.sparkSession)
        n_waves = math.ceil(self.n_rows / parallelism / _FULL_TASK_ROWS)
        self._n_tasks = min(
            math.ceil(self.n_rows / _MIN_ROWS_PER_TASK),
            n_waves * parallelism,
            max_tasks,
        )
        self._blocks = blocks.coalesce(self._n_tasks).persist()

    def __enter__(self) -> SoftmaxTrainer:
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def fit(
        self,
        c: float = 1.0,
        start: SoftmaxFit | None = None,
        max_iterations: int = MAX_ITERATIONS,
        tolerance: float = TOLERANCE,
    ) -> SoftmaxFit:
        """Minimise the objective with L-BFGS, initialised from ``start`` if given, else from the class priors."""
        state = self._evaluate(
            start.coefficients if start else self._intercepts_only(), c
        )
        objectives, history = [state.objective], []
        while len(objectives) <= max_iterations and not self._has_converged(
            state, objectives, tolerance
        ):
            next_state = self._search_line(state, self._direction(state, history), c)
            if next_state is None:
                break
            step = next_state.coefficients - state.coefficients
            grad_diff = next_state.gradient - state.gradient
            if (dot_product := np.vdot(step, grad_diff)) > 0:
                history = [*history, (step, grad_diff, dot_product)][-_MEMORY:]
            state = next_state
            objectives.append(state.objective)
        return SoftmaxFit(
            self.classes,
            state.coefficients - state.coefficients.mean(axis=0),
            objectives,
        )

    def _intercepts_only(self) -> np.ndarray:
        coefficients = np.zeros((len(self.classes), len(self._means)))
        coefficients[:, -1] = np.log(self._sizes)
        return coefficients

    def _evaluate(self, coefficients: np.ndarray, c: float) -> _OptimizerState:
        k = len(self.classes)
        bc_coefficients = broadcast_model(self._blocks.sparkSession, coefficients)
        size = 1 + k + coefficients[1:].size
        summarize = partial(_derivatives, self.classes, bc_coefficients)
        with default_settings(self._blocks.sparkSession, _BLOCK_BY_BLOCK):
            sums = sum_over_partitions(
                self._blocks, self._n_tasks, size, summarize, _MAX_BYTES_PER_PASS
            )
        bc_coefficients.destroy()
        loss, variance, loss_gradient = np.split(sums, [1, 1 + k])
        weights = coefficients[:, :-1]
        loss_gradient = loss_gradient.reshape(k - 1, -1)
        gradient = c * np.vstack([-loss_gradient.sum(axis=0), loss_gradient])
        gradient[:, :-1] += weights
        curvature = 1 + _DIAGONAL_WEIGHT * c * np.outer(
            variance / self.n_rows, self._squares
        )
        return _OptimizerState(
            coefficients,
            float(c * loss[0] + np.square(weights).sum() / 2),
            gradient,
            curvature,
        )

    def _centre(self, gradient: np.ndarray) -> np.ndarray:
        """Return the equivalent gradient for mean-centred features."""
        return gradient - gradient[:, -1:] * self._means

    def _precondition(self, gradient: np.ndarray, state: _OptimizerState) -> np.ndarray:
        """Divide by the curvature of centred features, which decouples the intercepts from frequent terms."""
        scaled = self._centre(gradient) / state.curvature
        scaled[:, -1] -= scaled @ self._means
        return scaled - scaled.mean(axis=0)

    def _direction(
        self,
        state: _OptimizerState,
        history: list[tuple[np.ndarray, np.ndarray, float]],
    ) -> np.ndarray:
        """Compute the direction by two-loop recursion (Nocedal and Wright, Numerical Optimization, algorithm 7.4)."""
        direction, alphas = -state.gradient, []
        for step, grad_diff, dot_product in reversed(history):
            alphas.append(np.vdot(step, direction) / dot_product)
            direction -= alphas[-1] * grad_diff
        direction = self._precondition(direction, state)
        if not history:
            return direction / 2
        _, grad_diff, dot_product = history[-1]
        direction *= dot_product / np.vdot(
            grad_diff, self._precondition(grad_diff, state)
        )
        for step, grad_diff, dot_product in history:
            direction += (
                alphas.pop() - np.vdot(grad_diff, direction) / dot_product
            ) * step
        return direction

    def _search_line(
        self, state: _OptimizerState, direction: np.ndarray, c: float
    ) -> _OptimizerState | None:
        """Backtrack along ``direction`` until the Armijo condition holds; return None at the limit of precision."""
        for _ in range(_MAX_BACKTRACKS):
            trial = self._evaluate(state.coefficients + direction, c)
            if trial.objective <= state.objective + 1e-4 * np.vdot(
                state.gradient, direction
            ):
                return trial
            direction = direction * 0.3
        return None

    def _has_converged(
        self, state: _OptimizerState, objectives: list[float], tolerance: float
    ) -> bool:
        """Check convergence: with curvature of at least 1, half the squared gradient norm bounds the optimality gap.

        The bound is loose on large corpora, so also stop after several iterations without improvement.
        """
        threshold = tolerance * state.objective
        has_stalled = (
            len(objectives) > _PATIENCE
            and objectives[-1 - _PATIENCE] - state.objective <= threshold
        )
        return (
            has_stalled
            or np.square(self._centre(state.gradient)).sum() / 2 <= threshold
        )
