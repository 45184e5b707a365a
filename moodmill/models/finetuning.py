"""Data-parallel fine-tuning of any neural text classifier.

Training posts are randomly assigned to shards, one per worker. In each sync period, all workers start from the same
weights and optimizer state and run a few Adam steps on their own shards (Stich, Local SGD Converges Fast and
Communicates Little, 2019). Their moments are then averaged and their weight deltas summed, so training progresses as
far as if one worker had run all the steps. The summed update is scaled down only if it overshoots. Results depend on
the posts and settings, never on the cluster. Tasks do not communicate, so a failed task can simply be retried.

The number of periods grows with the corpus, so per-period results are not collected to the driver. Workers write
them to shared storage for the next period to read, and only the state at the end of each epoch is collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count_if,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from moodmill.functions.labels import argmax, cross_entropy
from moodmill.functions.metrics import accuracy, macro_f1
from moodmill.operators.bounded import broadcast_model
from moodmill.operators.subwords import BATCH_SIZE
from moodmill.operators.vectors import sum_over_partitions, to_list_array
from moodmill.sources import files
from moodmill.sources.scratch import new_scratch_path, stored
from moodmill.sources.task_files import create_file, open_file

_MAX_GRADIENT_NORM = 1.0
_MAX_FILES_PER_TASK = 16
# Size of the probe set: training posts collected to check whether a combined update overshoots.
_PROBE_POSTS = 1024
# Up to this size, each worker sums a period's results itself, which avoids a separate merge job.
_MAX_REREAD_BYTES = 32 << 20


class Network(Protocol):
    """A model architecture and its tokenizer. Weights are passed separately as a flat vector."""

    def tokenize(self, texts: pa.Array) -> pa.ListArray:
        """Return unpadded 32-bit token IDs for each text."""

    def logits(self, weights: np.ndarray, token_ids: pa.ListArray) -> np.ndarray:
        """Return one row of class logits per text."""

    def gradient(
        self, weights: np.ndarray, token_ids: pa.ListArray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss over the batch."""


@dataclass(frozen=True)
class TuningSettings:
    """Fine-tuning hyperparameters. ``learning_rate`` is the initial rate and ``batch_size`` is per worker.

    ``workers`` tasks train in parallel and synchronize about every ``sync_steps`` local steps.
    """

    epochs: int = 3
    learning_rate: float = 2e-5
    batch_size: int = BATCH_SIZE
    workers: int = 8
    sync_steps: int = 100
    seed: int = 42


class EpochResult(NamedTuple):
    """Training loss and held-out metrics for one epoch. Epoch 0 is the baseline before training."""

    epoch: int
    n_train: int
    n_test: int
    train_loss: float
    accuracy: float
    macro_f1: float


@dataclass
class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the default betas and epsilon, plus gradient clipping."""

    weights: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    n_steps: float = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        gradient = gradient / max(
            1.0, math.sqrt(np.square(gradient).sum()) / _MAX_GRADIENT_NORM
        )
        self.n_steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (np.square(gradient) - self.square)
        denominator = np.sqrt(self.square / (1 - 0.999**self.n_steps)) + 1e-8
        self.weights -= (
            learning_rate / (1 - 0.9**self.n_steps) * self.mean / denominator
        )


def _write_result(path: str, result: np.ndarray) -> None:
    with create_file(path) as stream:
        stream.write(result)


def _sum_results(paths: Sequence[str], n_weights: int) -> np.ndarray:
    """Return a period's initial weights, followed by the remaining result values summed in ``paths`` order."""
    with open_file(paths[0]) as stream:
        total = np.frombuffer(stream.read_buffer()).copy()
    for path in paths[1:]:
        with open_file(path) as stream:
            stream.seek(n_weights * total.itemsize)
            total[n_weights:] += np.frombuffer(stream.read_buffer())
    return total


def _merge_results(
    spark: SparkSession, paths: Sequence[str], n_weights: int, merged: str
) -> list[str]:
    """Sum the result files into the file ``merged`` in a single task. Return the list to use instead of ``paths``."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _write_result(merged, _sum_results(paths, n_weights))
        yield from batches

    spark.range(1, numPartitions=1).mapInArrow(merge, "id long").collect()
    return [merged]


def _train_shard(
    shared: Broadcast,
    probe: Broadcast,
    settings: TuningSettings,
    period: int,
    n_periods: int,
    earlier: Sequence[str],
    folder: str,
    blocks: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Train one shard for one period. Return a one-hot vector of the shard index, or all zeros if it is empty.

    Training resumes from ``earlier``, the result files of this epoch's previous period, if any. The result written to
    ``folder`` holds the initial weights, the weight delta, both Adam moments, the step count, and a worker count of 1.
    Texts are batched by length to minimize padding, and the batch order is shuffled.
    """
    (network, state), blocks = shared.value, list(blocks)
    if not blocks:
        return np.zeros(settings.workers)
    if earlier:
        state = _combine_worker_updates(
            network, _sum_results(earlier, len(state.weights)), probe.value
        )
    posts = pa.concat_batches(blocks)
    order = np.lexsort(
        [posts["draw"].to_numpy(), posts["token_ids"].value_lengths().to_numpy()]
    )
    offsets = np.random.default_rng([settings.seed, period]).permutation(
        np.arange(0, len(order), settings.batch_size)
    )
    optimizer = _Adam(
        state.weights.copy(), state.mean.copy(), state.square.copy(), state.n_steps
    )
    for step, offset in enumerate(offsets):
        batch = posts.take(order[offset : offset + settings.batch_size])
        gradient = network.gradient(
            optimizer.weights, batch["token_ids"], batch["label"].to_numpy()
        )
        optimizer.step(
            gradient,
            settings.learning_rate * (1 - (period + step / len(offsets)) / n_periods),
        )
    shard = posts["shard"][0].as_py()
    delta = optimizer.weights - state.weights
    result = np.concatenate(
        [state.weights, delta, optimizer.mean, optimizer.square, [optimizer.n_steps, 1]]
    )
    _write_result(f"{folder}/{shard}", result)
    return np.arange(settings.workers) == shard


def _combine_worker_updates(
    network: Network, summed_results: np.ndarray, probe: pa.Table
) -> _Adam:
    """Compute the optimizer state at the end of a period from the summed worker results.

    Runs a line search that repeatedly halves the summed weight delta, down to the mean delta, and selects the largest
    update whose loss on the probe set is within two standard errors of the minimum.
    """
    (weights, *totals), n_workers = np.split(summed_results[:-2], 4), summed_results[-1]
    mean_delta, first_moment, second_moment = (total / n_workers for total in totals)
    token_ids = probe["token_ids"].combine_chunks()
    labels = probe["label"].to_numpy()

    def compute_losses(scale: float) -> np.ndarray:
        logits = network.logits(weights + scale * mean_delta, token_ids)
        return (
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]
        )

    scales = [
        max(n_workers / 2**n_halvings, 1)
        for n_halvings in range(math.ceil(math.log2(n_workers)) + 1)
    ]
    candidate_losses = [compute_losses(scale) for scale in scales]
    loss_diffs = (
        losses - min(candidate_losses, key=np.mean) for losses in candidate_losses
    )
    scale = next(
        s
        for s, diff in zip(scales, loss_diffs)
        if diff.mean() <= 2 * diff.std() / math.sqrt(len(labels))
    )
    return _Adam(
        weights + scale * mean_delta,
        first_moment,
        second_moment,
        summed_results[-2] / n_workers,
    )


def _evaluate(shared: Broadcast, sharded_posts: DataFrame, epoch: int) -> EpochResult:
    @arrow_udf("array<double>")
    def compute_logits(token_ids: pa.Array) -> pa.Array:
        network, state = shared.value
        return to_list_array(network.logits(state.weights, token_ids))

    held_out = col("held_out")
    scored = sharded_posts.withColumn(
        "logits", compute_logits("token_ids")
    ).withColumns(
        {"prediction": argmax(col("logits")), "is_test": held_out.cast("int")}
    )
    train_loss = avg(when(~held_out, cross_entropy(col("logits"), col("label"))))
    split_counts = count_if(~held_out), count_if(held_out)
    return EpochResult(
        epoch,
        *scored.agg(
            *split_counts, train_loss, accuracy("is_test"), macro_f1("is_test")
        ).first(),
    )


def _shard_posts(
    shared: Broadcast, posts: DataFrame, n_parts: int, settings: TuningSettings
) -> DataFrame:
    """Materialize tokenized posts with a seeded hash (``draw``), a ``shard`` and an epoch partition (``part``)."""

    @arrow_udf("array<int>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return shared.value[0].tokenize(texts)

    post_hash = xxhash64("post_id", lit(settings.seed))
    sharded_posts = posts.select(
        "label",
        "held_out",
        tokenize("text").alias("token_ids"),
        post_hash.alias("draw"),
        pmod(shiftright(post_hash, 32), lit(settings.workers))
        .cast("int")
        .alias("shard"),
        pmod(post_hash, lit(n_parts)).alias("part"),
    )
    # Rebalance when there are many partitions, or each task would write a small file to every one.
    return stored(
        (
            sharded_posts.hint("rebalance", "part")
            if n_parts > _MAX_FILES_PER_TASK
            else sharded_posts
        ),
        "part",
    )


def _train_epoch(
    shared: Broadcast,
    probe: Broadcast,
    train_posts: DataFrame,
    epoch: int,
    n_parts: int,
    n_weights: int,
    settings: TuningSettings,
) -> np.ndarray:
    """Run one period per ``part`` and return the last period's summed results.

    Result files exist for at most two periods at a time.
    """
    spark, paths, previous_folder = train_posts.sparkSession, [], None
    scratch_root = files.qualify_path(spark, new_scratch_path(spark, "periods"))
    for part in range(n_parts):
        period_posts = train_posts.filter(col("part") == part).repartitionById(
            settings.workers, "shard"
        )
        period, folder = epoch * n_parts + part, f"{scratch_root}/{part}"
        train_fn = partial(
            _train_shard,
            shared,
            probe,
            settings,
            period,
            settings.epochs * n_parts,
            paths,
            folder,
        )
        trained_shards = np.flatnonzero(
            sum_over_partitions(
                period_posts, settings.workers, settings.workers, train_fn
            )
        )
        if not len(trained_shards):
            continue
        if previous_folder:
            files.remove_owned_folder(spark, previous_folder)
        paths, previous_folder = [
            f"{folder}/{shard}" for shard in trained_shards
        ], folder
        if len(paths) > 1 and len(paths) * 3 * n_weights * 8 > _MAX_REREAD_BYTES:
            paths = _merge_results(spark, paths, n_weights, f"{folder}/all")
    single_row = spark.range(1, numPartitions=1)
    summed_results = sum_over_partitions(
        single_row, 1, 4 * n_weights + 2, lambda _: _sum_results(paths, n_weights)
    )
    files.remove_owned_folder(spark, scratch_root)
    return summed_results


def fine_tune(
    network: Network, weights: np.ndarray, posts: DataFrame, settings: TuningSettings
) -> tuple[np.ndarray, list[EpochResult]]:
    """Train on the posts that are not ``held_out`` and return the updated weights and per-epoch metrics."""
    spark = posts.sparkSession
    is_training = ~col("held_out")
    n_parts = math.ceil(
        posts.filter(is_training).count()
        / settings.batch_size
        / settings.workers
        / settings.sync_steps
    )
    if not n_parts:
        raise ValueError("there are no posts to train on")
    state = _Adam(weights, np.zeros_like(weights), np.zeros_like(weights))
    model_broadcast = broadcast_model(spark, (network, state))
    sharded_posts = _shard_posts(model_broadcast, posts, n_parts, settings)
    train_posts = sharded_posts.filter(is_training)
    probe = train_posts.orderBy("draw").limit(_PROBE_POSTS).toArrow()
    probe_broadcast = broadcast_model(spark, probe)

    history = [_evaluate(model_broadcast, sharded_posts, 0)]
    for epoch in range(settings.epochs):
        sums = _train_epoch(
            model_broadcast,
            probe_broadcast,
            train_posts,
            epoch,
            n_parts,
            len(weights),
            settings,
        )
        state = _combine_worker_updates(network, sums, probe)
        model_broadcast.destroy()
        model_broadcast = broadcast_model(spark, (network, state))
        history.append(_evaluate(model_broadcast, sharded_posts, epoch + 1))
    model_broadcast.destroy()
    probe_broadcast.destroy()
    return state.weights, history
