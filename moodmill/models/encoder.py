"""Subword encoder with mean-pooled token embeddings, one hidden layer, and six output logits."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from moodmill.functions.labels import N_CLASSES, argmax
from moodmill.operators.bounded import broadcast_model, collect_table
from moodmill.operators.subwords import SubwordTokenizer, collect_vocabulary
from moodmill.operators.vectors import to_list_array
from moodmill.sources import files
from moodmill.sources.tables import read_as, overwrite_table


class _Layers(NamedTuple):
    token_vectors: np.ndarray
    in_weights: np.ndarray
    bias: np.ndarray
    out_weights: np.ndarray
    intercepts: np.ndarray


@dataclass(frozen=True)
class MeanPoolNetwork:
    """The encoder architecture. Implements :class:`moodmill.models.finetuning.Network`."""

    tokenizer: SubwordTokenizer
    n_tokens: int
    width: int
    n_units: int

    def layers(self, weights: np.ndarray) -> _Layers:
        """Split a flat weight vector into per-layer views."""
        n_units = self.n_units
        shapes = [
            (self.n_tokens, self.width),
            (n_units, self.width),
            (n_units,),
            (n_units, N_CLASSES),
            (N_CLASSES,),
        ]
        params = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return _Layers(*(param.reshape(shape) for param, shape in zip(params, shapes)))

    def tokenize(self, texts: pa.Array) -> pa.ListArray:
        return self.tokenizer.encode(texts)

    def logits(self, weights: np.ndarray, token_ids: pa.ListArray) -> np.ndarray:
        return self._forward(self.layers(weights), token_ids)[-1]

    def gradient(
        self, weights: np.ndarray, token_ids: pa.ListArray, labels: np.ndarray
    ) -> np.ndarray:
        layers = self.layers(weights)
        lengths = token_ids.value_lengths().to_numpy()
        pooled, hidden, logits = self._forward(layers, token_ids)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        d_logits = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True)
            - np.eye(N_CLASSES)[labels]
        ) / len(labels)
        d_hidden = (d_logits @ layers.out_weights.T) * (hidden > 0)
        d_tokens = np.repeat(
            d_hidden @ layers.in_weights / lengths[:, None], lengths, axis=0
        )
        flat_indices = token_ids.flatten().to_numpy()[:, None] * self.width + np.arange(
            self.width
        )
        d_embeddings = np.bincount(
            flat_indices.ravel(), d_tokens.ravel(), layers.token_vectors.size
        )
        grads = (
            d_embeddings,
            d_hidden.T @ pooled,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        )
        return np.concatenate(grads, axis=None)

    @staticmethod
    def _forward(
        layers: _Layers, token_ids: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = token_ids.value_lengths().to_numpy()
        embeddings = layers.token_vectors[token_ids.flatten().to_numpy()]
        pooled = (
            np.add.reduceat(embeddings, np.cumsum(lengths) - lengths) / lengths[:, None]
        )
        # Unlike matmul, einsum uses the same summation order regardless of batch size.
        hidden = np.maximum(
            np.einsum("tw,uw->tu", pooled, layers.in_weights) + layers.bias, 0.0
        )
        return (
            pooled,
            hidden,
            np.einsum("tu,uc->tc", hidden, layers.out_weights) + layers.intercepts,
        )


@dataclass(frozen=True)
class EncoderModel:
    """Subword encoder classifier. ``vocabulary`` holds ``token_id`` and ``token`` in embedding row order."""

    name: ClassVar[str] = "encoder"

    vocabulary: pa.Table
    network: MeanPoolNetwork
    weights: np.ndarray

    @classmethod
    def from_tables(
        cls, vocabulary: pa.Table, units: DataFrame, intercepts: Sequence[float]
    ) -> EncoderModel:
        """Build a model from a collected ``subword_vocab`` and one model's ``encoder_units``."""
        hidden = collect_table(units, "encoder units").sort_by("unit_no")

        def flatten(column: pa.ChunkedArray) -> np.ndarray:
            return column.combine_chunks().flatten().to_numpy()

        embeddings = flatten(vocabulary["token_vector"])
        params = (
            embeddings,
            flatten(hidden["in_weights"]),
            hidden["bias"],
            flatten(hidden["out_weights"]),
            intercepts,
        )
        tokenizer = SubwordTokenizer(vocabulary["token"].to_pylist())
        network = MeanPoolNetwork(
            tokenizer, len(vocabulary), len(embeddings) // len(vocabulary), len(hidden)
        )
        return cls(
            vocabulary.select(["token_id", "token"]), network, np.concatenate(params)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EncoderModel:
        return cls.from_tables(
            collect_vocabulary(read_as(spark, f"{path}/vocabulary", "subword_vocab")),
            read_as(spark, f"{path}/units", "encoder_units"),
            files.read_json(spark, f"{path}/model.json")["intercepts"],
        )

    @property
    def intercepts(self) -> list[float]:
        return self.network.layers(self.weights).intercepts.tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the vocabulary and weights, overwriting any existing encoder at ``path``."""
        layers = self.network.layers(self.weights)
        units = {
            "unit_no": np.arange(self.network.n_units, dtype=np.int32),
            "bias": layers.bias,
            "in_weights": to_list_array(layers.in_weights),
            "out_weights": to_list_array(layers.out_weights),
        }
        vocabulary = self.vocabulary.append_column(
            "token_vector", to_list_array(layers.token_vectors)
        )
        for subdir, table in (("vocabulary", vocabulary), ("units", pa.table(units))):
            overwrite_table(
                spark.createDataFrame(table).coalesce(1), f"{path}/{subdir}"
            )
        files.write_json(
            spark,
            f"{path}/model.json",
            {"model_name": self.name, "intercepts": self.intercepts},
        )

    @cached_property
    def _on_workers(self) -> Broadcast:
        return broadcast_model(SparkSession.active(), (self.network, self.weights))

    def score(self, text: Column) -> Column:
        """Return a struct of ``logits`` and ``latency_ms`` (batch inference time divided by batch size)."""
        model_broadcast = self._on_workers

        @arrow_udf("logits array<double>, latency_ms double")
        def score_batch(texts: pa.Array) -> pa.Array:
            network, weights = model_broadcast.value
            start_time = time.perf_counter()
            logits = to_list_array(network.logits(weights, network.tokenize(texts)))
            latency_ms = np.full(
                len(texts), (time.perf_counter() - start_time) * 1000 / len(texts)
            )
            return pa.StructArray.from_arrays(
                [logits, latency_ms], ["logits", "latency_ms"]
            )

        return score_batch(text)

    def predict(self, text: Column) -> Column:
        return argmax(self.score(text)["logits"])

    def classify(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``logits``, ``label_id`` and ``latency_ms``, without a shuffle."""
        scored = (
            texts.withColumn("text", self.score(col("text")))
            .select("*", "text.*")
            .drop("text")
        )
        return scored.withColumn("label_id", argmax(col("logits")))
