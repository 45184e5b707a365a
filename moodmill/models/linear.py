"""Linear classifier over TF-IDF features, scored by joining terms to their per-class weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    lit,
    posexplode,
    row_number,
    sqrt,
)

from moodmill.functions.columns import to_fixed_point
from moodmill.functions.labels import N_CLASSES, argmax
from moodmill.functions.text import tokens
from moodmill.models.softmax import SoftmaxFit, SoftmaxTrainer
from moodmill.operators.bounded import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    collect_table,
)
from moodmill.operators.terms import (
    NO_TERM,
    TERM_SIZES,
    get_passthrough_columns,
    join_terms,
    count_terms_per_text,
)
from moodmill.operators.tfidf import build_feature_vectors
from moodmill.operators.vectors import to_list_array
from moodmill.sources import files
from moodmill.sources.tables import overwrite_table

# Intercept for classes absent from the training data: finite, but low enough that they are never predicted.
_UNSEEN_CLASS_INTERCEPT = -1e9


def _logits(
    intercepts: Sequence[float], idf_col: str, weights_col: str, over_clause: str = ""
) -> Column:
    """Build an aggregate or window expression that computes a text's logits from its term rows."""
    tfidf = f"term_count * {idf_col}"
    l2_norm = f"sqrt(sum(({tfidf}) * ({tfidf})) {over_clause})"
    logit_exprs = (
        f"{float(intercept)!r}D + coalesce(sum({tfidf} * {weights_col}[{k}]) {over_clause} / {l2_norm}, 0D)"
        for k, intercept in enumerate(intercepts)
    )
    return expr(f"array({', '.join(logit_exprs)})")


@dataclass(frozen=True)
class LinearModel:
    """Linear TF-IDF classifier.

    ``terms`` has ``n_terms`` rows of ``term``, ``idf`` and ``weights``. ``term_sizes`` lists the n-gram sizes.
    """

    name: ClassVar[str] = "linear"

    terms: DataFrame
    n_terms: int
    intercepts: Sequence[float]
    term_sizes: Sequence[int] = TERM_SIZES

    @classmethod
    def from_table(cls, terms: DataFrame, intercepts: Sequence[float]) -> LinearModel:
        return cls(terms.select("term", "idf", "weights"), terms.count(), intercepts)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        terms = spark.read.schema(
            "term string, idf double, weights array<double>"
        ).parquet(f"{path}/terms")
        metadata = files.read_json(spark, f"{path}/model.json")
        return cls(
            terms, metadata["n_terms"], metadata["intercepts"], metadata["term_sizes"]
        )

    @property
    def join_side(self) -> DataFrame:
        return broadcast_if_small(self.terms, self.n_terms)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the features and classifier, overwriting any existing linear model at ``path``."""
        overwrite_table(self.terms.coalesce(1), f"{path}/terms")
        metadata = {
            "n_terms": self.n_terms,
            "intercepts": list(self.intercepts),
            "term_sizes": list(self.term_sizes),
        }
        files.write_json(
            spark, f"{path}/model.json", {"model_name": self.name, **metadata}
        )

    def classify(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``logits``, ``label_id`` and ``n_known``. Other columns must include a unique key."""
        scored = score_models([self], texts).withColumnsRenamed(
            {"logits_0": "logits", "n_known_0": "n_known"}
        )
        return scored.withColumn("label_id", argmax(col("logits")))

    def explain(self, texts: DataFrame, key: str, top_n: int = 3) -> DataFrame:
        """Return each text's predicted class and the ``top_n`` in-vocabulary terms contributing most to its logit."""
        text_window = Window.partitionBy(key)
        tfidf = col("term_count") * col("idf")
        contributions = (
            count_terms_per_text(
                texts.select(key, "text"), whole_text=False, term_sizes=self.term_sizes
            )
            .join(self.join_side, "term")
            .withColumns(
                {
                    "logits": _logits(
                        self.intercepts,
                        "idf",
                        "weights",
                        f"OVER (PARTITION BY `{key}`)",
                    ),
                    "feature": tfidf / sqrt(F.sum(tfidf * tfidf).over(text_window)),
                }
            )
            .withColumn("label_id", argmax(col("logits")))
            .withColumn(
                "contribution", col("feature") * col("weights")[col("label_id")]
            )
        )
        rank = row_number().over(
            text_window.orderBy(to_fixed_point(col("contribution"), 9).desc(), "term")
        )
        ranked = contributions.select(
            key, rank.alias("term_rank"), "label_id", "term", "contribution"
        )
        return ranked.filter(col("term_rank") <= top_n)

    def count_known_tokens(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with total (``n_tokens``) and in-vocabulary (``n_known``) token occurrence counts."""
        occurrences = texts.withColumn("term", explode_outer(tokens(col("text"))))
        return (
            occurrences.join(self.join_side, "term", "left")
            .groupBy(*get_passthrough_columns(texts))
            .agg(count("term").alias("n_tokens"), count("idf").alias("n_known"))
        )


def score_models(models: Sequence[LinearModel], texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``logits_{i}`` and ``n_known_{i}`` for each model ``i``, tokenizing only once.

    A text's term rows are generated and aggregated in the same task, so at most one row per text is shuffled.
    """
    if not get_passthrough_columns(texts):
        raise ValueError("texts need a key column beside them")
    term_sizes = {size for model in models for size in model.term_sizes}
    term_rows = count_terms_per_text(texts, term_sizes=term_sizes or TERM_SIZES)
    agg_exprs = []
    for i, model in enumerate(models):
        term_rows = join_terms(
            term_rows,
            model.terms.toDF("term", f"idf_{i}", f"weights_{i}"),
            model.n_terms,
        )
        agg_exprs.append(
            _logits(model.intercepts, f"idf_{i}", f"weights_{i}").alias(f"logits_{i}")
        )
        agg_exprs.append(count(f"idf_{i}").cast("int").alias(f"n_known_{i}"))
    return (
        term_rows.groupBy(*get_passthrough_columns(texts)).agg(*agg_exprs)
        if models
        else texts.drop("text")
    )


class LinearTrainer(SoftmaxTrainer):
    """Fits linear models with a fixed vocabulary to posts with ``label`` and ``text`` columns.

    ``key`` must be unique within each label. An optional ``copies`` column gives each post's frequency weight.
    """

    def __init__(self, posts: DataFrame, vocabulary: DataFrame, key: str = "post_id"):
        self._spark = posts.sparkSession
        self._terms = collect_table(
            vocabulary.select("term", "idf"), "terms", MAX_BROADCAST_ROWS
        ).sort_by("term")
        ranked = self._term_table(
            "term_rank",
            pa.array(np.arange(1, self._terms.num_rows + 1, dtype=np.int32)),
        )
        rows = posts.select(
            key,
            "label",
            "text",
            "copies" if "copies" in posts.columns else lit(1).alias("copies"),
        )
        space_counts = pc.count_substring(self._terms["term"], " ").unique().to_pylist()
        self._term_sizes = sorted(n + 1 for n in space_counts) or TERM_SIZES
        super().__init__(
            build_feature_vectors(
                rows, ranked, len(self._terms), key, self._term_sizes
            ),
            self._terms.num_rows,
        )

    def model(self, fit: SoftmaxFit) -> LinearModel:
        """Convert ``fit`` to a model covering all six classes."""
        coefficients = np.zeros((N_CLASSES, self._terms.num_rows + 1))
        coefficients[:, -1] = _UNSEEN_CLASS_INTERCEPT
        coefficients[fit.classes] = fit.coefficients
        terms = self._term_table("weights", to_list_array(coefficients[:, :-1].T))
        return LinearModel(
            terms, self._terms.num_rows, coefficients[:, -1].tolist(), self._term_sizes
        )

    def coefficients(self, fit: SoftmaxFit) -> DataFrame:
        """Return one ``weight`` row per observed class and term. The ``NO_TERM`` rows hold the intercepts."""
        terms = pa.concat_arrays(
            [self._terms["term"].combine_chunks(), pa.array([NO_TERM])]
        )
        wide = self._spark.createDataFrame(
            pa.table({"term": terms, "weights": to_list_array(fit.coefficients.T)})
        )
        exploded = wide.select("term", posexplode("weights").alias("place", "weight"))
        return exploded.select(
            lit(fit.classes)[col("place")].alias("label"), "term", "weight"
        )

    def _term_table(self, name: str, values: pa.Array) -> DataFrame:
        return self._spark.createDataFrame(self._terms.append_column(name, values))
