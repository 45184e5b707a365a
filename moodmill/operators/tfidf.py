"""TF-IDF features over unigrams and bigrams.

Inputs must have a ``text`` column and a unique key; all columns other than ``text`` are passed through.
The vocabulary's rows are counted before use, so store or checkpoint it first to avoid recomputation.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    first,
    lit,
    log,
    row_number,
    sqrt,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from moodmill.functions.columns import to_fixed_point
from moodmill.functions.text import tokens
from moodmill.operators.bounded import (
    MAX_BROADCAST_ROWS,
    broadcast_model,
    collect_table,
)
from moodmill.operators.ordering import build_size_histogram
from moodmill.operators.terms import (
    NO_TERM,
    TERM_SIZES,
    get_passthrough_columns,
    validate_term_sizes,
    join_terms,
    count_terms_per_text,
)
from moodmill.session import shuffle_width
from moodmill.sources.scratch import stored

MAX_TERMS = 50_000

# A top-k merges k rows from every partition in a single task. Above this row count, prune rare terms first.
_MAX_MERGED_ROWS = 1_000_000

_VECTOR_SCHEMA = "indices array<int>, values array<double>"


def _drop_rare_terms(counts: DataFrame, max_terms: int) -> DataFrame:
    """Drop terms whose count is below the cutoff for the top ``max_terms``, computed from a histogram of counts."""
    counts = stored(counts)
    total_count = col("total_count")
    is_term = col("term") != NO_TERM
    histogram_df = build_size_histogram(counts.filter(is_term), [], "total_count")
    (min_count,) = (
        histogram_df.filter(col("n_total") - col("n_so_far") < max_terms)
        .agg(F.min(total_count))
        .first()
    )
    return counts.filter((total_count >= min_count) | ~is_term)


def fit_vocabulary(
    texts_df: DataFrame,
    max_terms: int = MAX_TERMS,
    term_sizes: Collection[int] = TERM_SIZES,
) -> DataFrame:
    """Return the most frequent terms with their rank, counts and smoothed ``idf``, breaking ties by code point order."""
    counts_df = (
        count_terms_per_text(texts_df.select("text"), term_sizes=term_sizes)
        .groupBy("term")
        .agg(F.sum("term_count").alias("total_count"), count("*").alias("doc_count"))
    )
    if shuffle_width(texts_df.sparkSession) * max_terms > _MAX_MERGED_ROWS:
        counts_df = _drop_rare_terms(counts_df, max_terms)
    sort_keys = [col("term") != NO_TERM, desc("total_count"), "term"]
    rank_window = Window.orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, 0)
    n_texts = first("doc_count").over(rank_window)
    return (
        counts_df.orderBy(*sort_keys)
        .limit(max_terms + 1)
        .select(
            "term",
            (row_number().over(rank_window) - 1).alias("term_rank"),
            "total_count",
            "doc_count",
            (log((1 + n_texts) / (1 + col("doc_count"))) + 1).alias("idf"),
        )
        .filter(col("term_rank") > 0)
    )


def _compute_raw_tfidf(
    texts_df: DataFrame,
    vocabulary: DataFrame,
    n_terms: int,
    key: str,
    term_sizes: Collection[int],
) -> DataFrame:
    """Return each text's vocabulary terms with unnormalized TF-IDF as ``product``, which is null for ``NO_TERM``.

    Texts are repartitioned by key before exploding, to avoid shuffling the far more numerous term rows.
    """
    return (
        join_terms(
            count_terms_per_text(texts_df.repartition(key), term_sizes=term_sizes),
            vocabulary,
            n_terms,
        )
        .filter(col("idf").isNotNull() | (col("term") == NO_TERM))
        .withColumn("product", col("term_count") * col("idf"))
    )


def _compute_normalized_tfidf(
    texts_df: DataFrame, vocabulary: DataFrame, key: str
) -> DataFrame:
    norm = sqrt(F.sum(col("product") * col("product")).over(Window.partitionBy(key)))
    return (
        _compute_raw_tfidf(texts_df, vocabulary, vocabulary.count(), key, TERM_SIZES)
        .withColumn("norm", norm)
        .withColumn("weight", coalesce(col("product") / col("norm"), lit(0.0)))
    )


def compute_term_weights(
    texts_df: DataFrame, vocabulary: DataFrame, key: str = "post_id"
) -> DataFrame:
    """Return L2-normalized (``term``, ``weight``) rows; a text with no vocabulary terms gets one ``NO_TERM`` row."""
    weights_df = _compute_normalized_tfidf(texts_df, vocabulary, key)
    filtered_df = weights_df.filter((col("term") != NO_TERM) | col("norm").isNull())
    return filtered_df.select(*get_passthrough_columns(texts_df), "term", "weight")


def _vectorize_by_join(
    texts_df: DataFrame,
    vocabulary: DataFrame,
    n_terms: int,
    key: str,
    term_sizes: Collection[int],
) -> DataFrame:
    raw_tfidf = col("product")
    # Both lists skip the NO_TERM row and collect the other rows in the same order, so they stay aligned.
    list_exprs = collect_list(col("term_rank") - 1).alias("indices"), collect_list(
        raw_tfidf
    ).alias("values")
    vectors_df = (
        _compute_raw_tfidf(texts_df, vocabulary, n_terms, key, term_sizes)
        .groupBy(*get_passthrough_columns(texts_df))
        .agg(*list_exprs, sqrt(F.sum(raw_tfidf * raw_tfidf)).alias("norm"))
    )
    return vectors_df.withColumn(
        "values", transform("values", lambda value: value / col("norm"))
    ).drop("norm")


def _count_vocabulary_terms(
    words: pa.ListArray, terms: pa.ChunkedArray, term_sizes: Collection[int]
) -> tuple[np.ndarray, ...]:
    """Count occurrences of ``terms`` in each text, returning COO arrays of text indices, term indices and counts."""
    flat_words = words.flatten()
    text_indices = np.arange(len(words)).repeat(words.value_lengths().to_numpy())
    linear_indices = []
    for size in term_sizes:
        n = max(len(flat_words) - size + 1, 0)
        ngrams = pc.binary_join_element_wise(
            *(flat_words[i : i + n] for i in range(size)),
            pa.scalar(" ", flat_words.type),
        )
        term_indices = pc.index_in(ngrams, terms).fill_null(-1).to_numpy()
        is_valid = (term_indices >= 0) & (text_indices[:n] == text_indices[size - 1 :])
        linear_indices.append((text_indices[:n] * len(terms) + term_indices)[is_valid])
    linear_indices, counts = np.unique(
        np.concatenate(linear_indices), return_counts=True
    )
    return *np.divmod(linear_indices, len(terms)), counts


def _build_sparse_rows(
    documents: pa.ListArray, vocabulary: pa.Table, term_sizes: Collection[int]
) -> list[pa.ListArray]:
    """Build sparse TF-IDF ``indices`` and ``values`` for rows that each contain one or more tokenized texts."""
    text_indices, term_indices, counts = _count_vocabulary_terms(
        documents.flatten(), vocabulary["term"], term_sizes
    )
    row_indices = np.arange(len(documents)).repeat(
        documents.value_lengths().to_numpy()
    )[text_indices]
    raw_tfidf = counts * vocabulary["idf"].to_numpy()[term_indices]
    values = (
        raw_tfidf
        / np.sqrt(np.bincount(row_indices, raw_tfidf * raw_tfidf))[row_indices]
    )
    offsets = np.searchsorted(row_indices, np.arange(len(documents) + 1)).astype(
        np.int32
    )
    return [
        pa.ListArray.from_arrays(offsets, array)
        for array in (vocabulary["index"].to_numpy()[term_indices], values)
    ]


def build_feature_vectors(
    texts_df: DataFrame,
    vocabulary: DataFrame,
    n_terms: int,
    key: str,
    term_sizes: Collection[int],
) -> DataFrame:
    """Build one L2-normalized sparse vector per text, as ``indices`` (``term_rank - 1``) and ``values``.

    If the vocabulary is small enough to broadcast, lookups run per Arrow batch, which is several times faster than
    exploding terms into rows and re-aggregating. Texts with identical passthrough columns are merged into one row.
    """
    if n_terms > MAX_BROADCAST_ROWS:
        return _vectorize_by_join(texts_df, vocabulary, n_terms, key, term_sizes)
    passthrough_cols = get_passthrough_columns(texts_df)
    sizes = validate_term_sizes(term_sizes)
    lookup_df = vocabulary.select(
        "term", "idf", (col("term_rank") - 1).cast("int").alias("index")
    ).dropna()
    broadcast_vocabulary = broadcast_model(
        texts_df.sparkSession,
        collect_table(lookup_df, "terms", MAX_BROADCAST_ROWS).sort_by("term"),
    )

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough_arrays, documents = batch.columns
            features = _build_sparse_rows(documents, broadcast_vocabulary.value, sizes)
            yield pa.record_batch(
                [*passthrough_arrays, *features],
                [*passthrough_cols, "indices", "values"],
            )

    words = transform(collect_list("text"), tokens).alias("words")
    schema = StructType(
        texts_df.drop("text").schema.fields + StructType.fromDDL(_VECTOR_SCHEMA).fields
    )
    return (
        texts_df.repartition(key)
        .groupBy(*passthrough_cols)
        .agg(words)
        .mapInArrow(vectorize, schema)
    )


def find_distinctive_terms(
    posts_df: DataFrame, vocabulary: DataFrame, top_k: int = 20
) -> DataFrame:
    """Return the ``top_k`` terms per label, ranked by mean in-class weight minus mean out-of-class weight.

    The window functions run over per-class term sums, so their input is bounded by the vocabulary size.
    """
    weight_or_count = when(col("term") == NO_TERM, 1.0).otherwise(col("weight"))
    weights_df = _compute_normalized_tfidf(
        posts_df.select("post_id", "label", "text"), vocabulary, "post_id"
    )
    sums_df = weights_df.groupBy("label", "term").agg(
        F.sum(weight_or_count).alias("inside")
    )
    sums_df = sums_df.withColumn(
        "outside", F.sum("inside").over(Window.partitionBy("term")) - col("inside")
    )

    label_window = Window.partitionBy("label")
    n_in_class, n_out_of_class = (
        F.max(when(col("term") == NO_TERM, col(name))).over(label_window)
        for name in ("inside", "outside")
    )
    means_df = sums_df.select(
        "label",
        "term",
        (col("inside") / n_in_class).alias("mean_inside"),
        coalesce(try_divide("outside", n_out_of_class), lit(0.0)).alias("mean_outside"),
    ).filter(col("term") != NO_TERM)
    mean_diff = to_fixed_point(col("mean_inside") - col("mean_outside"), 9)
    ranked_df = means_df.withColumn(
        "term_rank", row_number().over(label_window.orderBy(mean_diff.desc(), "term"))
    )
    return ranked_df.filter(col("term_rank") <= top_k).select(
        "label", "term_rank", "term", "mean_inside", "mean_outside"
    )
