"""Extraction of terms (space-joined token n-grams) from text.

Inputs must have a ``text`` column; all other columns are passed through. Extraction needs no shuffle and
avoids higher-order array functions, which Spark runs in interpreted mode at over twice the cost.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    when,
    xxhash64,
)

from moodmill.functions.columns import evaluate_once
from moodmill.functions.text import tokens
from moodmill.operators.bounded import MAX_BROADCAST_ROWS

# Sentinel term representing a whole text. Real terms are never empty, so it cannot collide with one.
NO_TERM = ""

# Default n-gram sizes; a model may be trained with different ones.
TERM_SIZES = (1, 2)

_STRIDES = (2**4, 2**9, 2**14)


def get_passthrough_columns(texts_df: DataFrame) -> list[str]:
    """Return all column names except ``text``."""
    return [name for name in texts_df.columns if name != "text"]


def validate_term_sizes(term_sizes: Collection[int]) -> list[int]:
    """Validate the n-gram sizes and return them deduplicated, in descending order."""
    sizes = sorted(set(term_sizes), reverse=True)
    if not sizes or sizes[-1] < 1:
        raise ValueError("a term has at least one word")
    return sizes


def join_terms(rows: DataFrame, table: DataFrame, n_terms: int) -> DataFrame:
    """Left join ``rows`` to a lookup table of ``n_terms`` terms, broadcasting the table if it is small enough."""
    if n_terms <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), "term", "left")
    # Every text has a NO_TERM row, which would skew the join. Salt those rows with keys that match no real term.
    salted_key = concat(lit(" "), xxhash64(*rows.columns).cast("string"))
    salted_df = rows.withColumn(
        "_term", when(col("term") == NO_TERM, salted_key).otherwise(col("term"))
    )
    return salted_df.join(
        table.withColumnRenamed("term", "_term"), "_term", "left"
    ).drop("_term")


def explode_terms(texts_df: DataFrame) -> DataFrame:
    """Explode each text into one ``term`` row per unigram or bigram occurrence."""
    passthrough_cols = get_passthrough_columns(texts_df)
    bigram = concat("word", lit(" "), get("words", col("place") + 1))
    return (
        texts_df.select(
            *passthrough_cols, evaluate_once(tokens(col("text"))).alias("words")
        )
        .select("*", posexplode("words").alias("place", "word"))
        .select(*passthrough_cols, explode(array("word", bigram)).alias("term"))
        .filter(col("term").isNotNull())
    )


def _run_length(sorted_array: Column, start: Column) -> Column:
    """Count the consecutive equal elements of a sorted array, beginning at index ``start``.

    Probing at increasing strides keeps the cost proportional to the run length rather than the array size.
    """
    element = get(sorted_array, start)

    def run_ends_within(stride: int) -> Column:
        return ~get(sorted_array, start + stride).eqNullSafe(element)

    lookahead_size = coalesce(
        *(when(run_ends_within(stride), stride) for stride in _STRIDES),
        F.size(sorted_array),
    )
    lookahead = F.slice(sorted_array, start + 1, lookahead_size)
    return when(run_ends_within(1), 1).otherwise(
        F.size(lookahead) - F.size(array_remove(lookahead, element))
    )


def count_terms_per_text(
    texts_df: DataFrame,
    whole_text: bool = True,
    term_sizes: Collection[int] = TERM_SIZES,
) -> DataFrame:
    """Return one row per text and distinct ``term`` with its ``term_count``, for the n-gram sizes in ``term_sizes``.

    With ``whole_text``, each text also gets a ``NO_TERM`` sentinel row. This lets one aggregation count both
    texts and terms, and preserves texts that have no vocabulary terms.

    Counts are run lengths in each text's sorted term array, because grouping by text and term would shuffle
    about 30 rows per text.
    """
    passthrough_cols = get_passthrough_columns(texts_df)
    words = col("words")
    terms = col("terms")
    position = col("place")
    sizes = validate_term_sizes(term_sizes)

    def get_nth_words(n: int) -> Column:
        """Return word ``n`` of every term that has one. Longer terms come first, so zipping null-pads the shorter ones."""
        word_slices = [
            F.slice(words, n + 1, greatest(F.size(words) - size + 1, lit(0)))
            for size in sizes
            if size > n
        ]
        return concat(
            *word_slices, *([lit([NO_TERM])] if whole_text and n == 0 else [])
        ).alias(f"word_{n}")

    return (
        texts_df.select(
            *passthrough_cols,
            evaluate_once(tokens(coalesce("text", lit("")))).alias("words"),
        )
        .withColumn(
            "terms", sort_array(arrays_zip(*map(get_nth_words, range(sizes[0]))))
        )
        .select(
            *passthrough_cols, "terms", posexplode_outer(terms).alias("place", "term")
        )
        .filter(~get(terms, position - 1).eqNullSafe(col("term")))
        .select(
            *passthrough_cols,
            concat_ws(" ", *(f"term.word_{n}" for n in range(sizes[0]))).alias("term"),
            _run_length(terms, position).cast("long").alias("term_count"),
        )
    )
