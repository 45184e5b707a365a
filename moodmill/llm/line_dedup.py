"""Corpus-wide deduplication of repeated runs of lines using winnowing (Schleimer et al. 2003).

A *window* is ``min_lines`` consecutive lines, or fewer if they total at least ``min_chars`` characters. The line
with the smallest hash in a window is its fingerprint. Identical windows select the same line, so every repeated run
shares a fingerprint with its first occurrence, and only fingerprints need to be compared across the corpus.

This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from moodmill.functions.columns import bind
from moodmill.llm.salting import salted_join
from moodmill.sources.scratch import stored

# The text hash distinguishes different documents that incorrectly share an id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def _sequence_or_empty(first: Column, last: Column) -> Column:
    return when(first <= last, sequence(first, last)).otherwise(
        array().cast("array<int>")
    )


def _hash_lines(docs_df: DataFrame) -> DataFrame:
    """Return the line ``numbers``, ``hashes`` and ``sizes`` of each document's non-blank lines."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            F.length(line).alias("size"),
        )

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    line_structs = transform(trimmed_lines, build_line_struct)
    return docs_df.select(
        *_DOCUMENT_KEY,
        F.filter(line_structs, lambda line: line["size"] > 0).alias("lines"),
    ).select(
        *_DOCUMENT_KEY,
        col("lines.number").alias("numbers"),
        col("lines.hash").alias("hashes"),
        col("lines.size").alias("sizes"),
    )


def _map_windows(
    min_lines: int,
    min_chars: int,
    func: Callable[[Column, Column], Column],
    anchor_index: Column | None = None,
) -> Column:
    """Apply ``func(start, hashes)`` to each window of a document, or only those containing line ``anchor_index``."""

    def map_windows_of_length(length: int) -> Column:
        min_start = lit(0)
        max_start = size("hashes") - length
        if anchor_index is not None:
            min_start = greatest(min_start, anchor_index - length + 1)
            max_start = least(max_start, anchor_index)
        starts = _sequence_or_empty(min_start, max_start)
        if length < min_lines:
            starts = F.filter(
                starts,
                lambda start: sum(get("sizes", start + i) for i in range(length))
                >= min_chars,
            )
        return transform(
            starts, lambda start: func(start, F.slice("hashes", start + 1, length))
        )

    return concat(
        *(map_windows_of_length(length) for length in range(1, min_lines + 1))
    )


def _shared_fingerprints(
    lines_df: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return, per document, the indices (``places``) of fingerprints that occur more than once in the corpus."""

    def find_min_hash_index(start: Column, hashes: Column) -> Column:
        return start + array_position(hashes, array_min(hashes)).cast("int") - 1

    min_indices = array_distinct(
        _map_windows(min_lines, min_chars, find_min_hash_index)
    )
    fingerprints = transform(
        min_indices, lambda i: struct(i.alias("place"), get("hashes", i).alias("hash"))
    )
    fingerprints_df = lines_df.select(*_DOCUMENT_KEY, inline(fingerprints))
    shared_df = stored(fingerprints_df.groupBy("hash").count().filter("count > 1"))
    seeds_df = salted_join(
        fingerprints_df,
        shared_df.select("hash"),
        ["hash"],
        [*_DOCUMENT_KEY, "place"],
        shared_df,
        "left_semi",
    )
    return seeds_df.groupBy(_DOCUMENT_KEY).agg(collect_list("place").alias("places"))


def _find_duplicate_windows(
    candidates_df: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the ``first`` and ``last`` line number of each window that duplicates an earlier one.

    Each shared fingerprint is expanded to all windows containing it, and each window is joined to the first
    occurrence of the same content. The cost is therefore linear, not quadratic, in the number of documents sharing
    a run, and overlapping windows together cover the longest match.
    """

    def build_window(start: Column, hashes: Column) -> Column:
        first = get("numbers", start)
        last = get("numbers", start + size(hashes) - 1)
        return struct(
            xxhash64(hashes).alias("content"), first.alias("first"), last.alias("last")
        )

    windows = flatten(
        transform(
            "places",
            lambda index: _map_windows(min_lines, min_chars, build_window, index),
        )
    )
    windows_df = stored(
        candidates_df.select(*_DOCUMENT_KEY, inline(windows)).distinct()
    )
    position = struct(*_DOCUMENT_KEY, "first")
    earliest_df = windows_df.groupBy("content").agg(
        F.min(position).alias("origin"), count("*").alias("count")
    )
    origins_df = stored(earliest_df.filter("count > 1"))
    return salted_join(
        windows_df, origins_df, ["content"], [*_DOCUMENT_KEY, "first"], origins_df
    ).filter(position > col("origin"))


def _collapse_to_runs(line_numbers: Column) -> Column:
    run_starts = array_except(
        line_numbers, transform(line_numbers, lambda number: number + 1)
    )
    run_ends = array_except(
        line_numbers, transform(line_numbers, lambda number: number - 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )


def remove_repeated_runs(
    documents: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove repeated runs of lines from rows of ``doc_id, text``, keeping the first occurrence.

    The result has ``doc_id``, the deduplicated ``text``, ``n_lines``, ``n_removed`` and ``runs``, which lists the
    zero-based first and last line number of each removed range.

    A run of at least ``min_lines`` lines or ``min_chars`` characters is removed if it already occurred in a document
    with a smaller id or earlier in the same document. Lines are trimmed before comparison. Blank lines neither
    count towards a run nor break it, and are removed only inside a duplicate window.

    A null text stays null and has no lines. A copy of an earlier document is returned with empty text. Duplicate
    rows are treated as one document and get the same result. Rows with a null id are left unchanged. Other columns
    are ignored.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    docs_df = documents.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    lines_df = stored(_hash_lines(docs_df.dropna()))
    candidates_df = lines_df.join(
        _shared_fingerprints(lines_df, min_lines, min_chars), _DOCUMENT_KEY
    )
    deletions_df = (
        _find_duplicate_windows(candidates_df, min_lines, min_chars)
        .select(*_DOCUMENT_KEY, explode(sequence("first", "last")).alias("number"))
        .groupBy(_DOCUMENT_KEY)
        .agg(sort_array(collect_set("number")).alias("removed"))
    )

    def drop_duplicate_lines(all_lines: Column) -> Column:
        retained_numbers = array_except(
            sequence(lit(0), size(all_lines) - 1), "removed"
        )
        return array_join(
            transform(retained_numbers, lambda number: get(all_lines, number)), "\n"
        )

    removed = coalesce("removed", array().cast("array<int>"))
    deduped_text = when(
        size(removed) > 0, bind(split("text", "\n"), drop_duplicate_lines)
    ).otherwise(col("text"))
    return docs_df.join(deletions_df, _DOCUMENT_KEY, "left").select(
        "doc_id",
        deduped_text.alias("text"),
        coalesce(array_size(split("text", "\n")), lit(0)).alias("n_lines"),
        size(removed).alias("n_removed"),
        _collapse_to_runs(removed).alias("runs"),
    )
