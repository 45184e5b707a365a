"""Benchmark decontamination: find documents that contain test items, even if reordered or lightly edited.

A *seed* is the hash of an n-gram of ``min_match`` words. A Bloom filter of benchmark seeds reduces each document
to an excerpt of the spans that could match, so no raw text is shuffled. A join on seeds then pairs excerpts
with candidate items, and greedy string tiling measures each pair's actual coverage. An item is tiled only against
the spans that contain its own seeds, so a document that quotes a whole benchmark is not rescanned for every item.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.llm.packing import pack_fixed
from moodmill.llm.salting import salted_join
from moodmill.llm.tiling import Tile, greedy_tiles
from moodmill.llm.words import (
    ALPHANUMERIC_TABLE,
    Words,
    chunk_batches,
    mix64,
    window_hashes,
)
from moodmill.operators.bounded import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    collect_table,
)
from moodmill.sources.scratch import stored

OVERLAPS = "doc_id long, item_id long, coverage double, tiles array<struct<item_start: int, doc_start: int, n_words: int>>"

_MAX_FILTER_WORDS = 1 << 21
_FILTER_SHIFTS = (46, 52, 58)
_STOCK_PHRASE_USES = 16
_ITEMS_PER_LOT = 512


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for deciding that a document contains a test item.

    Tiles of at least ``min_match`` words must cover at least the fraction ``min_coverage`` of the item and at least
    ``min_words`` of its words. Items shorter than ``min_words`` must be fully covered. Items shorter than
    ``min_match`` are ignored, because their matches are indistinguishable from chance.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_words: int = 8


def _tokenize_and_hash(
    texts: pa.Array, min_match: int
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Return the words, their hashes, the seed starting at each word, and a mask of seeds that lie within one text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = Words(normalized, ALPHANUMERIC_TABLE)
    hashes = words.hashes()
    text_indices = words.owners()
    seeds = mix64(window_hashes(hashes, min_match))
    return (
        words,
        hashes,
        seeds,
        text_indices[: len(seeds)] == text_indices[min_match - 1 :],
    )


def _group_by_text(
    values: np.ndarray, places: np.ndarray, words: Words
) -> pa.ListArray:
    """Group the values at the sorted word positions ``places`` into one list per text."""
    offsets = np.searchsorted(places, words.bounds).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values[places].view(np.int64))


def _prepare_benchmark_items(
    benchmark: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Deduplicate test items by text and compute ``words``, ``seeds`` and the minimum covered words (``needed``)."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words, hashes, seeds, is_valid = _tokenize_and_hash(
                chunk["text"], thresholds.min_match
            )
            columns = {
                "words": pack_fixed(hashes, words.bounds),
                "seeds": _group_by_text(seeds, np.flatnonzero(is_valid), words),
            }
            yield pa.record_batch(
                {"item_id": chunk["item_id"], "n_words": words.counts, **columns}
            )

    min_item_id = F.min("item_id").cast("long").alias("item_id")
    texts = benchmark.groupBy(make_valid_utf8("text").alias("text")).agg(min_item_id)
    items = texts.mapInArrow(
        tokenize, "item_id long, n_words long, words binary, seeds array<long>"
    )
    coverage_words = ceil(F.round(col("n_words") * thresholds.min_coverage, 9))
    required_words = greatest(
        coverage_words, least("n_words", lit(thresholds.min_words)), lit(1)
    )
    return items.withColumns(
        {"item": monotonically_increasing_id(), "needed": required_words}
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of at most 16 MB, in which each seed sets three bits of one 64-bit word.

    An oversized benchmark raises the false positive rate, which slows the job but does not affect results.
    """
    seeds = items.select(explode("seeds").alias("seed"))
    n_blocks = min(1 << (4 * seeds.count()).bit_length(), _MAX_FILTER_WORDS)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
    )
    blocks = seeds.groupBy(col("seed").bitwiseAND(n_blocks - 1).alias("word")).agg(
        bit_or(bitmask).alias("bits")
    )
    table = collect_table(blocks, "words of the filter", n_blocks)
    bloom_filter = np.zeros(n_blocks, np.int64)
    bloom_filter[table["word"].to_numpy()] = table["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _extract_excerpts(
    documents: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """For each document with Bloom filter hits, return the matching ``seeds`` and the words and positions they span."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words, hashes, seeds, is_candidate = _tokenize_and_hash(
                chunk["text"], min_match
            )
            blocks = broadcast_filter.value[
                seeds.view(np.int64) & len(broadcast_filter.value) - 1
            ]
            for shift in _FILTER_SHIFTS:
                is_candidate &= blocks >> (seeds >> shift & 63) & 1 > 0
            hits = np.flatnonzero(is_candidate)
            word_indices = np.unique(hits[:, None] + np.arange(min_match))
            bounds = np.searchsorted(word_indices, words.bounds)
            positions = word_indices - np.repeat(words.bounds[:-1], np.diff(bounds))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "doc_words": pack_fixed(hashes[word_indices], bounds),
                    "places": pack_fixed(positions.astype(np.int32), bounds),
                    "seeds": _group_by_text(seeds, hits, words),
                }
            ).filter(np.diff(bounds) > 0)

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    excerpts = texts.mapInArrow(
        extract, "doc_id long, doc_words binary, places binary, seeds array<long>"
    )
    return excerpts.withColumn("excerpt", monotonically_increasing_id())


def _select_discriminative_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Return each ``seed`` to join on, its ``item``, and the number of words those seeds must cover (``needed``).

    Frequent seeds, shared by many items, would pair all those items with every document that contains them. If they
    cannot reach an item's threshold alone, they are assumed to match and excluded from the join, so no match is lost.
    """
    seeds = items.select("item", "needed", posexplode("seeds").alias("place", "seed"))
    frequent_seeds = stored(
        seeds.groupBy("seed")
        .agg(count("*").alias("uses"))
        .where(col("uses") > _STOCK_PHRASE_USES)
    )
    flagged_seeds = seeds.join(broadcast_if_small(frequent_seeds), "seed", "left")
    assumed_coverage = (
        flagged_seeds.where(col("uses").isNotNull())
        .select(
            "item",
            "needed",
            explode(sequence("place", col("place") + min_match - 1)).alias("word"),
        )
        .groupBy("item", "needed")
        .agg(size(collect_set("word")).alias("granted"))
        .where("granted < needed")
    )
    return (
        flagged_seeds.join(assumed_coverage, ["item", "needed"], "left")
        .where("uses IS NULL OR granted IS NULL")
        .selectExpr("seed", "item", "needed - coalesce(granted, 0) AS needed")
    )


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    """Return the ``excerpt, item`` pairs that share enough seeds to possibly reach the coverage threshold."""
    excerpt_seeds = excerpts.select(
        "excerpt", explode(array_distinct("seeds")).alias("seed")
    )
    item_seeds = stored(_select_discriminative_seeds(items, min_match))
    if item_seeds.count() <= MAX_BROADCAST_ROWS:
        seed_matches = excerpt_seeds.join(broadcast(item_seeds), "seed")
    else:
        seed_matches = salted_join(excerpt_seeds, item_seeds, ["seed"], ["excerpt"])
    match_counts = seed_matches.groupBy("excerpt", "item", "needed").count()
    return match_counts.where(col("count") * min_match >= col("needed")).select(
        "excerpt", "item"
    )


def _batch_candidates(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Group candidate ``items`` into bounded batches per ``excerpt``, so an excerpt is transferred once per batch."""
    row_number = F.row_number().over(Window.partitionBy("excerpt").orderBy("item"))
    return (
        salted_join(candidates, items.drop("seeds"), ["item"], ["excerpt"])
        .withColumn("lot", ceil(row_number / _ITEMS_PER_LOT))
        .groupBy("excerpt", "lot")
        .agg(collect_list(struct("item_id", "words", "needed")).alias("items"))
    )


class _Excerpt:
    """A document's candidate words, their positions in the document (``places``), and an index of their seeds."""

    def __init__(self, words: bytes, places: bytes, min_match: int):
        self._words = np.frombuffer(words, np.uint64)
        self._places = np.frombuffer(places, np.int32)
        self._min_match = min_match
        seeds = window_hashes(self._words, min_match)
        contiguous_starts = np.flatnonzero(
            self._places[min_match - 1 :] - self._places[: len(seeds)] < min_match
        )
        self._starts = contiguous_starts[np.argsort(seeds[contiguous_starts])]
        self._seeds = seeds[self._starts]

    def _stretches(self, item: np.ndarray) -> Iterator[slice]:
        """Return the contiguous word spans covered by an item's seeds. Every tile lies within one span."""
        item_seeds = np.unique(window_hashes(item, self._min_match))
        ranges = zip(
            *(
                np.searchsorted(self._seeds, item_seeds, side).tolist()
                for side in ("left", "right")
            )
        )
        hits = np.sort(
            np.concatenate([self._starts[start:end] for start, end in ranges])
        )
        is_span_start = np.diff(self._places[hits], prepend=-np.inf) > self._min_match
        return map(
            slice,
            hits[is_span_start].tolist(),
            (hits[np.roll(is_span_start, -1)] + self._min_match).tolist(),
        )

    def tiles(self, item: np.ndarray) -> list[Tile]:
        """Return an item's greedy tiles, with positions relative to the full document.

        Ties go to the earliest position, so repeats of a span beyond the item's maximum tile count can be skipped.
        """
        tokens, positions, span_counts = [], [], Counter()
        for span in self._stretches(item):
            span_key = self._words[span].tobytes()
            span_counts[span_key] += 1
            if span_counts[span_key] <= len(item) // self._min_match:
                tokens += [*self._words[span].tolist(), None]
                positions += [*self._places[span].tolist(), None]
        matched_tiles = greedy_tiles(item.tolist(), tokens, self._min_match)
        return sorted(
            tile._replace(text_start=positions[tile.text_start])
            for tile in matched_tiles
        )


def _match_candidate_batch(candidates: dict, min_match: int) -> Iterator[dict]:
    excerpt = _Excerpt(candidates["doc_words"], candidates["places"], min_match)
    for item in candidates["items"]:
        words = np.frombuffer(item["words"], np.uint64)
        tiles = excerpt.tiles(words)
        if (n_covered := sum(tile.length for tile in tiles)) >= item["needed"]:
            yield {
                "doc_id": candidates["doc_id"],
                "item_id": item["item_id"],
                "coverage": n_covered / len(words),
                "tiles": tiles,
            }


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Match documents (``doc_id, text``) to the items (``item_id, text``) they contain, using the ``OVERLAPS`` schema.

    Words are runs of letters and digits, compared case-insensitively. ``coverage`` is the fraction of the item's words
    covered by ``tiles``, whose starts are zero-based word offsets. Items are deduplicated by text, keeping the smallest
    id. Null and empty texts match nothing, duplicate documents are each reported, and other columns are ignored.
    """
    items = stored(_prepare_benchmark_items(benchmark, thresholds))
    excerpts = stored(
        _extract_excerpts(documents, _build_bloom_filter(items), thresholds.min_match)
    )
    candidate_pairs = stored(
        _find_candidate_pairs(excerpts, items, thresholds.min_match)
    )
    # Join the excerpts last so that tiling is distributed by document, avoiding skew from widely copied items.
    candidate_batches = _batch_candidates(candidate_pairs, items).join(
        excerpts.drop("seeds"), "excerpt"
    )
    schema = to_arrow_schema(StructType.fromDDL(OVERLAPS))

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlaps = [
                overlap
                for row in batch.to_pylist()
                for overlap in _match_candidate_batch(row, thresholds.min_match)
            ]
            yield pa.RecordBatch.from_pylist(overlaps, schema)

    return candidate_batches.select(
        "doc_id", "doc_words", "places", "items"
    ).mapInArrow(match_batches, OVERLAPS)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated``, ``n_items`` and best match (``item_id``, ``coverage``).

    Coverage ties go to the smallest item id. Clean documents have a null ``item_id`` and coverage 0. Rows that share
    an id are evaluated together, as are all rows with a null id. See :func:`find_overlaps` for the matching rules.
    """
    best_match = F.min(struct((-col("coverage")).alias("shortfall"), "item_id"))
    overlap_summary = (
        find_overlaps(documents, benchmark, thresholds)
        .groupBy(col("doc_id").alias("found_id"), "item_id")
        .agg(F.max("coverage").alias("coverage"))
        .groupBy("found_id")
        .agg(
            count("*").alias("n_items"),
            best_match["item_id"].alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
    )
    joined = documents.select("doc_id").join(
        overlap_summary, col("doc_id").eqNullSafe(col("found_id")), "left"
    )
    flagged = joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "n_items",
        "item_id",
        "coverage",
    )
    return flagged.fillna(0, ["n_items", "coverage"])


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Drop the documents that :func:`flag_contaminated` would flag, preserving all columns."""
    contaminated_ids = stored(
        find_overlaps(documents, benchmark, thresholds).select("doc_id").distinct()
    )
    return documents.join(
        broadcast_if_small(contaminated_ids),
        documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )
