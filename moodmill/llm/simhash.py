"""Near-duplicate detection with SimHash (Charikar 2002), using an exact, tiled comparison of fingerprints."""

from __future__ import annotations

import math
from itertools import batched, combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from moodmill.llm.components import EDGES, UnionFind, connected_components
from moodmill.llm.salting import salted_join
from moodmill.llm.tiles import iter_blocks, compare_in_tiles
from moodmill.llm.words import make_text_udf
from moodmill.sources.scratch import stored

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_BLOCK_SIZE = 256
_MAX_BANDS = 64


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for digests in batched(
        map(xxhash.xxh64_digest, shingles, repeat(_SEED)), _SHINGLES_PER_BATCH
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(digests), np.uint8))
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
        n_shingles += len(digests)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if it is set in the XXH64 of more than half of the shingles.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than a shingle counts as one shingle.
    A text that is null or has no words gets fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_fingerprint(text_bytes, shingle_words) for text_bytes in encoded],
            pa.int64(),
        )

    return make_text_udf(fingerprint_batch, "long")(text)


def band_masks(radius: int, n_buckets: int) -> list[int]:
    """Return signed LSH band masks such that any two fingerprints within ``radius`` match on at least one band.

    When split into ``radius + k`` blocks, such fingerprints share at least ``k`` (Manku et al. 2007), so each
    combination of ``k`` blocks is a band. A larger ``k`` produces more bands, so it is used only when narrower
    bands cannot fill ``n_buckets``.
    """
    k = 1
    while (
        2 ** (64 * k // (radius + k)) < n_buckets
        and math.comb(radius + k + 1, radius) <= _MAX_BANDS
    ):
        k += 1
    bounds = (64 * block // (radius + k) for block in range(radius + k + 1))
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    return (
        np.array([sum(band) for band in combinations(block_masks, k)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _assign_lsh_buckets(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Explode each fingerprint into one row per band, hashing the band's bits to a bucket (the ``lane`` column).

    Fingerprints within ``radius`` match on at least one band, so they share a bucket and no pair is missed.
    """
    n_buckets = fingerprints.count() // bucket_rows + 1
    bands = (
        col("fingerprint").bitwiseAND(mask) for mask in band_masks(radius, n_buckets)
    )
    buckets = [pmod(xxhash64(band), lit(n_buckets)) for band in bands]
    return fingerprints.select("*", posexplode(array(*buckets)).alias("band", "lane"))


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    bucket_rows: int = 8192,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return edges with the same connected components as all ``id, fingerprint`` pairs at most ``radius`` bits apart.

    A tile holds up to about ``tile_rows`` fingerprints from one LSH bucket with the same popcount. Tile pairs whose
    popcounts differ by more than the radius cannot match and are skipped; all other pairs in a bucket are compared
    exhaustively by XOR and popcount. Bucketing keeps the work from growing quadratically with the corpus.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be between 0 and 63 bits")

    def compare_tiles(
        left: pa.StructArray, right: pa.StructArray, same_tile: bool
    ) -> pa.RecordBatch:
        # View as unsigned, because NumPy counts the bits of a signed integer's absolute value.
        left_hashes, right_hashes = (
            tile.field("fingerprint").to_numpy().view(np.uint64)
            for tile in (left, right)
        )
        union_find = UnionFind(
            np.concatenate([left.field("id").to_numpy(), right.field("id").to_numpy()])
        )
        for rows, columns in iter_blocks(
            len(left_hashes), len(right_hashes), same_tile, _BLOCK_SIZE
        ):
            within_radius = (
                np.bitwise_count(left_hashes[rows, None] ^ right_hashes[columns])
                <= radius
            )
            if within_radius.any():
                i, j = np.divmod(np.flatnonzero(within_radius), within_radius.shape[1])
                union_find.link(rows.start + i, len(left_hashes) + columns.start + j)
        return union_find.edges()

    bucketed = _assign_lsh_buckets(fingerprints, radius, bucket_rows).withColumn(
        "level", bit_count("fingerprint")
    )
    return compare_in_tiles(
        bucketed, ["band", "lane"], radius, tile_rows, compare_tiles, EDGES
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each ``doc_id, text`` row.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Fingerprints are deduplicated first, so exact duplicates add
    no comparisons.

    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate input rows produce duplicate
    output rows. A row with a null id takes the component of the documents with an identical fingerprint, or null
    if there are none. Other columns are ignored.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = stored(documents.select(col("doc_id").cast("long"), fingerprint_col))
    counts = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), count("*").alias("count")
        )
    )
    distinct_fingerprints = counts.select("fingerprint", "id").dropna()
    components = connected_components(link_fingerprints(distinct_fingerprints, radius))
    component_lookup = distinct_fingerprints.join(components, "id", "left").select(
        "fingerprint", coalesce("component_id", "id").alias("component_id")
    )
    members = salted_join(
        fingerprints, component_lookup, ["fingerprint"], ["doc_id"], counts, "left"
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Only one copy of a duplicate row is kept. Rows with a null id cannot represent a group and are dropped.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, radius)
    representatives = groups.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    return (
        documents.join(representatives, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .to(documents.schema)
    )
