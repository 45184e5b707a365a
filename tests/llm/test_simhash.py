import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from moodmill.llm import queries, simhash
from moodmill.llm.components import connected_components
from moodmill.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support import frame


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_simhash_components(fingerprints, radius=3):
    edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def test_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in read_table(spark, data_dir, "documents").collect()
    }
    expected = sorted(
        (i, f"{fingerprints[i]:016x}", root)
        for i, root in reference_simhash_components(fingerprints).items()
    )
    assert sorted(queries.simhash_duplicates(spark, data_dir).collect()) == expected
    assert len({root for *_, root in expected}) < len(fingerprints)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs_df = documents(spark, ["un deux trois", "ñ"])
    assert docs_df.filter(simhash.fingerprint("text") != xxhash64("text")).isEmpty()


@pytest.mark.parametrize(("radius", "tile_rows"), [(0, 4096), (3, 8), (6, 40), (8, 1)])
def test_tiled_comparison_matches_brute_force_components(spark, radius, tile_rows):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    centres += centres[-1:] * 21
    perturbed = {
        rng.choice(centres)
        ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(700)
    }
    fingerprints = dict(enumerate(perturbed))
    fingerprints_df = frame(
        spark,
        "id long, fingerprint long",
        [(i, value - (value >> 63 << 64)) for i, value in fingerprints.items()],
    )
    components_df = connected_components(
        simhash.link_fingerprints(fingerprints_df, radius, 2 * tile_rows, tile_rows)
    )
    assert dict(components_df.collect()) == {
        i: root
        for i, root in reference_simhash_components(fingerprints, radius).items()
        if i != root
    }


@pytest.mark.parametrize(
    ("n_lanes", "n_bands"), [(1, 4), (2**16, 4), (2**24, 10), (2**31, 20)]
)
def test_band_masks_scale_with_corpus_and_tolerate_three_bit_flips(n_lanes, n_bands):
    masks = [mask % 2**64 for mask in simhash.band_masks(3, n_lanes)]
    assert len(masks) == n_bands and all(
        2 ** mask.bit_count() >= n_lanes for mask in masks
    )
    flip_masks = map(sum, itertools.combinations([1 << bit for bit in range(64)], 3))
    assert all(any(not mask & flip_mask for mask in masks) for flip_mask in flip_masks)


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "x", "X", "alone"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, None, None]
    rows = simhash.find_near_duplicate_groups(
        with_clashing_columns(documents(spark, texts, ids))
    ).collect()
    fingerprints = {
        i: reference_fingerprint(text) for i, text in enumerate(EDGE_CASE_TEXTS)
    }
    expected = [
        (i, fingerprints[i], root)
        for i, root in reference_simhash_components(fingerprints).items()
    ]
    expected += [
        expected[3],
        (None, fingerprints[3], 3),
        (None, reference_fingerprint("alone"), None),
    ]
    assert sorted(
        ((i, value % 2**64, root) for i, value, root in rows), key=repr
    ) == sorted(expected, key=repr)
    assert [root for *_, root in expected[:3]] == [0, 0, 0]


def test_deduplication_keeps_one_row_per_group(spark):
    text = prose(1, 3000)
    docs_df = documents(
        spark,
        [text, text, text + " more", prose(2), None, "", "no id"],
        [7, 7, 9, 8, 2, 1, None],
    )
    docs_df = with_clashing_columns(docs_df)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [1, 7, 8]


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
