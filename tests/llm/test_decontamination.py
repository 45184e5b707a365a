import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm import decontamination, queries
from moodmill.llm.decontamination import (
    OverlapThresholds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from moodmill.llm.tables import SCHEMAS, read_table
from moodmill.llm.tiling import greedy_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import frame


def reference_greedy_tiling(pattern, text, min_match):
    """Brute-force greedy string tiling: try every pair of positions, mark the longest match, and repeat."""
    pattern, text, tiles = [*pattern, None], [*text, None], []

    def get_match_length(i, j):
        return next(
            n
            for n in range(len(pattern))
            if pattern[i + n] is None or pattern[i + n] != text[j + n]
        )

    while True:
        matches = (
            (i, j, get_match_length(i, j))
            for i in range(len(pattern))
            for j in range(len(text))
        )
        i, j, n = max(matches, key=lambda match: match[2])
        if n < min_match:
            return tiles
        pattern[i : i + n] = text[j : j + n] = [None] * n
        tiles.append((i, j, n))


def benchmark(spark, texts):
    return frame(spark, SCHEMAS["benchmark"], enumerate(texts))


@settings(deadline=None, max_examples=400)
@given(
    *[st.lists(st.sampled_from([0, 0, 0, 1, 1, 2**64 - 1, None]), max_size=40)] * 2,
    st.integers(1, 4),
)
def test_rolling_hash_tiling_matches_reference(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == reference_greedy_tiling(
        pattern, text, min_match
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.integers(0, 2), min_size=3, max_size=12),
    st.lists(st.sampled_from([0, 0, 1, 1, 2, 3, None]), max_size=60),
    st.integers(1, 3),
)
def test_excerpt_tiling_matches_full_text_tiling(item, text, min_match):
    hashes, text = np.random.default_rng(0).integers(
        2**64, size=4, dtype=np.uint64
    ), [*text, 3, 3, 3]
    positions = np.array(
        [position for position, word in enumerate(text) if word is not None], np.int32
    )
    excerpt = decontamination._Excerpt(
        hashes[[text[i] for i in positions]].tobytes(), positions.tobytes(), min_match
    )
    assert excerpt.tiles(hashes[item]) == sorted(
        reference_greedy_tiling(item, text, min_match)
    )


def test_finds_every_item_when_document_contains_entire_benchmark(spark):
    items = [
        f"Which of the following is {' '.join(f'w{i}x{j}' for j in range(20))}?"
        for i in range(1500)
    ]
    overlaps = collect_by_key(
        find_overlaps(documents(spark, ["\n".join(items)]), benchmark(spark, items)),
        "item_id",
    )
    assert {i: row.tiles for i, row in overlaps.items()} == {
        i: [(0, 25 * i, 25)] for i in range(1500)
    }


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(spark, data_dir):
    def collect_normalized(df):
        return {
            row[0]: " ".join(re.findall(r"\w+", row.text.lower()))
            for row in df.collect()
        }

    texts, items = (
        collect_normalized(read_table(spark, data_dir, name))
        for name in ("documents", "benchmark")
    )
    expected = {
        i: any(item in text for item in items.values()) for i, text in texts.items()
    }
    assert (
        dict(
            queries.benchmark_contamination(spark, data_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
    assert any(expected.values())


def test_detects_reordered_edited_and_reformatted_items(spark):
    words = [f"mót{i}" for i in range(24)]
    edited = ["other" if i % 8 == 7 else word for i, word in enumerate(words)]
    passages = [
        " ".join(words),
        " ".join([*words[16:], "between", *words[8:16], *words[:8]]),
        " ".join(edited),
        "“" + ", ".join(words).upper() + "”",
        " ".join(words[:12]),
        " ".join(words[:11] * 3),
        " ".join(reversed(words)),
    ]
    df = documents(
        spark,
        [
            f"{prose(i, 50)} {passage} {prose(-i, 50)}"
            for i, passage in enumerate(passages)
        ],
    )
    overlaps = collect_by_key(find_overlaps(df, benchmark(spark, [" ".join(words)])))
    assert {i: row.coverage for i, row in overlaps.items()} == {
        0: 1,
        1: 1,
        2: 21 / 24,
        3: 1,
        4: 0.5,
    }
    assert overlaps[1].tiles == [(0, 67, 8), (8, 59, 8), (16, 50, 8)]


@pytest.mark.parametrize("filter_words", [1, 1 << 21])
def test_prefilter_and_joins_have_no_false_negatives(spark, monkeypatch, filter_words):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", filter_words)
    rng = random.Random(2)
    boilerplate = "which of the following is".split()
    items = [
        boilerplate * (i % 2) + rng.choices("abc", k=rng.randint(2, 12)) + [str(i)]
        for i in range(50)
    ]
    texts = [
        rng.choices("abc", k=rng.randint(0, 20)) + boilerplate * (i % 3)
        for i in range(30)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = sorted(reference_greedy_tiling(item, text, 3))
            if sum(n for *_, n in tiles) >= max(0.5 * len(item), min(len(item), 4)):
                expected[doc_id, item_id] = tiles
    input_dfs = documents(spark, [" ".join(text) for text in texts]), benchmark(
        spark, map(" ".join, items)
    )
    assert {
        row[:2]: row.tiles
        for row in find_overlaps(*input_dfs, OverlapThresholds(3, 0.5, 4)).collect()
    } == expected


def test_handles_edge_case_rows(spark):
    quote = " ".join(EDGE_CASE_TEXTS[-1].split()[-30:])
    items = [
        (9, quote),
        (4, quote),
        (5, quote.upper()),
        (None, "again " * 20),
        (1, None),
        (2, ""),
        (3, "two words"),
    ]
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1], quote]
    ids = [*range(len(EDGE_CASE_TEXTS)), 8, None]
    input_dfs = [
        *map(
            with_clashing_columns,
            [documents(spark, texts, ids), frame(spark, SCHEMAS["benchmark"], items)],
        )
    ]
    expected = [(i, False, 0, None, 0.0) for i in range(7)] + [(7, True, 1, None, 1.0)]
    expected += [(i, True, 2, 4, 1.0) for i in (8, 8, None)]
    assert (
        sorted(map(tuple, flag_contaminated(*input_dfs).collect()), key=repr)
        == expected
    )
    clean_df = drop_contaminated(*input_dfs)
    assert clean_df.dtypes == input_dfs[0].dtypes and sorted(
        collect_by_key(clean_df)
    ) == list(range(7))


def test_handles_empty_inputs(spark):
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, [prose(1)])
    ).isEmpty()
    assert (
        drop_contaminated(documents(spark, [prose(1)]), benchmark(spark, [])).count()
        == 1
    )
