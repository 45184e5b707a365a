import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm import components, key_totals
from moodmill.llm.packing import pack_varints, unpack_varints
from moodmill.llm.task_files import create_file, new_output_folder
from moodmill.llm.tiles import compare_in_tiles
from moodmill.llm.words import Words, chunk_batches, mix64
from tests.llm.support import EDGE_CASE_TEXTS, reference_connected_components
from tests.support import frame


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAb \t\n\v\f\r\x00é ", max_size=30), max_size=6))
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [(text or "").encode().lower().split() for text in texts]
    flat_words = [word for text in expected for word in text]
    assert [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ] == flat_words
    assert words.counts.tolist() == [len(text) for text in expected]
    assert words.total(words.sizes).tolist() == [
        sum(map(len, text)) for text in expected
    ]
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_word_hash_depends_on_every_byte():
    variants = [
        f"{'a' * prefix_len}b{'a' * suffix_len}"
        for prefix_len in range(90)
        for suffix_len in range(90)
    ]
    assert len(set(Words(pa.array([" ".join(variants)])).hashes())) == len(variants)


def test_chunk_batches_does_not_split_texts():
    chunks = list(chunk_batches([pa.record_batch({"text": EDGE_CASE_TEXTS})], 1000))
    assert (
        len(chunks) > 2
        and [text for chunk in chunks for text in chunk["text"].to_pylist()]
        == EDGE_CASE_TEXTS
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))))
def test_varints_round_trip_in_full_and_by_slice(value_lists):
    flat_values = [value for values in value_lists for value in values]
    packed = pack_varints(
        np.array(flat_values, np.int64), np.cumsum([0, *map(len, value_lists)])
    )
    assert unpack_varints(packed).tolist() == flat_values
    assert [
        unpack_varints(packed[i : i + 1]).tolist() for i in range(len(value_lists))
    ] == value_lists


@pytest.mark.parametrize("fan_out", [3, 8192])
def test_each_sender_receives_its_key_totals_with_or_without_relays(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(key_totals, "_MAX_FAN_OUT", fan_out)
    rng = np.random.default_rng(0)
    partial_counts = []
    expected = Counter()
    for sender in range(30):
        keys, counts = np.unique(
            mix64(rng.zipf(1.3, 1 + 20 * sender)), return_counts=True
        )
        partial_counts.append((sender, keys, counts - 1))
        expected.update(dict(zip(keys, counts - 1)))
    totals = key_totals.exchange_totals(
        spark.range(30), lambda row: partial_counts[row["id"][0].as_py()], 20
    ).toArrow()
    for sender, keys, _ in partial_counts:
        received = totals.filter(totals["sender"].to_numpy() == sender)
        assert len(received) <= fan_out and key_totals.unpack_totals(
            received
        ).tolist() == [expected[key] for key in keys]
    assert totals["n_positive"].to_numpy().sum() == len(+expected)


def test_connected_components_on_chain_zipper_star_and_random_graphs(
    spark, monkeypatch
):
    rng = random.Random(5)
    shuffled = rng.sample(range(3000, 3400), 400)
    edges = [
        *itertools.pairwise(range(-200, 200)),
        *((i, i + 2) for i in range(1000, 1300)),
        (1300, 1301),
        *((2000, i) for i in range(2001, 2500)),
        *itertools.pairwise(shuffled),
        *(rng.sample(range(4000, 4600), 2) for _ in range(350)),
    ]
    stored_calls = []
    original_stored = components.stored
    monkeypatch.setattr(
        components, "stored", lambda df: stored_calls.append(1) or original_stored(df)
    )
    result_df = components.connected_components(
        frame(spark, components.EDGES, [(max(e), min(e)) for e in edges])
    )
    expected = reference_connected_components(
        {i for edge in edges for i in edge}, edges
    )
    assert dict(result_df.collect()) == {
        i: root for i, root in expected.items() if i != root
    }
    assert len(stored_calls) <= 2 * 12


def test_pairs_in_range_are_compared_exactly_once_in_small_tiles_across_passes(spark):
    def emit_pairs(left, right, is_same_tile):
        left_ids = left.field("id").to_pylist()
        right_ids = right.field("id").to_pylist()
        pairs = (
            itertools.combinations(left_ids, 2)
            if is_same_tile
            else itertools.product(left_ids, right_ids)
        )
        return pa.RecordBatch.from_pylist(
            [{"a": min(pair), "b": max(pair), "tile_rows": len(left)} for pair in pairs]
        )

    rows = [(i, i % 2, 0 if i < 350 else i % 7) for i in range(420)]
    df = frame(spark, "id long, g int, level int", rows)
    pairs_df = compare_in_tiles(
        df, ["g"], 2, 10, emit_pairs, "a long, b long, tile_rows long"
    )
    expected = [
        (a[0], b[0])
        for a, b in itertools.combinations(rows, 2)
        if a[1] == b[1] and abs(a[2] - b[2]) <= 2
    ]
    assert (
        sorted(pairs_df.select("a", "b").collect()) == expected
        and pairs_df.filter("tile_rows > 25").isEmpty()
    )
    assert len({path.rpartition("/")[0] for path in pairs_df.inputFiles()}) > 1


def test_create_file_writes_atomically(spark, tmp_path):
    output_dir = new_output_folder(spark, str(tmp_path / "new folder"))
    with pytest.raises(OSError, match="lost"), create_file(
        f"{output_dir}/part"
    ) as file:
        file.write(b"half")
        raise OSError("lost the executor")
    assert not (tmp_path / "new folder/part").exists()
    for content in (b"first", b"second"):
        with create_file(f"{output_dir}/part") as file:
            file.write(content)
    assert (tmp_path / "new folder/part").read_bytes() == b"second"
    with pytest.raises(FileExistsError):
        new_output_folder(spark, output_dir)
