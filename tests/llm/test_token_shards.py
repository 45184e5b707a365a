import io
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodmill.llm import queries
from moodmill.llm.tables import read_table
from moodmill.llm.token_shards import TokenShards, write_token_shards
from moodmill.llm.tokenizing import TextEncoder
from moodmill.llm.wavelet import Shard, write_shard
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

EDGE_CASE_FRAGMENTS = [
    *"aAzZéÉÿßµªİΣς×÷ .,;:!?'1\t\n\x1c\x85\xa0\xad\N{COMBINING ACUTE ACCENT}\N{EM SPACE}漢😀"
]
EDGE_CASE_FRAGMENTS += ["'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>"]


def tokenizer_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(texts, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def create_shard_file(tokens, block_bits):
    file = io.BytesIO()
    write_shard(file, tokens, [7], [len(tokens)], block_bits)
    file.seek(0)
    return file


@pytest.fixture(scope="module")
def encoders():
    return TextEncoder(Path(tokenizer_path()).read_text(), 2), Tokenizer.from_file(
        tokenizer_path()
    )


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
    ).map("".join)
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, text):
    word_encoder, reference_tokenizer = encoders
    token_ids = np.frombuffer(
        word_encoder.encode([text.encode()])[0], word_encoder.typecode
    )
    assert token_ids.tolist() == [
        *reference_tokenizer.encode(text, add_special_tokens=False).ids,
        2,
    ]


def test_latin_character_encoding_matches_reference_tokenizer(encoders):
    texts = [
        f"{chr(code_point)} a{chr(code_point)}b {chr(code_point)}."
        for code_point in range(0x250)
    ]
    token_buffers = encoders[0].encode([text.encode() for text in texts])
    assert [
        np.frombuffer(buffer, np.uint16).tolist() for buffer in token_buffers
    ] == reference_token_ids(texts)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 70_000), min_size=1, max_size=200),
    st.sampled_from([8, 20, 1024]),
)
def test_access_rank_and_select_match_reference_list(values, block_bits):
    tokens = np.array(values, np.uint32)
    shard = Shard(create_shard_file(tokens, block_bits))
    assert (
        shard.tokens().tolist() == shard.access(range(len(values))).tolist() == values
    )
    for token in {*values[:4], 5, 99_999}:
        positions = np.flatnonzero(tokens == token).tolist()
        assert (
            shard.positions(token).tolist() == positions
            and shard.positions(token, slice(1, 3)).tolist() == positions[1:3]
        )
        assert [shard.count(token, end) for end in (0, 8, None)] == [
            values[:end].count(token) for end in (0, 8, None)
        ]


def test_lookup_reads_small_fraction_of_compressed_shard():
    class CountingBytesIO(io.BytesIO):
        n_read = 0

        def read(self, size):
            self.n_read += size
            return super().read(size)

    tokens = np.minimum(np.random.default_rng(0).zipf(1.3, 2_000_000), 3000).astype(
        np.uint16
    )
    file = CountingBytesIO(create_shard_file(tokens, 1 << 15).getvalue())
    assert Shard(file).count(17) == np.count_nonzero(tokens == 17)
    assert 10 * file.n_read < len(file.getvalue()) < tokens.nbytes / 2


def test_query_matches_reference_tokenizer(spark, tiny_dir):
    doc_ids, texts = zip(
        *sorted(
            read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
        )
    )
    encoded = reference_token_ids(texts)
    start_offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (i, start, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for i, start, tokens in zip(doc_ids, start_offsets, encoded)
    ]
    assert sorted(queries.token_shards(spark, tiny_dir).collect()) == expected


def test_lookups_span_shard_boundaries(spark, tmp_path):
    texts = [prose(i, 30) for i in range(80)]
    name = "byte_bpe_50k.json"
    write_token_shards(
        documents(spark, texts),
        str(tmp_path),
        tokenizer_path(name),
        2,
        shard_tokens=500,
    )
    shards = TokenShards(spark, str(tmp_path))
    encoded = reference_token_ids(texts, name)
    stream = [
        (doc_id, offset, token)
        for doc_id, token_ids in enumerate(encoded)
        for offset, token in enumerate(token_ids)
    ]
    tokens = [token for *_, token in stream]
    assert shards.manifest.count() > 8
    assert (
        sorted(shards.tokens_between(450, 1700).collect())
        == list(enumerate(tokens))[450:1700]
    )
    assert dict(shards.counts([2, 262, 50_000]).collect()) == {
        2: 80,
        262: tokens.count(262),
        50_000: 0,
    }
    expected = [
        (position, *entry[:2])
        for position, entry in enumerate(stream)
        if entry[2] == 262
    ]
    assert sorted(shards.occurrences(262).collect()) == expected != []


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (None, "no id"),
        (-(2**63), "b"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "a"),
        (50, "a"),
        (50, "b"),
        (2**63 - 1, "z"),
    ]
    doc_ids, texts = zip(*rows)
    docs_df = with_clashing_columns(documents(spark, texts[::-1], doc_ids[::-1]))
    written_rows = (
        write_token_shards(docs_df, str(tmp_path), tokenizer_path(), 2, 1000)
        .documents()
        .orderBy("start")
        .collect()
    )
    assert tuple(row.doc_id for row in written_rows) == doc_ids
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in written_rows
    ] == reference_token_ids(texts)
    assert [row.start for row in written_rows] == list(
        accumulate((row.n_tokens for row in written_rows[:-1]), initial=0)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path), tokenizer_path(), 2)
        .documents()
        .isEmpty()
    )
