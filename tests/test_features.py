import random
import string
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import BertWordPieceTokenizer

from moodmill.operators import tfidf
from moodmill.operators.subwords import SubwordTokenizer
from tests.support import frame

TOKENS = [
    "[PAD]",
    "[UNK]",
    "[CLS]",
    "[SEP]",
    "a",
    "ab",
    "abb",
    "##a",
    "##b",
    "##ba",
    "e",
    "k",
    "i",
    "!",
    "#",
    "\u4e2d",
]
TOKENIZER = SubwordTokenizer(TOKENS)
ALPHABET = "aaabbABe !#$_\t\n\x00\x0b\x1c\x85\u00a0\u00e9"
ALPHABET += "\u0130\u0301\u200b\u2026\u212a\u3000\u4e2d\u6587\ue000\ufffd\u2764"


def brute_force_tokenize(text):
    valid_chars = (
        c
        for c in text
        if c in "\t\r\n"
        or (c != "\ufffd" and unicodedata.category(c) not in ("Cc", "Cf", "Co"))
    )
    normalized = "".join(
        c
        for c in unicodedata.normalize("NFD", "".join(valid_chars))
        if unicodedata.category(c) != "Mn"
    ).lower()

    def is_punctuation_or_cjk(c):
        return (
            c in string.punctuation
            or unicodedata.category(c)[0] == "P"
            or "\u4e00" <= c <= "\u9fff"
        )

    def split_into_subwords(remainder, prefix):
        for end in range(len(remainder), 0, -1):
            if prefix + remainder[:end] in TOKENS:
                return [
                    prefix + remainder[:end],
                    *split_into_subwords(remainder[end:], "##"),
                ]
        return [None] if remainder else []

    tokens = []
    for word in "".join(
        f" {c} " if is_punctuation_or_cjk(c) else c for c in normalized
    ).split():
        subwords = split_into_subwords(word, "")
        tokens += ["[UNK]"] if len(word) > 100 or None in subwords else subwords
    return tokens


def names(token_ids):
    return [[TOKENS[i] for i in row] for row in token_ids.to_pylist()]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(ALPHABET, max_size=20), min_size=1, max_size=5))
def test_subwords_match_brute_force(texts):
    assert names(TOKENIZER.pieces(pa.array(texts))) == [
        brute_force_tokenize(text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.text(ALPHABET, max_size=20))
def test_subwords_match_uncased_bert_tokenizer(text):
    bert_tokenizer = BertWordPieceTokenizer(
        {token: i for i, token in enumerate(TOKENS)}
    )
    assert TOKENIZER.encode(pa.array([text])).to_pylist() == [
        bert_tokenizer.encode(text).ids
    ]


def test_recent_unicode_characters_are_classified_correctly():
    combining_mark = "\u0898"
    format_character = "\u0890"
    punctuation = "\u2e5d"
    token_ids = TOKENIZER.pieces(
        pa.array([f"a{combining_mark}b", f"a{format_character}b", f"a{punctuation}a"])
    )
    assert names(token_ids) == [["ab"], ["ab"], ["a", "[UNK]", "a"]]


def test_encode_enforces_word_and_sequence_length_limits():
    texts = ["skipped", "", "a" * 100, "a" * 101, "a " * 126, "a " * 126 + "e", "[CLS]"]
    expected = [
        ["[CLS]", *brute_force_tokenize(text)[:126], "[SEP]"] for text in texts[1:]
    ]
    assert names(TOKENIZER.encode(pa.array(texts).slice(1))) == expected


def test_tfidf_matches_hand_computed_values(spark):
    posts_df = frame(
        spark,
        "post_id long, text string",
        [(1, "aa aa aa aa aa bb"), (2, "bb cc"), (3, "bb cc")],
    )
    unigrams_df = tfidf.fit_vocabulary(posts_df).filter("term NOT LIKE '% %'")
    assert dict(unigrams_df.select("term", "idf").collect()) == pytest.approx(
        {"aa": 1.693147, "bb": 1.0, "cc": 1.287682}
    )

    out_of_vocab_df = frame(spark, "post_id long, text string", [(4, "zz"), (5, None)])
    weights = {
        (r.post_id, r.term): r.weight
        for r in tfidf.compute_term_weights(
            posts_df.union(out_of_vocab_df), unigrams_df
        ).collect()
    }
    expected = {(1, "aa"): 0.993096, (1, "bb"): 0.117308, (4, ""): 0, (5, ""): 0}
    expected |= {
        (i, term): weight
        for i in (2, 3)
        for term, weight in [("bb", 0.613356), ("cc", 0.789807)]
    }
    assert weights == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("size", [1, 40, 1000])
@pytest.mark.parametrize("n_partitions", [4, 10**9])
def test_vocabulary_keeps_most_frequent_terms_and_breaks_ties_alphabetically(
    spark, monkeypatch, size, n_partitions
):
    monkeypatch.setattr(tfidf, "shuffle_width", lambda _: n_partitions)
    words = [f"w{int(random.Random(i).paretovariate(0.5))}" for i in range(2000)]
    vocabulary_df = tfidf.fit_vocabulary(
        frame(spark, "text string", [(word,) for word in words]), size
    )
    expected = sorted(set(words), key=lambda word: (-words.count(word), word))[:size]
    assert sorted(vocabulary_df.select("term_rank", "term").collect()) == list(
        enumerate(expected, start=1)
    )
