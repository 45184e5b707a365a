import random
import re
import sys
from collections import Counter

import pytest
from pyspark.sql.functions import col

from moodmill.functions import text
from moodmill.functions.labels import argmax, class_name
from moodmill.functions.times import format_rfc3339, parse_rfc3339, utc_date
from moodmill.operators import corpus
from moodmill.operators.terms import NO_TERM, explode_terms, count_terms_per_text
from tests.support import frame

CLEANING_CASES = [
    ("Hello World", "hello world"),
    ("check this https://example.com out", "check this  out"),
    ("wow!!! so great :)", "wow so great"),
    ("", ""),
    ("I have 42 apples", "i have 42 apples"),
    ("abc", "abc"),
    ("abcd", "abcd"),
    ("!!!", ""),
    ("HTTP://X.Y ok", "ok"),
    ("xhttpd up", "x up"),
    ("http alone", "http alone"),
    ("Caf\u00e9 don't", "caf dont"),
    ("\thi there\n", "\thi there\n"),
    ("\n\n\n\n", "\n\n\n\n"),
    ("a\x0bb c", "a\x0bb c"),
    ("\u0130\u212a http\u00a0gone", "ik"),
]


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, values, data_type="string"):
        result_df = frame(spark, f"i int, value {data_type}", enumerate(values)).select(
            "i", column_fn(col("value"))
        )
        return [
            result for _, result in sorted(result_df.collect(), key=lambda row: row.i)
        ]

    return apply


def random_texts(n):
    rng = random.Random(1)
    parts = [
        "http",
        "HTTP",
        "aa",
        "aa",
        "b",
        "Cc",
        "7",
        "_",
        "!",
        "\u00e9",
        "\u0414",
        " ",
        " ",
        " ",
        "\t",
        "\u00a0",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(n)]


def test_cleaning_examples(evaluate):
    raw, cleaned = zip(*CLEANING_CASES)
    assert evaluate(text.clean_text, raw) == list(cleaned)


def test_minimum_length_applies_to_batch_but_not_stream_cleaning(spark):
    rows = [(raw, 1) for raw, _ in CLEANING_CASES] + [(None, 1), ("no label", None)]
    posts_df = frame(spark, "text string, label int", rows)
    assert sorted(row.text for row in corpus.clean_posts(posts_df).collect()) == sorted(
        t for _, t in CLEANING_CASES if t
    )
    processed = sorted(
        (row.text, row.text_length) for row in corpus.process_posts(posts_df).collect()
    )
    assert processed == sorted((t, len(t)) for _, t in CLEANING_CASES if len(t) > 3)


def test_is_blank_matches_python_strip(evaluate):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    texts = [
        "",
        "".join(whitespace),
        *whitespace,
        "\u200b",
        "\ufeff",
        "\u180e",
        "\x00",
        "!!!",
        " a ",
        "\U0001f642",
    ]
    assert evaluate(text.is_blank, [*texts, None]) == [
        *(not value.strip() for value in texts),
        None,
    ]


def test_text_hash_uses_raw_text(evaluate):
    raw_hash, lowercase_hash = evaluate(
        text.text_hash, ["I feel amazing today!", "i feel amazing today!"]
    )
    assert raw_hash == "a8330657c953357a" != lowercase_hash


def test_single_character_tokens_are_dropped_before_building_bigrams(spark):
    texts_df = frame(
        spark, "i int, text string", enumerate(["i feel a bit sad", "one", "a", None])
    )
    expected = [
        (0, "bit"),
        (0, "bit sad"),
        (0, "feel"),
        (0, "feel bit"),
        (0, "sad"),
        (1, "one"),
    ]
    assert sorted(explode_terms(texts_df).collect()) == expected
    assert sorted(
        count_terms_per_text(texts_df).select("i", "term").collect()
    ) == sorted(expected + [(i, NO_TERM) for i in range(4)])


def test_term_counts_match_brute_force(spark):
    repeated_words = " ".join(
        f"w{n} " * n for n in (2, 7, 8, 9, 127, 128, 129, 2049, 2**19 + 1)
    )
    texts = [
        *random_texts(500),
        repeated_words,
        " ".join(f"w{i % 50_000}" for i in range(200_000)),
    ]
    expected = Counter()
    for i, value in enumerate(texts):
        words = re.findall(r"\w\w+", value.lower())
        expected.update(
            (i, term)
            for term in words + [" ".join(bigram) for bigram in zip(words, words[1:])]
        )
    counts_df = count_terms_per_text(
        frame(spark, "i int, text string", enumerate(texts)), whole_text=False
    )
    assert sorted(counts_df.collect()) == sorted(
        (*key, count) for key, count in expected.items()
    )


@pytest.mark.parametrize("sizes", [[1], [3, 2], [1, 2, 4]])
def test_term_counts_with_custom_ngram_sizes(spark, sizes):
    texts = ["", "aa", "aa bb", "aa bb aa bb aa bb cc"]
    expected = Counter((i, NO_TERM) for i in range(len(texts)))
    for i, words in enumerate(map(str.split, texts)):
        expected.update(
            (i, " ".join(words[j : j + size]))
            for size in sizes
            for j in range(len(words) - size + 1)
        )
    counts_df = count_terms_per_text(
        frame(spark, "i int, text string", enumerate(texts)), term_sizes=sizes
    )
    assert sorted(counts_df.collect()) == sorted(
        (*key, count) for key, count in expected.items()
    )


def test_class_names_and_argmax(evaluate):
    assert evaluate(class_name, [0, 5, 6, -1, 2**32 + 1], "long") == [
        "sadness",
        "surprise",
        "empty",
        "empty",
        "empty",
    ]
    assert evaluate(
        argmax, [[1.0, 3.0, 3.0], [-0.0, 0.0], [-2.0, -1.0]], "array<double>"
    ) == [1, 0, 1]


def test_timestamps_are_parsed_and_formatted_in_utc(evaluate):
    cases = {
        "2025-03-29T04:05:06.000700+00:00": "2025-03-29T04:05:06.000700+00:00",
        "2025-03-09T02:30:00+00:00": "2025-03-09T02:30:00+00:00",
        "2025-03-01t00:30:00.5+01:00": "2025-02-28T23:30:00.500000+00:00",
        "1969-12-31T23:59:59.123456789z": "1969-12-31T23:59:59.123456+00:00",
        "2016-12-31T23:59:60Z": "2016-12-31T23:59:59.999999+00:00",
        "2016-12-31T15:59:60.5-08:00": "2016-12-31T23:59:59.999999+00:00",
        "2025-03-01T10:00:00.25+19:00": "2025-02-28T15:00:00.250000+00:00",
        "2025-03-01T10:00:00-23:59": "2025-03-02T09:59:00+00:00",
    }
    assert evaluate(lambda ts: format_rfc3339(parse_rfc3339(ts)), list(cases)) == list(
        cases.values()
    )
    dates = evaluate(lambda ts: utc_date(parse_rfc3339(ts)).cast("string"), list(cases))
    assert dates == [formatted[:10] for formatted in cases.values()]


def test_invalid_rfc3339_timestamps_parse_to_null(evaluate):
    texts = [
        None,
        "",
        "now",
        "2025-03-01",
        "2025-03-01T10:00:00",
        "2025-03-01T10:00Z",
        "2025-03-01T10:00:00Z\n",
    ]
    texts += [
        "2025-02-30T10:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01T10:00:00+25:00",
        "2025-03-01T10:00:00.Z",
    ]
    texts += [
        "2025-03-01T10:00:61Z",
        "2025-03-01T10:60:00Z",
        "2025-03-01T10:00:00+01:60",
    ]
    assert evaluate(parse_rfc3339, texts) == [None] * len(texts)
