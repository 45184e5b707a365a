"""Long texts are processed without truncation, in linear rather than quadratic time."""

import pytest

from tests.odd_tables import WORDS, write_edge_case_tables
from tests.support import assert_tables_equal, at, run_sql, write_parquet_file
from tests.test_queries_match_sql import QUERIES, get_reference_sql

# Synthetic texts whose in-vocabulary words appear only after about 1 MB of filler.
TEXT_SUFFIX = " ".join(WORDS * 3)
LONG_TEXTS = [
    " ".join(f"w{i % 30_000}" for i in range(150_000)) + f" {TEXT_SUFFIX}",
    "a\U0001d41a" * 200_000 + f" {TEXT_SUFFIX}",
    "http" * 250_000 + f" {TEXT_SUFFIX}",
    " " * 1_000_000 + TEXT_SUFFIX,
]


@pytest.fixture(scope="module")
def long_dir(spark, tmp_path_factory):
    tables_dir = write_edge_case_tables(tmp_path_factory.mktemp("long"))
    write_parquet_file(
        f"{tables_dir}/raw_posts.parquet",
        "raw_posts",
        [(i, "train", text, i) for i, text in enumerate(LONG_TEXTS)],
    )
    requests = [(i, at(), text) for i, text in enumerate([*LONG_TEXTS, TEXT_SUFFIX])]
    write_parquet_file(
        f"{tables_dir}/predict_requests.parquet", "predict_requests", requests
    )
    return tables_dir


@pytest.mark.parametrize(
    "name",
    [
        "preprocess_posts",
        "validate_requests",
        "vocabulary_coverage",
        "text_column_drift",
    ],
)
def test_long_texts_match_sql(spark, long_dir, name):
    assert_tables_equal(
        QUERIES[name](spark, long_dir), run_sql(long_dir, get_reference_sql(name))
    )


def test_linear_model_does_not_truncate_long_texts(spark, long_dir):
    *long_rows, suffix_row = sorted(QUERIES["linear_score"](spark, long_dir).collect())
    assert suffix_row.n_known and [row[1:] for row in long_rows] == [
        pytest.approx(suffix_row[1:])
    ] * len(LONG_TEXTS)


def test_subword_count_includes_tokens_beyond_encoder_limit(spark, long_dir):
    requests_df = QUERIES["subword_tokenize"](spark, long_dir).filter(
        "origin = 'request'"
    )
    *long_counts, suffix_count = (row.n_pieces for row in sorted(requests_df.collect()))
    assert long_counts == [
        150_000 + suffix_count,
        1 + suffix_count,
        1 + suffix_count,
        suffix_count,
    ]
