import pytest

from moodmill.llm import queries, queries_sql
from moodmill.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_tables_equal, run_sql, write_parquet_file

QUERY_SQL_CASES = [
    pytest.param(
        queries.embedding_duplicates,
        queries_sql.EMBEDDING_DUPLICATES_SQL,
        id="embedding_duplicates",
    ),
    pytest.param(
        queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL, id="archived_pages"
    ),
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_sql_on_sample_tables(spark, data_dir, query, sql):
    assert_tables_equal(query(spark, data_dir), run_sql(data_dir, sql))


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_sql_on_edge_case_rows(spark, tmp_path, query, sql):
    valid_vectors = [[1.0, 0.0], [1.0, 0.3], [1.0, 0.6], [1.0, 0.6, 0.0], [-1.0, 0.0]]
    vectors = [
        *valid_vectors,
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    labelled_vectors = [
        (vector, label) for label in (1, 1, 2, None) for vector in vectors
    ]
    write_parquet_file(
        tmp_path / "embeddings.parquet",
        SCHEMAS["embeddings"],
        [(-i, *row) for i, row in enumerate(labelled_vectors)],
    )
    write_parquet_file(
        tmp_path / "pages.parquet",
        SCHEMAS["pages"],
        [(-i, None, html) for i, html in enumerate(EDGE_CASE_TEXTS * 2)],
    )
    assert_tables_equal(query(spark, str(tmp_path)), run_sql(tmp_path, sql))
