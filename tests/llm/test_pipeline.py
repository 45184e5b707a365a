from itertools import accumulate

import pytest

import corpus_pipeline
from moodmill.llm import __main__ as command_line
from moodmill.llm import components, ngram_counts, queries
from moodmill.llm.tables import SCHEMAS
from moodmill.llm.token_shards import TokenShards
from moodmill.sources.scratch import stored
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_clashing_columns
from tests.support import (
    assert_tables_equal,
    frame,
    simulate_executor_loss,
    write_parquet_file,
)

BENCHMARK_ITEM = prose("item", 30)
CLEAN_DOCS = [
    (
        i,
        prose(i, 150),
        ("en", "en", "de", None)[i % 4],
        "web" if i % 3 else "books",
        None,
    )
    for i in range(200)
]
# Synthetic test data: deliberately corrupted texts, duplicates and a benchmark-contaminated document.
LOW_QUALITY_DOCS = [
    (300 + i, prose(300 + i).upper().replace(" ", "!!! "), "en", "web", None)
    for i in range(20)
]
EMPTY_DOCS = [(400, None, None, None, None), (401, "", "en", "web", 0)]
LONG_DOCS = [(500, EDGE_CASE_TEXTS[-1], "en", "web", None)]
DUPLICATE_DOCS = [
    (501, f"{EDGE_CASE_TEXTS[-1]} The end.", "en", "web", None),
    (502, *CLEAN_DOCS[0][1:]),
    (None, *CLEAN_DOCS[1][1:]),
]
CONTAMINATED_DOCS = [
    (600, f"{prose(600)} {BENCHMARK_ITEM} {prose(601)}", "en", "web", None)
]
ALL_DOCS = [
    *CLEAN_DOCS,
    *LOW_QUALITY_DOCS,
    *EMPTY_DOCS,
    *LONG_DOCS,
    *DUPLICATE_DOCS,
    *CONTAMINATED_DOCS,
    CLEAN_DOCS[5],
]


def create_data_dir(data_dir, rows):
    write_parquet_file(data_dir / "documents.parquet", SCHEMAS["documents"], rows)
    write_parquet_file(
        data_dir / "benchmark.parquet", SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)]
    )
    return str(data_dir)


def ids(rows):
    return sorted((row[0] for row in rows), key=repr)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, ALL_DOCS)
    stage_dfs = [with_clashing_columns(frame(spark, SCHEMAS["documents"], ALL_DOCS))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, decontaminated, mixed, written = (
        ids(df.select("doc_id").collect()) for df in stage_dfs[1:]
    )
    assert filtered == ids(
        [*CLEAN_DOCS, *LONG_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, CLEAN_DOCS[5]]
    )
    assert deduplicated == ids([*CLEAN_DOCS, *LONG_DOCS, *CONTAMINATED_DOCS])
    assert decontaminated == ids([*CLEAN_DOCS, *LONG_DOCS])
    assert set() < set(mixed) < set(decontaminated) and written == mixed

    result_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "shards"))
    assert_tables_equal(result_df, stage_dfs[-1])
    rows = (
        TokenShards(spark, str(tmp_path / "shards"))
        .documents()
        .orderBy("doc_id")
        .collect()
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def drop_odd(spark, docs_df, data_dir):
        calls.append("drop_odd")
        return docs_df.filter("doc_id % 2 = 0")

    def fail_once(spark, docs_df, data_dir):
        calls.append("fail_once")
        return docs_df.filter(
            "doc_id < 100"
            if len(calls) > 2
            else "assert_true(doc_id < 100, 'lost') IS NULL"
        )

    stages = [("first", drop_odd), ("second", fail_once), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    argv = [
        create_data_dir(tmp_path, CLEAN_DOCS),
        str(tmp_path / "shards"),
        "--work-folder",
        str(tmp_path / "work"),
    ]
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert calls == ["drop_odd", "fail_once", "fail_once"]
    assert ids(TokenShards(spark, argv[1]).documents().collect()) == ids(
        CLEAN_DOCS[:100:2]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, create_data_dir(tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    ("query", "module"),
    [
        (queries.simhash_duplicates, components),
        (queries.language_model_scores, ngram_counts),
    ],
)
def test_executor_loss_after_each_pass_preserves_results(
    spark, tiny_dir, monkeypatch, query, module
):
    def materialize_with_executor_loss(df):
        materialized_df = stored(df)
        simulate_executor_loss(spark)
        return materialized_df

    expected = query(spark, tiny_dir).toArrow()
    monkeypatch.setattr(module, "stored", materialize_with_executor_loss)
    assert_tables_equal(query(spark, tiny_dir), expected)


def test_cli_runs_named_query(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        [
            "benchmark_contamination",
            create_data_dir(tmp_path, [*CLEAN_DOCS, *CONTAMINATED_DOCS]),
            str(tmp_path / "out"),
        ]
    )
    assert ids(
        spark.read.parquet(str(tmp_path / "out")).filter("contaminated").collect()
    ) == ids(CONTAMINATED_DOCS)
