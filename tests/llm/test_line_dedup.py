import random
import re

import pytest

from moodmill.llm import queries
from moodmill.llm.line_dedup import remove_repeated_runs
from moodmill.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import get_physical_plan


def brute_force_line_dedup(texts, min_lines=3, min_chars=200):
    """Deduplicate runs of lines by storing every window in full, without fingerprinting."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (index, line.strip(" \t\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, min(start + min_lines, len(non_blank)) + 1):
                indices, window = zip(*non_blank[start:end])
                if len(window) == min_lines or sum(map(len, window)) >= min_chars:
                    removed.update(
                        range(indices[0], indices[-1] + 1) if window in seen else ()
                    )
                    seen.add(window)
        deduplicated[doc_id] = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
    return deduplicated


def collect_texts_by_id(df):
    return dict(df.select("doc_id", "text").collect())


def test_query_matches_brute_force_without_python_udfs(spark, data_dir):
    result_df = queries.deduplicated_lines(spark, data_dir)
    texts = collect_texts_by_id(read_table(spark, data_dir, "documents"))
    assert collect_texts_by_id(result_df) == brute_force_line_dedup(texts) != texts
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 200), (3, 9), (5, 1000)])
def test_random_lines_match_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["a", "b", " b\r", "cc", "dddd", "eeeeeeeeee", "", "\t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 30))) for _ in range(60)]
    result_df = remove_repeated_runs(documents(spark, texts), min_lines, min_chars)
    assert collect_texts_by_id(result_df) == brute_force_line_dedup(
        dict(enumerate(texts)), min_lines, min_chars
    )


def test_detects_repeated_run_whose_lines_first_appeared_separately(spark):
    texts = [
        "a\n1\nb\n2\nc\n3\nd",
        "x\na\nb\nc\nd\ny",
        "p\n\na\nb\n\nc\nd\nq\nb\nc\nd",
        "a\nb\nz",
    ]
    rows = collect_by_key(remove_repeated_runs(documents(spark, texts)))
    assert [rows[i].text for i in range(4)] == [texts[0], texts[1], "p\n\nq", texts[3]]
    assert rows[2][2:] == (11, 8, [(2, 6), (8, 10)])


def test_keeps_only_first_occurrence_of_long_passage(spark):
    passage = prose("passage", 60, 60)
    texts = [f"{prose(i, 30)}\n{passage}\nend {i}" for i in range(300)]
    rows = collect_by_key(remove_repeated_runs(documents(spark, texts)))
    assert [i for i, row in rows.items() if passage in row.text] == [0]
    assert rows[5].text == f"{prose(5, 30)}\nend 5"


def test_handles_edge_case_rows(spark):
    many_lines = "\n".join(str(i % 20_000) for i in range(50_000))
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, many_lines]))
    df = documents(spark, [*texts.values(), texts[7], texts[7]], [*texts, 7, None])
    rows = remove_repeated_runs(with_clashing_columns(df)).collect()
    assert {row.doc_id: row.text for row in rows} == brute_force_line_dedup(texts) | {
        None: texts[7]
    }
    assert [row.text for row in rows if row.doc_id == 7] == [texts[7]] * 2
    assert [row[1:] for row in rows if row.doc_id == 0] == [(None, 0, 0, [])]


def test_handles_empty_input(spark):
    assert remove_repeated_runs(documents(spark, [])).isEmpty()
