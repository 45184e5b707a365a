"""Check that each query with a reference SQL statement returns the same rows as that statement."""

import importlib
import importlib.util
import re

import pytest

from moodmill.plans.catalog import discover_queries
from tests.support import assert_tables_equal, get_physical_plan, run_sql

QUERIES = discover_queries()


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def test_only_training_approximate_and_allowlisted_queries_lack_reference_sql():
    queries_without_sql = {
        name
        for name, query in QUERIES.items()
        if name not in QUERIES_WITH_SQL and "training" not in query.__module__
    }
    assert {name for name in queries_without_sql if not name.startswith("approx_")} == {
        "bootstrap_metric_intervals",
        "class_mix_estimate",
        "encoded_posts",
        "serve_predictions",
        "stratified_split",
        "temperature_calibration",
        "text_drift_classifier",
    }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert_tables_equal(result, run_sql(data_dir, get_reference_sql(name)))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_tables_equal(
        QUERIES[name](spark, odd_dir), run_sql(odd_dir, get_reference_sql(name))
    )
