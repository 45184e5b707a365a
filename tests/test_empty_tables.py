"""On empty tables, each query matches its reference SQL or raises a descriptive error."""

import pytest

from moodmill.sources.tables import SCHEMAS
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_tables_equal, run_sql, write_parquet_file
from tests.test_queries_match_sql import QUERIES, get_reference_sql

MODEL_TABLES = {"model_versions", "linear_terms", "subword_vocab", "encoder_units"}
QUERIES_BY_ERROR = {
    "baseline is empty": [
        "label_drift_distances",
        "label_drift_significance",
        "text_column_drift",
        "stream_drift_monitor",
    ],
    "two classes": [
        "train_linear_model",
        "training_metrics",
        "train_all_models",
        "logreg_coefficients",
        "refit_on_streamed_posts",
        "text_drift_classifier",
    ],
    "no posts to train on": ["finetune_encoder", "embedding_classifier"],
    "validation split is empty": ["regularization_search"],
}
ERROR_BY_QUERY = {
    name: message for message, names in QUERIES_BY_ERROR.items() for name in names
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    tables_dir = write_edge_case_tables(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS.keys() - MODEL_TABLES:
        write_parquet_file(f"{tables_dir}/{name}.parquet", name, [])
    return tables_dir


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    if name in ERROR_BY_QUERY:
        with pytest.raises(ValueError, match=ERROR_BY_QUERY[name]):
            QUERIES[name](spark, empty_dir)
    elif get_reference_sql(name):
        assert_tables_equal(
            QUERIES[name](spark, empty_dir), run_sql(empty_dir, get_reference_sql(name))
        )
    else:
        no_retrain_rows = [
            (model, False, None, None, None, None, None)
            for model in ("linear", "encoder")
        ]
        assert QUERIES[name](spark, empty_dir).collect() == (
            no_retrain_rows if name == "retrain_on_drift" else []
        )
