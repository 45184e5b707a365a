"""Helpers for writing small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.sources.tables import SCHEMAS, create_small_dataframe

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def at(seconds=0.0, **timedelta_kwargs):
    """Return the timestamp at the given offset from ``START_TIME`` (2025-03-01 UTC)."""
    return START_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def frame(spark, name, rows):
    """Create a DataFrame from rows. ``name`` is a table name in ``SCHEMAS`` or a DDL schema string."""
    return create_small_dataframe(spark, rows, SCHEMAS.get(name, name))


def write_parquet_file(path, name, rows):
    """Write rows to a single Parquet file, resolving the schema as in :func:`frame`."""
    schema = StructType.fromDDL(SCHEMAS.get(name, name))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )
    return str(path)


def run_sql(data_dir, sql):
    """Run SQL in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalize_arrow_types(table):
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_sorted_rows(table):
    """Collect a DataFrame or Arrow table as tuples, sorted by a key that ignores floating-point noise."""

    def normalize_floats(value):
        if isinstance(value, list):
            return [normalize_floats(item) for item in value]
        return f"{value + 0.0:.5e}" if isinstance(value, float) else value

    def sort_key(row):
        return repr(
            [
                normalize_floats(value)
                for value in sorted(
                    row, key=lambda value: isinstance(value, float | list)
                )
            ]
        )

    return sorted(
        zip(*(column.to_pylist() for column in _normalize_arrow_types(table).columns)),
        key=sort_key,
    )


def _is_close(a, b):
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_tables_equal(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and floating-point noise."""
    actual, expected = _normalize_arrow_types(actual), _normalize_arrow_types(expected)

    def get_dtypes(table):
        return [
            (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
            for f in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(expected)
    assert actual.num_rows == expected.num_rows
    mismatches = [
        (a, b)
        for a, b in zip(collect_sorted_rows(actual), collect_sorted_rows(expected))
        if a != b and not _is_close(a, b)
    ]
    assert mismatches[:3] == []


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def collected_bytes(spark):
    """Yield a list that records the size in bytes of each ``toArrow`` result collected within the context."""
    dataframe_class, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_class.toArrow

    def collect_and_record_size(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    with patch.object(dataframe_class, "toArrow", collect_and_record_size):
        yield sizes


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
