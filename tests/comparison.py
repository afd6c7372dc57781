"""Helpers for running reference SQL in DuckDB, comparing results regardless of row order, and inspecting plans."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from zonepulse.sources.tables import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL over views of the input tables."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _sort_key(row: dict) -> list:
    """Build a sort key with non-float columns first, so that rounding differences cannot change the order."""
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return [
        non_floats,
        [value for value in row.values() if isinstance(value, float)],
        [v is None for v in row.values()],
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, with a tolerance of 1e-9 for doubles."""
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert (
            left.type.id == right.type.id
        ), f"{left.name} is {left.type}, not {right.type}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for left, right in zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected))
    ):
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert not mismatches, f"{mismatches} in {left}"
