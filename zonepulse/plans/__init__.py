"""Predefined queries: functions of ``(spark, data_dir)`` that pass the input tables to an operator or a job.

A query that runs a job gives it a new scratch directory in the application's workspace and returns its output. To
persist that output, call the job directly. If a query can be expressed in SQL, ``NAME.sql`` in the same package
holds the DuckDB equivalent, and the tests compare their results.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from zonepulse.plans import (
    backlog,
    cache,
    demand,
    incidents,
    predictions,
    reports,
    requests,
    runs,
    windows,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    zones,
    requests,
    cache,
    windows,
    runs,
    backlog,
    reports,
    incidents,
    demand,
    predictions,
)


def catalog() -> dict[str, Query]:
    """Return all public queries, keyed by name."""
    return {
        name: query
        for module in AREAS
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL over views named after the input tables, or None if there is none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
