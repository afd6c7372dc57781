"""Run every catalog query on sample, edge-case and empty tables and compare it with its equivalent SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.comparison import assert_same_rows, physical_plan, run_sql
from zonepulse.plans import catalog, get_equivalent_sql

QUERIES = catalog()

# Maps each scenario to its Spark session fixture and data directory fixture.
FIXTURES_BY_SCENARIO = {
    "sample": ("spark", "sample_dir"),
    "odd": ("spark", "odd_dir"),
    "odd_split": ("splitting_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


def _run(name: str, spark: SparkSession, data_dir: str) -> tuple[pa.Table, str]:
    result_df = QUERIES[name](spark, data_dir)
    return result_df.toArrow(), physical_plan(result_df)


@pytest.fixture(scope="module")
def outcomes(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a (rows, plan) future per selected test. Queries run concurrently as small jobs leave most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    inputs = {
        scenario: list(map(request.getfixturevalue, fixtures))
        for scenario, fixtures in FIXTURES_BY_SCENARIO.items()
    }
    pool = ThreadPoolExecutor(6)
    yield {
        (params["name"], params["setting"]): pool.submit(
            _run, params["name"], *inputs[params["setting"]]
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("setting", FIXTURES_BY_SCENARIO)
def test_query(request, outcomes, name, setting):
    rows, plan = outcomes[name, setting].result()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if setting == "sample":
        assert rows.num_rows > 0
    if sql := get_equivalent_sql(QUERIES[name]):
        assert_same_rows(
            rows,
            run_sql(sql, request.getfixturevalue(FIXTURES_BY_SCENARIO[setting][1])),
        )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
