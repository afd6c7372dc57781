"""Tests that approximate aggregates match exact results within their stated error bounds."""

import bisect
import math

import numpy as np
import pytest

from tests.comparison import run_sql
from tests.rows import (
    at,
    collect_dicts,
    make_event,
    create_df,
    make_request,
    collect_sorted_tuples,
)
from zonepulse.jobs.metrics import store_request_sketches
from zonepulse.operators.demand import (
    heavy_hitter_requests,
    unique_requests_between,
    zone_popularity_fit,
)
from zonepulse.plans import demand, runs, zones
from zonepulse.sources.tables import create_zone_table


@pytest.fixture(params=["large", "odd"])
def data_dir(request, data_root, odd_dir):
    return str(data_root / "sf0.1") if request.param == "large" else odd_dir


def compute_exact_results(sql: str, data_dir: str) -> dict:
    """Run the query and return its last column, keyed by a tuple of the other columns."""
    return {
        tuple(key): value
        for *key, value in map(dict.values, run_sql(sql, data_dir).to_pylist())
    }


def assert_within_rank_error(estimates: list[float], values: list[float]) -> None:
    assert estimates == sorted(estimates)
    for percentile, estimate in zip((50, 95, 99), estimates):
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect_right(values, estimate)
        tolerance = len(values) / 100
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= math.ceil(percentile * len(values) / 100)
            <= max_rank + tolerance
        )


def test_latency_percentiles(spark, data_dir):
    latencies = compute_exact_results(
        """
        SELECT run_id, query_type, list(latencia_ms ORDER BY latencia_ms)
        FROM metric_events, unnest(['*', if(tipo IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5'), tipo, 'unknown')]) t(query_type)
        WHERE outcome IN ('hit', 'miss_ok') AND latencia_ms > 0
        GROUP BY ALL
        """,
        data_dir,
    )
    for run_id, query_type, n, *estimates in collect_sorted_tuples(
        runs.approx_run_latency(spark, data_dir)
    ):
        values = latencies.pop((run_id, query_type))
        assert n == len(values)
        assert_within_rank_error(estimates, values)
    assert not latencies


def test_area_quantiles(spark, data_dir):
    areas = compute_exact_results(
        """
        SELECT zone_id, threshold, list(area_in_meters ORDER BY area_in_meters) FILTER (NOT isnan(area_in_meters))
        FROM (SELECT *, unnest([0, 0.3, 0.5, 0.7, 0.9]::DOUBLE[]) AS threshold FROM zones)
        LEFT JOIN buildings
            ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
            AND confidence >= threshold AND NOT isnan(confidence)
        GROUP BY ALL
        """,
        data_dir,
    )
    for zone_id, threshold, n, *estimates in collect_sorted_tuples(
        zones.approx_zone_area_quantiles(spark, data_dir)
    ):
        values = areas.pop((zone_id, threshold)) or []
        assert n == len(values)
        if values:
            assert_within_rank_error(estimates, values)
        else:
            assert estimates == [None] * 3
    assert not areas


def test_distinct_requests(spark, data_dir):
    counts = compute_exact_results(
        """
        WITH seen AS (
            SELECT zona, to_timestamp(floor(ts / 3600) * 3600) AS seen_in, (run_id, id) AS request
            FROM metric_events
            WHERE ts > 0 AND id <> '' AND zona IN (SELECT zone_id FROM zones)
        )
        SELECT zona, hour_start, [
            count(*) FILTER (seen_in = hour_start),
            count(DISTINCT request) FILTER (seen_in = hour_start),
            count(DISTINCT request)]
        FROM (SELECT DISTINCT zona, seen_in AS hour_start FROM seen)
        JOIN seen USING (zona)
        WHERE seen_in <= hour_start
        GROUP BY zona, hour_start
        """,
        data_dir,
    )
    for zone_id, hour_start, event_count, *estimates in collect_sorted_tuples(
        demand.approx_unique_requests(spark, data_dir)
    ):
        exact_event_count, *exact_distinct_counts = counts.pop((zone_id, hour_start))
        assert event_count == exact_event_count
        assert estimates == pytest.approx(exact_distinct_counts, rel=0.05, abs=2)
    assert not counts


def test_stored_sketches_estimate_distinct_requests_over_hour_range(spark, tmp_path):
    events = [
        make_event(n, 3600 * hour, id=f"r{n + 5000 * hour}")
        for hour in range(4)
        for n in range(10_000)
    ]
    sketches = store_request_sketches(
        create_df(spark, "metric_events", events),
        create_zone_table(spark),
        str(tmp_path),
    )
    ((zone_id, distinct_count),) = collect_sorted_tuples(
        unique_requests_between(sketches, at(3600), at(3 * 3600))
    )
    assert (zone_id, distinct_count) == ("Z1", pytest.approx(15_000, rel=0.05))
    assert all(len(row["sketch"]) < 40_000 for row in collect_dicts(sketches))


def test_heavy_hitter_requests(spark, data_dir):
    counts = compute_exact_results(
        """
        SELECT query_type, zone_id, coalesce(confidence_min, 0), count(*)
        FROM requests
        WHERE topic = 'queries.main' AND query_type IS NOT NULL AND zone_id IS NOT NULL
        GROUP BY ALL
        """,
        data_dir,
    )
    error_bound = sum(counts.values()) / 1000
    estimates = {
        tuple(item): count
        for *item, count in collect_sorted_tuples(
            demand.approx_heavy_requests(spark, data_dir)
        )
    }
    assert estimates.keys() >= {
        item for item, n in counts.items() if n >= 2 * error_bound
    }
    assert all(
        counts[item] >= error_bound and abs(n - counts[item]) <= error_bound
        for item, n in estimates.items()
    )


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    thresholds = [
        0.5 if n % 500 == 0 else 0.7 if n % 1100 == 1 else float(n)
        for n in range(100_000)
    ]
    requests = create_df(
        spark,
        "requests",
        [make_request(n, confidence_min=value) for n, value in enumerate(thresholds)],
    )
    assert collect_sorted_tuples(heavy_hitter_requests(requests)) == [
        ("Q1", "Z1", 0.5, pytest.approx(200, abs=100))
    ]


def test_zipf_exponent_locally_maximizes_likelihood(spark, data_dir):
    counts_by_run = compute_exact_results(
        """
        SELECT run_id, list(n ORDER BY n DESC)
        FROM (SELECT run_id, count(*) AS n FROM requests JOIN zones USING (zone_id)
              WHERE topic = 'queries.main' GROUP BY run_id, zone_id)
        GROUP BY run_id
        """,
        data_dir,
    )
    for run_id, message_count, zone_count, exponent in collect_sorted_tuples(
        demand.zone_popularity_fit(spark, data_dir)
    ):
        counts = counts_by_run.pop((run_id,))
        assert (message_count, zone_count) == (sum(counts), len(counts))
        weights = np.arange(1.0, len(counts) + 1) ** -(
            exponent * np.array([[1], [0.9999], [1.0001]])
        )
        assert (
            np.argmax(np.log(weights / weights.sum(axis=1, keepdims=True)) @ counts)
            == 0
        )
    assert not counts_by_run


def test_zipf_exponent_boundary_cases(spark):
    counts_by_run = {1: [3], 2: [2, 2, 2], 3: [4, 1], 4: [2000, 1]}
    requests = [
        make_request(0, run_id=run_id, zone_id=f"Z{rank}")
        for run_id, counts in counts_by_run.items()
        for rank, n in enumerate(counts, start=1)
        for _ in range(n)
    ]
    fit_df = zone_popularity_fit(
        create_df(spark, "requests", requests), create_zone_table(spark)
    )
    assert collect_sorted_tuples(fit_df, "run_id", "exponent") == [
        (1, None),
        (2, 0.0),
        (3, pytest.approx(2.0)),
        (4, 10.0),
    ]
