"""Tests for end-to-end scan, shuffle and Spark job budgets, including any actions run before the write."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pyarrow.parquet as pq
import pytest

from tests.traced_jobs import NUM_BUILDINGS, trace_jobs

CROSS_JOIN_OPERATORS = {"CartesianProduct", "BroadcastNestedLoopJoin"}


@pytest.fixture(scope="module")
def work(sample_dir, tmp_path_factory):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(
            trace_jobs, sample_dir, tmp_path_factory.mktemp("traced")
        ).result()


@pytest.fixture(scope="module")
def scans(work, sample_dir):
    return (
        lambda job, table: work[job].rows_read[table]
        / pq.read_metadata(f"{sample_dir}/{table}.parquet").num_rows
    )


def test_trace_detects_repeated_scan_and_cross_join_before_write(work, scans):
    assert scans("wasteful", "zones") == 2
    assert work["wasteful"].operators & CROSS_JOIN_OPERATORS


def test_jobs_avoid_cross_joins_and_row_at_a_time_python_udfs(work):
    assert [
        job
        for job in work
        if work[job].operators & {*CROSS_JOIN_OPERATORS, "BatchEvalPython"}
    ] == ["wasteful"]


@pytest.mark.parametrize(
    ("job", "table", "most_scans", "most_jobs"),
    [
        ("run_stats_report", "metric_events", 2, 26),
        ("hot run_stats_report", "metric_events", 2, 40),
        ("backlog_sampling_job", "metric_events", 2, 45),
        ("hot backlog_sampling_job", "metric_events", 2, 78),
        ("answer_service_job", "buildings", 1, 21),
        ("window_metrics_backfill", "metric_events", 2, 6),
    ],
)
def test_job_stays_within_scan_and_spark_job_budgets(
    work, scans, job, table, most_scans, most_jobs
):
    assert 0 < scans(job, table) <= most_scans
    assert work[job].jobs <= most_jobs


@pytest.mark.parametrize("job", ["distinct confidences", "batch of misses"])
def test_answering_requests_does_not_shuffle_buildings(work, job):
    assert work[job].rows_scanned >= NUM_BUILDINGS
    assert work[job].rows_shuffled < 100


def test_batch_of_cache_hits_skips_answer_computation(work):
    assert work["batch of hits"].rows_scanned < 100
    assert work["batch of hits"].jobs <= 16
