"""Tests for window, run, backlog and freshness metrics on small inputs with hand-calculated expected values."""

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    at,
    collect_by_key,
    collect_dicts,
    make_event,
    create_df,
    make_lag_samples,
    collect_sorted_tuples,
    make_window_write,
)
from zonepulse.operators import dashboard, freshness, run_stats, windows
from zonepulse.operators.backlog import backlog_recovery
from zonepulse.operators.offsets import topic_lag
from zonepulse.operators.run_history import event_ticks, running_stats
from zonepulse.operators.summaries import window_summary

EVENTS = [
    make_event(1, 5, id="a", outcome="miss_ok", latencia_ms=40),
    make_event(2, 10, id="b", latencia_ms=2),
    make_event(3, 20, id="c", tipo="Q2", outcome="retry", retried=True, latencia_ms=9),
    make_event(
        4, 30, id="c", tipo="Q2", outcome="miss_ok", retried=True, latencia_ms=60
    ),
    make_event(5, 35, id="d", tipo="Q3", outcome="retry", retried=True, latencia_ms=8),
    make_event(6, 45, id="d", tipo="Q3", outcome="retry", retried=True, latencia_ms=8),
    make_event(7, 60, id="d", tipo="Q3", outcome="dlq", retried=True, latencia_ms=8),
    make_event(8, 65, id="e", latencia_ms=0),
]


@pytest.fixture(scope="module")
def events(spark):
    return create_df(spark, "metric_events", EVENTS).withColumn(
        "event_time", F.timestamp_seconds("ts")
    )


@pytest.mark.parametrize(
    "measure", [windows.window_metrics, windows.exact_window_metrics]
)
def test_each_event_falls_into_two_sliding_windows(events, measure):
    assert collect_sorted_tuples(measure(events).drop("run_id", "window_end")) == [
        (at(-30), 3, 2, 1, 1, 1, 0, 2, 2, 40, 0.5, 0.3333),
        (at(0), 6, 3, 1, 2, 3, 0, 3, 40, 60, 0.3333, 0.5),
        (at(30), 5, 2, 1, 1, 2, 1, 2, 0, 60, 0.5, 0.4),
        (at(60), 2, 1, 1, 0, 0, 1, 1, 0, 0, 1.0, 0.0),
    ]


def test_throughput_is_per_minute_regardless_of_window_unit(events):
    assert collect_sorted_tuples(
        windows.window_metrics(events, "1 hour", "1 hour"), "throughput_per_min"
    ) == [(0.07,)]


def test_rates_round_half_up(spark):
    event_rows = [
        make_event(n, outcome="retry" if n < 113 else "other") for n in range(800)
    ]
    metrics_df = windows.exact_window_metrics(
        create_df(spark, "metric_events", event_rows), "1 minute", "1 minute"
    )
    assert collect_sorted_tuples(
        metrics_df, "retry_rate", "hit_rate", "latency_p50_ms"
    ) == [(0.1413, 0.0, None)]


def test_summary_counts_dlq_event_in_both_overlapping_windows(events):
    (summary,) = collect_sorted_tuples(
        window_summary(windows.exact_window_metrics(events))
    )
    assert summary == pytest.approx((1, 4, 3, 2, 10.5, 60, 0.583325, 0.5, 2))


def test_run_statistics(events):
    (stats,) = run_stats.run_stats(events).collect()
    metrics = [stats[name] for name in run_stats.RUN_FIGURES]
    assert metrics == pytest.approx([8, 5, 60, 4 / 60, 40, 58, 37.5, 20, 50, 1, 1])
    assert stats.outcomes == {"hit": 2, "miss_ok": 2, "retry": 3, "dlq": 1}
    assert tuple(stats.by_type["Q1"]) == pytest.approx((3, 2, 1, 0, 0, 21, 38.1))
    assert tuple(stats.by_type["Q3"]) == (3, 0, 0, 2, 1, 0, 0)


def test_final_running_statistics_match_full_run_statistics(events):
    history = collect_by_key(
        running_stats(events, event_ticks(events, 30)), "sampled_at"
    )
    assert {sampled_at: row["total_events"] for sampled_at, row in history.items()} == {
        at(30): 4,
        at(60): 7,
        at(90): 8,
    }
    assert history[at(30)]["recovery_rate_pct"] == 100
    (expected,) = collect_dicts(run_stats.run_stats(events))
    assert all(
        history[at(90)][name] == expected[name]
        for name in expected.keys() & history[at(90)].keys()
    )


@pytest.mark.parametrize(
    ("limit", "first_kept"), [(3, 1198), (1100, 101), (0, 1), (5000, 1)]
)
def test_latest_events_uses_arrival_order(spark, limit, first_kept):
    events_df = create_df(
        spark, "metric_events", [make_event(seq, -seq) for seq in range(1, 1201)]
    )
    latest_df = run_stats.latest_events(events_df, limit)
    assert ("row_no", "int") in latest_df.dtypes
    assert collect_sorted_tuples(latest_df, "row_no", "seq") == list(
        enumerate(range(first_kept, 1201), start=1)
    )


def test_latest_events_rejects_negative_limit(events):
    with pytest.raises(ValueError):
        run_stats.latest_events(events, -1)


def test_lag_is_clamped_after_summing_partitions(spark):
    poll = {"run_id": 1, "sampled_at": at(0)}
    offsets = [
        poll
        | {
            "topic": "queries.main",
            "partition_no": n,
            "end_offset": end,
            "committed_offset": committed,
        }
        for n, (end, committed) in enumerate([(10, 12), (10, 5), (4, None)])
    ]
    offsets.append(poll | {"topic": "queries.retry", "poll_error": "timed out"})
    assert collect_sorted_tuples(
        topic_lag(create_df(spark, "offset_snapshots", offsets)).drop(*poll)
    ) == [
        ("queries.dlq", 0, 0, 0, 0, None),
        ("queries.main", 24, 17, 7, 3, None),
        ("queries.retry", None, None, None, None, "timed out"),
    ]


def test_recovery_time_is_measured_from_first_peak(spark):
    samples = [
        *make_lag_samples(1, [0, 100, 100, 40, 5, 0]),
        *make_lag_samples(2, [0, 20, 10, 0, 0, 0], rest=[0, 0, 4, 4, 4, 4]),
        *make_lag_samples(3, [0, 0, 0]),
        *make_lag_samples(4, [0, 1, 1, 0]),
    ]
    recovery = backlog_recovery(create_df(spark, "backlog_samples", samples))
    assert collect_sorted_tuples(
        recovery,
        "run_id",
        "recovered",
        "recovery_time_s",
        "drained",
        "drain_time_main_s",
    ) == [
        (1, True, 3, True, 4),
        (2, False, 4, True, 2),
        (3, True, 0, True, 0),
        (4, True, 0, True, 2),
    ]


def test_freshness_preserves_sign_and_uses_upper_median(spark):
    ingest_times = [at(60 + delay).isoformat() for delay in (-20, -5, 3, 8)] + ["soon"]
    updates_df = create_df(
        spark,
        "window_updates",
        [make_window_write(n, ingested_at=text) for n, text in enumerate(ingest_times)],
    )
    assert collect_sorted_tuples(
        freshness.freshness_summary(freshness.window_freshness(updates_df))
    ) == [(1, 4, -20, 3, 8, 8)]


def test_dashboard_lookback_bounds_are_inclusive(spark):
    updates = [
        make_window_write(n, 30 * n, ok_events=n, hit_rate=None if n == 2 else n / 8)
        for n in range(7)
    ]
    series = dashboard.dashboard(
        create_df(spark, "window_updates", updates),
        at(210),
        lookback_s=120,
        bucket_s=120,
    )
    assert collect_sorted_tuples(
        series, "bucket_start", "ok_max", "hit_rate_avg", "p50_ms_avg"
    ) == [
        (at(0), 1, 0.125, None),
        (at(120), 5, 0.5, None),
    ]
