"""Test streaming jobs across several micro-batches, simulating a crash after each so that Spark replays it."""

import json
import time
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    T0,
    FileStreamSource,
    at,
    collect_dicts,
    make_event,
    delete_last_commit,
    create_df,
    make_lag_samples,
    make_request,
    collect_sorted_tuples,
    make_window_write,
)
from zonepulse.plans import catalog, get_equivalent_sql
from zonepulse.plans.windows import RECORDING_CLOCK, live_visibility_latency
from zonepulse.session import PARTITIONS_SETTING
from zonepulse.sources.batch_tables import BatchLog
from zonepulse.sources.search_index import SearchIndex
from zonepulse.sources.tables import read_table
from zonepulse.sources.topics import FileTopics
from zonepulse.streaming import runner
from zonepulse.streaming.alerts import BacklogAlerts, find_alert_candidates
from zonepulse.streaming.completion import CompletionTracker
from zonepulse.streaming.dedup import EventDeduplicator
from zonepulse.streaming.intake import RequestIntake
from zonepulse.streaming.recording import MetricRecorder
from zonepulse.streaming.run_counters import RunCounters
from zonepulse.streaming.windows import MetricsStream, WindowStore
from zonepulse.streaming.zones import LiveTopZones, LiveZoneTotals

EDGE_CASE_TABLES = generate_edge_case_tables()


def split_into_thirds(rows: list[dict]) -> list[list[dict]]:
    return [rows[len(rows) * n // 3 : len(rows) * (n + 1) // 3] for n in range(3)]


def run_in_three_batches(spark, job, table: str, target_dir: Path) -> None:
    """Stream an edge-case table in three batches through a job that writes to ``target_dir``."""
    source = FileStreamSource(spark, target_dir, table)
    for batch in split_into_thirds(EDGE_CASE_TABLES[table]):
        job.start(source.deliver(batch)).awaitTermination()
        delete_last_commit(target_dir / "checkpoint")


def run_batch_sql(query_name: str, data_dir: str) -> pa.Table:
    return run_sql(get_equivalent_sql(catalog()[query_name]), data_dir)


@pytest.mark.parametrize(
    ("job_class", "table", "query"),
    [
        (WindowStore, "window_updates", "window_store_upsert_job"),
        (RunCounters, "metric_events", "stream_run_counters"),
        (BacklogAlerts, "backlog_samples", "stream_backlog_alerts"),
    ],
)
def test_streaming_run_metrics_match_batch_sql(
    spark, tmp_path, odd_dir, job_class, table, query
):
    job = job_class(spark, str(tmp_path))
    run_in_three_batches(spark, job, table, tmp_path)
    expected = run_batch_sql(query, odd_dir)
    assert_same_rows(job.read().select(expected.column_names).toArrow(), expected)


@pytest.mark.parametrize(
    ("job_class", "table", "query"),
    [
        (LiveZoneTotals, "buildings", "stream_zone_totals"),
        (LiveTopZones, "requests", "stream_top_zones"),
        (RequestIntake, "request_messages", "request_intake_job"),
    ],
)
def test_streaming_zone_metrics_match_batch_sql(
    spark, tmp_path, odd_dir, job_class, table, query
):
    job = job_class(read_table(spark, odd_dir, "zones"), str(tmp_path))
    run_in_three_batches(spark, job, table, tmp_path)
    expected = run_batch_sql(query, odd_dir)
    assert_same_rows(job.read().select(expected.column_names).toArrow(), expected)


def test_rejected_messages_keep_their_payload(spark, tmp_path, odd_dir):
    # The malformed payload is synthetic test data.
    payloads = ['{"type": "Q1", "zone_id": "Z1"}', '{"type": "Q1"', '{"type": "Q1"}']
    messages = [
        {"msg_id": n, "topic": "queries.retry", "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    intake = RequestIntake(read_table(spark, odd_dir, "zones"), str(tmp_path))
    intake.start(
        FileStreamSource(spark, tmp_path, "request_messages").deliver(messages)
    ).awaitTermination()
    assert collect_sorted_tuples(
        intake.accepted(), "msg_id", "confidence_min", "bins"
    ) == [(0, 0.0, 5)]
    assert collect_sorted_tuples(intake.rejected(), "verdict", "payload") == [
        ("bad_zone", payloads[2]),
        ("unreadable", payloads[1]),
    ]


def test_events_are_written_to_log_and_topic_exactly_once(spark, tmp_path, odd_dir):
    recorder = MetricRecorder(spark, str(tmp_path), clock=RECORDING_CLOCK)
    run_in_three_batches(spark, recorder, "metric_events", tmp_path)
    expected = sorted(
        (seq,)
        for seq in run_batch_sql("metric_recording_job", odd_dir)["seq"].to_pylist()
    )
    assert (
        collect_sorted_tuples(recorder.log.read(), "seq")
        == collect_sorted_tuples(recorder.topics.read(), "msg_id")
        == expected
    )


def test_joins_requests_to_events_regardless_of_arrival_order(spark, tmp_path, odd_dir):
    tracker = CompletionTracker(spark, str(tmp_path))
    request_source = FileStreamSource(spark, tmp_path, "requests")
    event_source = FileStreamSource(spark, tmp_path, "metric_events")
    for request_batch, event_batch in zip(
        split_into_thirds(EDGE_CASE_TABLES["requests"]),
        split_into_thirds(EDGE_CASE_TABLES["metric_events"]),
    ):
        tracker.start(
            request_source.deliver(request_batch), event_source.deliver(event_batch)
        ).awaitTermination()
        delete_last_commit(tmp_path / "checkpoint")
    assert_same_rows(
        tracker.read().toArrow(), run_batch_sql("stream_request_completion", odd_dir)
    )


def test_late_event_reads_only_batches_in_its_time_range(spark, tmp_path, monkeypatch):
    request_source = FileStreamSource(spark, tmp_path, "requests")
    event_source = FileStreamSource(spark, tmp_path, "metric_events")
    for hour in range(3):
        tracker = CompletionTracker(spark, str(tmp_path))
        tracker.start(
            request_source.deliver([make_request(hour, 3600 * hour)]),
            event_source.deliver([]),
        ).awaitTermination()

    read_batch_ids = set()
    original_read = BatchLog.read
    monkeypatch.setattr(
        BatchLog,
        "read",
        lambda log, batch_ids: read_batch_ids.update(batch_ids)
        or original_read(log, batch_ids),
    )
    tracker.start(
        request_source.stream(), event_source.deliver([make_event(1, 3660)])
    ).awaitTermination()
    assert read_batch_ids == {1, 3}
    assert collect_sorted_tuples(tracker.read(), "msg_id", "outcome") == [
        (0, "overdue"),
        (1, "hit"),
        (2, "overdue"),
    ]


def test_deduplicates_events_with_rocksdb_state_store(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "is_local", lambda session: False)
    deduplicator = EventDeduplicator(spark, str(tmp_path))
    source = FileStreamSource(spark, tmp_path, "metric_events")
    batches = [
        [
            make_event(1, id="a"),
            make_event(2, id="a"),
            make_event(3, id="b", ts=None),
            make_event(4, id=""),
        ],
        [
            make_event(0, id="a"),
            make_event(6, id="a", outcome="retry"),
            make_event(7, id="b", ts=None),
            make_event(8, id=None),
        ],
    ]
    for batch in batches:
        for query in deduplicator.start(source.deliver(batch)):
            query.awaitTermination()
        delete_last_commit(tmp_path / "checkpoint/clean")
    assert collect_sorted_tuples(deduplicator.clean.read(), "seq") == [(1,), (3,), (6,)]
    assert collect_sorted_tuples(deduplicator.anonymous.read(), "seq") == [(4,), (8,)]
    assert "RocksDB" in (tmp_path / "checkpoint/clean/offsets/0").read_text()


def metric_messages(*event_times: float) -> list[dict]:
    payloads = [
        json.dumps({"outcome": "hit", "event_time": at(t).isoformat()})
        for t in event_times
    ]
    return [
        {"run_id": 1, "topic": "metrics-topic", "payload": payload}
        for payload in payloads
    ]


def test_late_event_updates_only_open_windows(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "metric_messages")
    updates_by_batch = {}

    def record_updates(windows_df, batch_id):
        updates_by_batch[batch_id] = {
            (row["window_start"] - at(0)).total_seconds(): row["ok_events"]
            for row in collect_dicts(windows_df)
        }

    stream = MetricsStream(spark, str(tmp_path), on_change=record_updates)
    for event_times in ([10, 40], [200], [15, 45, 100]):
        query = stream.start(source.deliver(metric_messages(*event_times)))
        query.awaitTermination()
        delete_last_commit(tmp_path / "checkpoint")
    assert list(updates_by_batch.values()) == [
        {-30: 1, 0: 2, 30: 1},
        {150: 1, 180: 1},
        {30: 2, 60: 1, 90: 1},
    ]
    assert [
        total
        for _, total in collect_sorted_tuples(
            stream.read(), "window_start", "total_events"
        )
    ] == [1, 2, 2, 1, 1, 1, 1]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 5


def test_local_stream_defaults_to_one_state_partition_per_core(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(PARTITIONS_SETTING)
    messages_df = FileStreamSource(session, tmp_path, "metric_messages").deliver(
        metric_messages(0)
    )
    query = MetricsStream(session, str(tmp_path)).start(messages_df)
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.get(PARTITIONS_SETTING, None) is None


def test_new_subscriber_starts_from_latest_offset(spark, tmp_path):
    topics = FileTopics(spark, f"{tmp_path}/topics")
    stream = MetricsStream(spark, f"{tmp_path}/job")
    for name, t in (("before", 0), ("after", 600)):
        topics.publish(create_df(spark, "request_messages", metric_messages(t)), name)
        stream.subscribe(topics, trigger=None).awaitTermination()
    assert collect_sorted_tuples(
        stream.read().filter("ingested_at IS NOT NULL"), "doc_id"
    ) == [
        ("2024-01-01 00:09:30_2024-01-01 00:10:30",),
        ("2024-01-01 00:10:00_2024-01-01 00:11:00",),
    ]


def test_visibility_latency_is_measured_for_every_window_update(spark, odd_dir):
    updates = sorted(
        collect_dicts(live_visibility_latency(spark, odd_dir)),
        key=lambda update: update["ingested_at"],
    )
    assert all(0 < update["wait_s"] < update["latency_s"] for update in updates)

    def get_latest_totals(rows):
        return {
            (row["run_id"], row["window_start"]): row["total_events"] for row in rows
        }

    assert get_latest_totals(updates) == get_latest_totals(
        run_batch_sql("stream_late_event_windows", odd_dir).to_pylist()
    )


def test_visibility_latency_reflects_per_window_delay(spark, tmp_path):
    stream = MetricsStream(spark, str(tmp_path), slide="60 seconds")
    now = time.time()
    arrivals = [
        {"arrived_at": datetime.fromtimestamp(now - delay, UTC)} for delay in (1000, 0)
    ]
    messages = [
        message | arrival for message, arrival in zip(metric_messages(0, 60), arrivals)
    ]
    stream.start(
        FileStreamSource(spark, tmp_path, "metric_messages").deliver(messages)
    ).awaitTermination()
    (_, delayed_latency), (_, baseline_latency) = collect_sorted_tuples(
        stream.visibility(), "window_start", "latency_s"
    )
    assert 0 < baseline_latency < time.time() - now
    assert delayed_latency - baseline_latency == pytest.approx(1000, abs=2)


def test_windows_before_the_epoch_are_kept(spark, tmp_path):
    stream = MetricsStream(spark, str(tmp_path), window="14 seconds", slide="7 seconds")
    stream.start(
        FileStreamSource(spark, tmp_path, "metric_messages").deliver(
            metric_messages(-T0 - 10)
        )
    ).awaitTermination()
    assert collect_sorted_tuples(stream.read(), "window_start", "total_events") == [
        (at(-T0 - 21), 1),
        (at(-T0 - 14), 1),
    ]


def test_window_store_initializes_schema_and_rejects_new_checkpoint(spark, tmp_path):
    store = WindowStore(spark, str(tmp_path))
    source = FileStreamSource(spark, tmp_path, "window_updates")
    store.start(source.deliver([])).awaitTermination()
    assert store.table.batch_ids() == []
    assert "doc_id" in spark.read.parquet(store.table.changes.path).columns

    store.start(source.deliver([make_window_write(1)])).awaitTermination()
    with pytest.raises(ValueError, match="new target"):
        runner.start_foreach_batch(
            source.stream(), store.table.upsert, store.table, f"{tmp_path}/other", None
        )


def test_search_index_document_id_combines_run_and_window(spark, monkeypatch):
    captured = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **options: captured.update(options) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, index: captured.update(
            index=index, rows=collect_dicts(writer._df)
        ),
    )
    SearchIndex("search.invalid").upsert(
        spark.sql("SELECT 7L AS run_id, 'a_b' AS doc_id"), 0
    )
    assert (captured["es.nodes"], captured["index"]) == (
        "search.invalid",
        "metrics-aggregated",
    )
    assert [row[captured["es.mapping.id"]] for row in captured["rows"]] == ["7_a_b"]


def test_alert_is_published_when_raised_and_updated_when_cleared(spark, tmp_path):
    alerts = BacklogAlerts(spark, str(tmp_path))
    source = FileStreamSource(spark, tmp_path, "backlog_samples")
    alerts.start(
        source.deliver(make_lag_samples(1, [19, 20, 100, 6]))
    ).awaitTermination()
    assert collect_sorted_tuples(alerts.read()) == [(1, 1, None, 100, 2)]
    alerts.start(
        source.deliver(make_lag_samples(1, [100, 5, 30], first_t=4))
    ).awaitTermination()
    assert collect_sorted_tuples(alerts.read()) == [
        (1, 1, 5, 100, 2),
        (1, 6, None, 30, 6),
    ]


def reference_alerts(samples: list[tuple[int, int]]) -> list[dict]:
    alerts = []
    for t, lag in samples:
        if not alerts or "cleared" in alerts[-1]:
            alerts += [{"raised": t, "peak": lag, "peak_at": t}] if lag >= 20 else []
        elif lag > alerts[-1]["peak"]:
            alerts[-1] |= {"peak": lag, "peak_at": t}
        elif lag <= max(1, 0.05 * alerts[-1]["peak"]):
            alerts[-1]["cleared"] = t
    return alerts


LAGS = st.lists(
    st.sampled_from([0, 1, 2, 3, 19, 20, 21, 39, 40, 60, 400, 420, 800, 8000]),
    max_size=20,
)


@settings(max_examples=1000, deadline=None)
@given(before=LAGS, stretch=LAGS, after=LAGS)
def test_pruning_samples_to_candidates_preserves_alerts(before, stretch, after):
    samples = list(enumerate(before + stretch + after))
    boundary_samples, inner_samples = (
        [samples[len(before) + index] for index in indices]
        for indices in find_alert_candidates(stretch, 20)
    )
    outer_samples = (
        samples[: len(before)] + boundary_samples + samples[len(before + stretch) :]
    )
    actual = reference_alerts(outer_samples) + reference_alerts(inner_samples)
    assert sorted(actual, key=lambda alert: alert["raised"]) == reference_alerts(
        samples
    )
