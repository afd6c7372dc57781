"""Tests for the request consumers across batches and restarts. Malformed payloads and service errors are synthetic."""

import json
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    T0,
    FileStreamSource,
    at,
    make_building,
    collect_by_key,
    delete_last_commit,
    create_df,
    make_request,
    collect_sorted_tuples,
)
from zonepulse.functions.times import to_micros
from zonepulse.operators.request_flow import (
    ConsumerSettings,
    logged_service_errors,
    with_served_answers,
)
from zonepulse.plans import get_equivalent_sql
from zonepulse.plans import requests as queries
from zonepulse.sources.event_log import EventLog
from zonepulse.sources.tables import read_tables, create_zone_table
from zonepulse.sources.topics import FileTopics
from zonepulse.streaming.consumer import RequestConsumer, RetryConsumer
from zonepulse.streaming.topic_consumers import TopicConsumers

pytestmark = pytest.mark.side_by_side

RETRY = {"topic": "queries.retry", "retry_count": 1}


def create_buildings_and_zones(spark):
    return create_df(
        spark, "buildings", [make_building(-33.425, -70.61, 10, 0.5)]
    ), create_zone_table(spark)


def consume_with_restarts(
    spark, base_dir: Path, batches: list[list[dict]], inputs=None, **options
) -> RequestConsumer:
    """Restart the consumer for each batch, forcing a replay of the previous batch, then flush."""
    source = FileStreamSource(spark, base_dir, "requests")
    target = base_dir / "consumer"
    for batch in batches:
        consumer = RequestConsumer(
            *(inputs or create_buildings_and_zones(spark)), str(target), **options
        )
        consumer.start(source.deliver(batch)).awaitTermination()
        delete_last_commit(target / "checkpoint")
    consumer.flush()
    return consumer


def split_main_topic(table: str, num_batches: int) -> list[list[dict]]:
    rows = [
        row
        for row in generate_edge_case_tables()[table]
        if row["topic"] == "queries.main"
    ]
    rows.sort(key=lambda row: (row["arrived_at"], row["msg_id"]))
    return [
        rows[len(rows) * n // num_batches : len(rows) * (n + 1) // num_batches]
        for n in range(num_batches)
    ]


def read_payloads(topics: FileTopics, topic: str) -> list[dict]:
    return [
        json.loads(payload)
        for _, _, payload in collect_sorted_tuples(
            topics.read(topic), "msg_id", "attempt", "payload"
        )
    ]


def test_invalid_request_is_retried_then_sent_to_dlq(spark, tmp_path):
    consumer = consume_with_restarts(spark, tmp_path, [[make_request(1, zone_id="Z9")]])
    attempts = collect_sorted_tuples(
        consumer.attempts(), "attempt", "attempted_at", "outcome"
    )
    assert attempts == [(1, at(0), "retry"), (2, at(0.5), "retry"), (3, at(1), "dlq")]
    assert collect_sorted_tuples(
        consumer.events.read(), "retry_count", "consumer_id"
    ) == [(1, "c1"), (2, "retry-1"), (3, "retry-1")]
    ((key, payload),) = collect_sorted_tuples(
        consumer.topics.read("queries.dlq"), "msg_key", "payload"
    )
    assert key == "r1"
    assert json.loads(payload)["last_error"] == {
        "status_code": 400,
        "body": '{"error":"unknown zone: Z9"}',
    }


def test_cache_survives_restart_and_batch_replay_is_idempotent(spark, tmp_path):
    batches = [
        [
            make_request(1, 0),
            make_request(2, 0, zone_id="Z5"),
            make_request(3, 0, query_type="Q9"),
        ],
        [
            make_request(4, 59, zone_id="Z5"),
            make_request(5, 59),
            make_request(6, 60),
            make_request(7, 61),
        ],
    ]
    options = {"settings": ConsumerSettings(ttl_s=60), "follow_retries": False}
    consumer = consume_with_restarts(spark, tmp_path, batches, **options)

    outcomes = [
        outcome
        for _, outcome in collect_sorted_tuples(
            consumer.events.read(), "seq", "outcome"
        )
    ]
    assert outcomes == ["miss_ok", "miss_ok", "retry", "hit", "hit", "miss_ok", "hit"]
    assert consumer.attempts().count() == 7
    assert consumer.topics.read().count() == 1
    assert collect_sorted_tuples(
        consumer.answers.read(), "cache_key", "n", "written_at"
    ) == [
        ('["Q1","Z1","0.0",null,null]', 1, at(0)),
        ('["Q1","Z1","0.0",null,null]', 1, at(60)),
        ('["Q1","Z5","0.0",null,null]', 0, at(0)),
    ]


def test_logged_retries_are_delayed_and_only_retry_topic_is_reported(spark, tmp_path):
    batches = [
        [make_request(1, 0, **RETRY), make_request(2, 0, zone_id="Z" * 300, **RETRY)],
        [make_request(3, 0.2)],
    ]
    batches[1] += [
        make_request(4, 0.3, zone_id="Z9"),
        make_request(5, 0.4, query_type="Q2", **RETRY),
    ]
    consumer = consume_with_restarts(
        spark, tmp_path, batches, follow_retries=False, reported=["queries.retry"]
    )

    assert collect_by_key(consumer.attempts(), "msg_id", "source_msg_id") == {
        1: 3,
        2: None,
        3: 3,
        4: None,
        5: 5,
    }
    cached_answers = collect_sorted_tuples(
        consumer.answers.read(), "msg_id", "written_at", "total_area"
    )
    assert cached_answers == [(3, at(0.2), None), (5, at(0.9), 10)]
    events = collect_sorted_tuples(
        consumer.events.read(), "id", "outcome", "consumer_id"
    )
    assert events == [
        ("r1", "hit", "retry-1"),
        ("r2", "retry", "retry-1"),
        ("r5", "miss_ok", "retry-1"),
    ]
    (payload,) = read_payloads(consumer.topics, "queries.retry")
    assert (
        payload["id"],
        payload["retry_count"],
        len(payload["last_error"]["body"]),
    ) == ("r2", 2, 200)


def test_interrupted_flush_completes_on_retry(spark, tmp_path, monkeypatch):
    consumer = RequestConsumer(
        *create_buildings_and_zones(spark), str(tmp_path / "consumer")
    )
    consumer.start(
        FileStreamSource(spark, tmp_path, "requests").deliver(
            [make_request(1, zone_id="Z9")]
        )
    ).awaitTermination()
    assert collect_sorted_tuples(consumer.attempts(), "attempt") == [(1,)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(EventLog, "append", lambda *args: 1 / 0)
        consumer.flush()
    consumer.flush()
    assert (consumer.events.read().count(), consumer.topics.read().count()) == (3, 3)


@pytest.mark.parametrize("parts", [2, 5])
def test_attempts_with_service_errors_are_independent_of_batching(
    spark, tmp_path, odd_dir, parts
):
    requests_df, *inputs = read_tables(spark, odd_dir, "requests", "buildings", "zones")
    batches = split_main_topic("requests", parts)
    errors = logged_service_errors(requests_df)
    consumer = consume_with_restarts(
        spark, tmp_path, batches, inputs, service_errors=errors
    )

    expected = run_sql(
        get_equivalent_sql(queries.route_failures_job), odd_dir
    ).drop_columns("histogram")
    actual_df = with_served_answers(consumer.attempts(), consumer.answers.read())
    assert_same_rows(actual_df.select(expected.column_names).toArrow(), expected)
    timestamps = collect_by_key(consumer.events.scan(), "seq", "ts")
    assert len(timestamps) == len(expected) and list(timestamps.values()) == sorted(
        timestamps.values()
    )


def test_batch_attempts_match_streaming_attempts(either_spark, odd_dir):
    expected = run_sql(get_equivalent_sql(queries.route_failures_job), odd_dir)
    assert_same_rows(
        queries.process_requests(either_spark, odd_dir).toArrow(), expected
    )


def test_retry_is_processed_after_main_consumer_passes_its_due_time(spark, tmp_path):
    consumer = RetryConsumer(
        *create_buildings_and_zones(spark),
        str(tmp_path / "consumer"),
        follow_retries=False,
    )
    consumer.start(
        FileStreamSource(spark, tmp_path, "requests").deliver(
            [make_request(1, zone_id="Z9", **RETRY)]
        )
    ).awaitTermination()
    for watermark_s, expected_attempts in ((0.5, 0), (0.6, 1)):
        consumer.answers.mark_complete(to_micros(T0 + watermark_s))
        consumer.flush(force=False)
        assert consumer.attempts().count() == expected_attempts


def test_separate_consumers_are_independent_of_batching(spark, tmp_path, odd_dir):
    inputs = read_tables(spark, odd_dir, "buildings", "zones")
    topics = FileTopics(spark, f"{tmp_path}/topics")
    for batch_id, batch in enumerate(split_main_topic("request_messages", 2)):
        topics.publish(create_df(spark, "request_messages", batch), str(batch_id))
        for mode in ("main", "retry"):
            (query,) = TopicConsumers(*inputs, topics, str(tmp_path), mode).start()
            query.awaitTermination()
            delete_last_commit(tmp_path / mode / "checkpoint")
    consumers = TopicConsumers(*inputs, topics, str(tmp_path))
    consumers.drain()

    expected = run_sql(get_equivalent_sql(queries.topic_consumers_job), odd_dir)
    assert_same_rows(consumers.outcomes().toArrow(), expected)
    assert len(collect_by_key(consumers.events(), "seq")) == sum(
        expected["attempts"].to_pylist()
    )


def test_every_raw_message_has_an_outcome_and_parameters_are_preserved(spark, tmp_path):
    expected_by_suffix = {
        ',"confidence_min":0.0}': ("miss_ok", 1, None),
        ',"confidence_min":"0.0"}': ("hit", 1, None),
        ',"confidence_min":0}': ("miss_ok", 1, None),
        ',"confidence_min":"high"}': ("dlq", 3, 500),
        ',"confidence_min":null}': ("hit", 2, 500),
        "}": ("miss_ok", 1, None),
        ",": ("unreadable", 0, None),
    }
    messages = [
        make_request(n, n / 10, payload='{"type":"Q1","zone_id":"Z1"' + suffix)
        for n, suffix in enumerate(expected_by_suffix)
    ]
    topics = FileTopics(spark, f"{tmp_path}/topics")
    topics.publish(create_df(spark, "request_messages", messages), "raw")
    consumers = TopicConsumers(
        *create_buildings_and_zones(spark), topics, str(tmp_path)
    )
    consumers.drain()

    assert [row[2:5] for row in collect_sorted_tuples(consumers.outcomes())] == list(
        expected_by_suffix.values()
    )
    assert collect_sorted_tuples(consumers.main.unreadable.read(), "payload") == [
        (messages[-1]["payload"],)
    ]
    assert [
        retry["confidence_min"] for retry in read_payloads(topics, "queries.retry")
    ] == ["high", "high", None]
    (dlq_payload,) = read_payloads(topics, "queries.dlq")
    assert (
        dlq_payload["confidence_min"],
        dlq_payload["retry_count"],
        dlq_payload["last_error"]["status_code"],
    ) == ("high", 3, 500)
