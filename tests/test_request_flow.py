"""Tests for cache keys, TTL expiry, retries and the dead-letter queue (DLQ)."""

import json

import pytest

from tests.comparison import physical_plan
from tests.rows import (
    at,
    make_building,
    collect_by_key,
    make_event,
    create_df,
    make_request,
    collect_sorted_tuples,
)
from zonepulse import schemas
from zonepulse.jobs.requests import replay_dead_letters
from zonepulse.operators.cache import label_repeats
from zonepulse.operators.request_flow import (
    ConsumerSettings,
    attempt_once,
    process_requests,
)
from zonepulse.operators.requests import request_keys
from zonepulse.sources.tables import create_zone_table
from zonepulse.sources.topics import FileTopics

HISTOGRAM_REQUESTS = [
    make_request(n, n, query_type="Q5", bins=5, confidence_min=threshold)
    for n, threshold in enumerate((0, 0.9))
]


def outcomes(attempts_df) -> list[str]:
    return [
        outcome
        for _, outcome in collect_sorted_tuples(attempts_df, "msg_id", "outcome")
    ]


def test_cache_key_format(spark):
    requests = [
        *HISTOGRAM_REQUESTS,
        make_request(2, query_type="Q4", zone_id_b="Z2", confidence_min=0.5),
        make_request(3, confidence_min=None),
        make_request(4, query_type=None),
    ]
    assert collect_sorted_tuples(
        request_keys(create_df(spark, "requests", requests)),
        "msg_id",
        "request_key",
        "result_key",
    ) == [
        (0, "confidence_dist:Z1:bins=5", "confidence_dist:Z1:bins=5:conf=0.0"),
        (1, "confidence_dist:Z1:bins=5", "confidence_dist:Z1:bins=5:conf=0.9"),
        (2, "compare:density:Z1:Z2:conf=0.5", "compare:density:Z1:Z2:conf=0.5"),
        (3, "count:Z1:conf=None", "count:Z1:conf=None"),
        (4, "unknown:Z1:None", "unknown:Z1:None"),
    ]


def test_cache_hits_do_not_extend_ttl(spark):
    requests_df = create_df(
        spark, "requests", [make_request(t, t) for t in (10, 40, 65, 75, 130, 135)]
    )
    assert outcomes(label_repeats(requests_df, ttl_s=60)) == [
        "miss_ok",
        "hit",
        "hit",
        "miss_ok",
        "hit",
        "miss_ok",
    ]


def test_labelling_shuffles_and_sorts_once(spark):
    plan = physical_plan(
        label_repeats(create_df(spark, "requests", HISTOGRAM_REQUESTS))
    )
    assert (plan.count(") Exchange"), plan.count(") Sort")) == (1, 1)


@pytest.mark.parametrize(("strict", "second"), [(False, "hit"), (True, "miss_ok")])
def test_strict_keys_distinguish_histogram_thresholds(spark, strict, second):
    assert outcomes(
        label_repeats(create_df(spark, "requests", HISTOGRAM_REQUESTS), strict=strict)
    ) == ["miss_ok", second]


def test_failures_are_not_cached_and_cache_hits_ignore_service_errors(spark):
    timeout_error = {"error": "Timeout", "msg": "x" * 300}
    requests = [
        make_request(1, 0, service_error=timeout_error),
        make_request(2, 1, service_error=timeout_error, retry_count=2),
        make_request(3, 2, id="r1", topic="queries.retry", retry_count=1),
        make_request(4, 2.5, service_error=timeout_error),
        make_request(5, 62.5, service_error=timeout_error),
    ]
    requests_df = create_df(
        spark,
        schemas.build_schema(schemas.REQUEST, service_error=schemas.LAST_ERROR),
        requests,
    )
    attempts_df = attempt_once(
        requests_df, create_zone_table(spark), ConsumerSettings(ttl_s=60)
    )
    assert collect_sorted_tuples(
        attempts_df,
        "msg_id",
        "outcome",
        "retry_count",
        "retried",
        "next_topic",
        "last_error.msg",
    ) == [
        (1, "retry", 1, True, "queries.retry", "x" * 200),
        (2, "dlq", 3, True, "queries.dlq", "x" * 200),
        (3, "miss_ok", 1, True, None, None),
        (4, "hit", 0, False, None, None),
        (5, "retry", 1, True, "queries.retry", "x" * 200),
    ]


@pytest.mark.parametrize(
    "setting", [{"ttl_s": 0}, {"max_attempts": 0}, {"backoff_ms": -1}, {"ttl_s": 0.5}]
)
def test_rejects_invalid_consumer_settings(setting):
    with pytest.raises(ValueError):
        ConsumerSettings(**setting)


def run_request_flow(spark, requests: list[dict]):
    buildings_df = create_df(
        spark,
        "buildings",
        [make_building(-33.425, -70.61, 10, confidence) for confidence in (0.5, 0.95)],
    )
    requests_df = create_df(
        spark,
        schemas.build_schema(schemas.REQUEST, service_error=schemas.LAST_ERROR),
        requests,
    )
    return process_requests(
        requests_df, buildings_df, create_zone_table(spark), ConsumerSettings(ttl_s=60)
    )


def test_valid_request_succeeds_on_retry_and_hit_returns_cached_result(spark):
    attempts_df = run_request_flow(
        spark,
        [
            HISTOGRAM_REQUESTS[0] | {"service_error": {"status_code": 503}},
            HISTOGRAM_REQUESTS[1],
        ],
    )
    assert collect_sorted_tuples(
        attempts_df, "msg_id", "attempted_at", "outcome", "retried", "histogram.count"
    ) == [
        (0, at(0), "retry", True, None),
        (0, at(0.5), "miss_ok", True, [0, 0, 1, 0, 1]),
        (1, at(1), "hit", False, [0, 0, 1, 0, 1]),
    ]


def test_hit_just_before_expiry_does_not_repopulate_cache(either_spark):
    failure = {"service_error": {"status_code": 503}}
    fields_by_time = {
        0: {},
        1: {},
        2: {},
        3: {},
        59.75: failure,
        59.875: failure,
        61: {},
        120.75: failure,
        121: failure,
        121.75: {},
    }
    attempts_df = run_request_flow(
        either_spark,
        [
            make_request(n, t, **fields)
            for n, (t, fields) in enumerate(fields_by_time.items())
        ],
    )
    source_ids = [
        source_id
        for _, _, source_id in collect_sorted_tuples(
            attempts_df, "msg_id", "attempt", "source_msg_id"
        )
    ]
    assert source_ids == [0, 0, 0, 0, 0, 0, 6, 6, None, 8, 8]


def test_replays_valid_unanswered_dlq_messages_once(spark, tmp_path):
    dlq_fields = {
        "topic": "queries.dlq",
        "retry_count": 3,
        "last_error": {"status_code": 503},
    }
    dlq_messages = [
        make_request(1, **dlq_fields),
        make_request(2, **dlq_fields),
        make_request(3, zone_id="Z9", **dlq_fields),
        make_request(4, id="", **dlq_fields),
    ]
    events_df = create_df(
        spark,
        "metric_events",
        [make_event(1, id="r2"), make_event(2, id="r1", run_id=2)],
    )
    topics = FileTopics(spark, f"{tmp_path}/topics")
    for new_messages in (
        [],
        [make_request(5, id="r1", **dlq_fields), make_request(6, **dlq_fields)],
    ):
        requests_df = create_df(spark, "requests", dlq_messages + new_messages)
        replay_dead_letters(
            requests_df,
            events_df,
            create_zone_table(spark),
            topics,
            f"{tmp_path}/ledger",
        )

    replayed = collect_by_key(topics.read("queries.main"), "msg_key", "payload")
    assert replayed.keys() == {"r1", "r6"}
    assert json.loads(replayed["r1"])["retry_count"] == 0
    assert "last_error" not in replayed["r1"]
