"""Tests for JSON serialization of requests and events, and for topic I/O. Malformed payloads are synthetic."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    at,
    collect_by_key,
    collect_dicts,
    make_event,
    create_df,
    make_request,
    collect_sorted_tuples,
)
from zonepulse import schemas
from zonepulse.cli import build_parser
from zonepulse.cli.inputs import Inputs
from zonepulse.functions.times import parse_iso, parse_iso_leniently
from zonepulse.jobs.metrics import DecodedMessages
from zonepulse.jobs.requests import publish_requests
from zonepulse.operators import messages
from zonepulse.plans.requests import request_publish_job
from zonepulse.sources.topics import FileTopics, KafkaTopics, open_topics


def create_messages_df(spark, payloads):
    rows = [
        {"msg_id": n, "run_id": 1, "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    return create_df(spark, "request_messages", rows)


def test_published_requests_round_trip(spark, tmp_path):
    requests_df = create_df(
        spark,
        "requests",
        [
            *generate_edge_case_tables()["requests"],
            make_request(9000, id='"\\\n 😀', created_at=0.1 + 0.2),
        ],
    )
    topics = FileTopics(spark, str(tmp_path))
    for _ in range(2):
        publish_requests(requests_df, topics, "same-delivery")
    decoded_df = messages.decode_requests(topics.read()).select(requests_df.columns)
    assert collect_by_key(decoded_df, "msg_id") == collect_by_key(requests_df, "msg_id")


def test_payload_omits_null_fields(spark, odd_dir):
    published = collect_by_key(request_publish_job(spark, odd_dir), "msg_id")
    for row in generate_edge_case_tables()["requests"]:
        fields = {
            "type" if name == "query_type" else name: row[name]
            for name in schemas.REQUEST_FIELDS.names
        }
        expected = {name: value for name, value in fields.items() if value is not None}
        message = published.pop(row["msg_id"])
        assert json.loads(message["payload"]) == expected
        assert message["field_names"] == ",".join(sorted(expected))
        assert (message["topic"], message["msg_key"]) == (
            row["topic"],
            row["id"] or None,
        )
    assert not published


def test_parameter_parsing_matches_service(spark):
    cases = {
        "{}": ("ok", 0.0, 5, 0),
        '{"confidence_min": " 0.5", "bins": "7", "retry_count": "2"}': (
            "ok",
            0.5,
            7,
            2,
        ),
        '{"confidence_min": 1e-7, "bins": null, "retry_count": null}': (
            "ok",
            1e-7,
            5,
            0,
        ),
        '{"confidence_min": 1, "bins": ""}': ("ok", 1.0, 5, 0),
        '{"confidence_min": null, "bins": 0}': ("bad_parameter", None, 5, 0),
        '{"confidence_min": [0.5]}': ("bad_parameter", None, 5, 0),
        '{"bins": "2.5"}': ("bad_parameter", 0.0, None, 0),
        '{"bins": true, "retry_count": true}': ("ok", 0.0, None, 0),
        '{"bins": []}': ("ok", 0.0, 5, 0),
        '{"bins": {}}': ("ok", 0.0, 5, 0),
        '{"bins": [3]}': ("ok", 0.0, None, 0),
        '{"bins": 3': ("unreadable", None, None, None),
        '{"bins": 3}{}': ("unreadable", None, None, None),
        '{"bins": 3},null]': ("unreadable", None, None, None),
    }
    parsed_df = messages.interpret_requests(create_messages_df(spark, cases))
    actual = collect_sorted_tuples(
        parsed_df, "payload", "verdict", "confidence_min", "bins", "retry_count"
    )
    assert {payload: tuple(fields) for payload, *fields in actual} == cases


def test_type_mismatches_become_null_and_invalid_messages_are_quarantined(
    spark, tmp_path
):
    payloads = [
        '{"latencia_ms": {"ts": 1}, "retried": 1, "ts": 5, "zona": "Z1", "event_time": "2024-01-01T01:00:00+01:00"}',
        '{"ts": 5, "event_time": "2024-01-01"}',
        '{"ts": 5, "event_time": "2024-01-01T00:00:00Z"',
    ]
    decoded = DecodedMessages(spark, str(tmp_path))
    decoded.load(create_messages_df(spark, payloads))
    fields = ("latency_ms", "retried", "ts", "zone_id", "event_time")
    assert collect_sorted_tuples(decoded.events(), *fields) == [
        (None, None, 5.0, "Z1", at(0))
    ]
    assert collect_by_key(decoded.rejected(), "verdict", "payload") == {
        "bad_time": payloads[1],
        "unreadable": payloads[2],
    }


def test_timestamp_parsing_is_independent_of_session_time_zone(either_spark):
    cases = {
        "2024-01-01T00:00:01.5": (at(1.5), at(1.5)),
        "2023-12-31T21:00:01.000001-03:00": (at(1.000001), at(1.000001)),
        "2024-01-01T01:01+0100": (at(60), at(60)),
        "2024-01-01T00:00:01.5 or so": (None, at(1)),
        "2024-01-01T00:01": (at(60), at(60)),
        "2024-01-01T00:00:02": (at(2), at(2)),
        "2024-01-01T02:00:01,25+02": (at(1.25), at(1.25)),
        "20240101T000003Z": (at(3), at(3)),
        "20231231T210001,5-0300": (at(1.5), at(1.5)),
        "20240101T0001": (at(60), at(60)),
        "20240101T00:00:03Z": (None, None),
        "2024-01-01T00:00:01,Z": (None, at(1)),
        "20240230T000000Z": (None, None),
        "2024-02-30T00:00:00Z": (None, None),
        "2024": (None, None),
        "now": (None, None),
    }
    raw_df = create_messages_df(either_spark, cases)
    parsed_df = raw_df.select(
        "payload",
        parse_iso("payload").alias("a"),
        parse_iso_leniently("payload").alias("b"),
    )
    assert {
        text: tuple(timestamps)
        for text, *timestamps in collect_sorted_tuples(parsed_df)
    } == cases


def test_missing_event_time_defaults_to_clock_and_empty_events_are_dropped(
    either_spark,
):
    events = [
        make_event(1, 0.25),
        make_event(2, ts=0.0),
        make_event(3, ts=None, id=""),
        {"seq": 4, "run_id": 1},
    ]
    timestamped_df = messages.with_event_time(
        create_df(either_spark, "metric_events", events), clock=at(60)
    )
    published = collect_sorted_tuples(
        messages.encode_metric_events(timestamped_df), "msg_id", "msg_key", "payload"
    )
    assert [
        (key, json.loads(payload)["event_time"]) for _, key, payload in published
    ] == [
        ("r1", "2024-01-01T00:00:00.25+00:00"),
        ("r2", "1970-01-01T00:00:00+00:00"),
        (None, "2024-01-01T00:01:00+00:00"),
    ]


def test_kafka_records_store_envelope_in_headers(spark):
    kafka = open_topics(spark, "kafka://broker.invalid:9092", run_id=7)
    assert isinstance(kafka, KafkaTopics)
    encoded_df = messages.encode_requests(
        create_df(spark, "requests", [make_request(42, 5, run_id=3)])
    )
    broker_columns = {
        "partition": F.lit(2),
        "offset": F.lit(1).cast("long"),
        "timestamp": F.lit(at(5)),
    }
    records = kafka.to_records(encoded_df).withColumns(broker_columns)
    assert collect_dicts(
        kafka.from_records(records).select(encoded_df.columns)
    ) == collect_dicts(encoded_df)

    without_headers = records.withColumn("headers", F.slice("headers", 1, 0))
    assert collect_sorted_tuples(
        kafka.from_records(without_headers), "msg_id", "run_id"
    ) == [(65538, 7)]


@pytest.mark.parametrize(
    ("topic", "fails_on_loss"), [("queries.main", "true"), ("metrics-topic", "false")]
)
def test_kafka_fails_on_data_loss_for_requests_but_not_metrics(
    spark, monkeypatch, topic, fails_on_loss
):
    captured_options = {}
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda reader, **options: captured_options.update(options) or reader,
    )
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda reader, **options: captured_options.update(options),
    )
    monkeypatch.setattr(KafkaTopics, "from_records", lambda topics, records: None)
    options = "--topics kafka://broker.invalid:9092 --topic-option kafka.client.id=a=b --messages-per-trigger 500"
    Inputs(
        build_parser().parse_args(f"consume --target unused {options}".split())
    ).topics().subscribe(topic)
    assert (captured_options["subscribe"], captured_options["failOnDataLoss"]) == (
        topic,
        fails_on_loss,
    )
    assert (
        captured_options["kafka.client.id"],
        captured_options["maxOffsetsPerTrigger"],
    ) == ("a=b", "500")


def test_file_topics_respect_messages_per_trigger_and_preserve_order(spark, tmp_path):
    topics = open_topics(spark, f"{tmp_path}/topics", messages_per_trigger=2)
    batches = []
    publish_requests(
        create_df(spark, "requests", [make_request(n, -n) for n in range(7)]),
        topics,
        "all",
    )
    writer = topics.subscribe("queries.main").writeStream.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    writer = writer.foreachBatch(
        lambda batch, _: batches.append(
            [msg_id for (msg_id,) in collect_sorted_tuples(batch, "msg_id")]
        )
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert max(map(len, batches)) == 2
    assert [msg_id for batch in reversed(batches) for msg_id in batch] == list(range(7))


def test_starting_from_latest_requires_checkpoint(spark, tmp_path):
    with pytest.raises(ValueError, match="checkpoint"):
        FileTopics(spark, str(tmp_path)).subscribe("queries.main", starting="latest")
