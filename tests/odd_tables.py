"""Small synthetic input tables covering nulls, duplicates, ties and boundary values."""

import json
import math
import random
from datetime import datetime

from tests.rows import T0, at, make_building
from zonepulse import schemas
from zonepulse.functions.requests import REQUEST_TOPICS

# Bounding boxes that are identical, nested, touching at an edge or a corner, or far from every building.
_ZONES = (
    ("Z1", "Ñuñoa", 0.0, 0.02, 0.0, 0.02, 2.0),
    ("Z2", "Twin", 0.0, 0.02, 0.0, 0.02, 2.0),
    ("Z3", "Inner", 0.005, 0.01, 0.005, 0.01, 0.5),
    ("Z10", "Beside", 0.0, 0.02, 0.02, 0.03, 1.0),
    ("z1", "Corner", -0.01, 0.0, -0.01, 0.0, 4.0),
    ("unknown", "Empty", 50.0, 51.0, 50.0, 51.0, 9.0),
)
_COORDINATES = (-0.01, -0.0, 0.0, 0.005, 0.007, 0.01, 0.012, 0.02, 0.03, 0.036, 0.5)
_EDGE_CASE_COORDINATES = (None, math.nan, 90.0, 90.5, -180.0, math.inf)
_AREAS = (20.5, 100.25, 400.0, 0.0, -1.0, None, math.nan)
_CONFIDENCES = (
    0.0,
    -0.0,
    0.3,
    0.1 * 3,
    0.5,
    0.6,
    0.7,
    0.9,
    1.0,
    1.5,
    -0.1,
    0.42,
    None,
    math.nan,
)

# Run 1 gets half of the rows, run 9 is missing from the runs table, and runs 4 and 5 get none of these rows.
_RUN_IDS = (1, 1, 1, 2, 3, 9)
_IDS = (*(f"r{n}" for n in range(25)), *["hot"] * 10, "R1", "", None)
_TYPES = (
    *["Q1"] * 5,
    "Q2",
    "Q3",
    "Q4",
    "Q4",
    *["Q5"] * 4,
    "q1",
    "Q1 ",
    "unknown",
    "",
    None,
)
_ZONE_IDS = (*["Z1"] * 9, "Z2", "Z3", "Z10", "z1", "unknown", "Ｚ1", "*", "", None)
_OUTCOMES = (
    *["hit"] * 3,
    *["miss_ok"] * 3,
    "retry",
    "retry",
    "dlq",
    "HIT",
    "unknown",
    "",
    None,
)
_ERRORS = (
    {"status_code": 503, "body": "busy"},
    {"status_code": 400, "body": ""},
    {"error": "Timeout", "msg": "é" * 300},
    {},
    None,
)
_MALFORMED_PAYLOADS = (
    None,
    "",
    "null",
    "[]",
    "7",
    '{"id": "cut',
    '{"id": "a"} trailing',
    "[{}]",
    "{'id': 'a'}",
    "{}",
)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    requests = [_random_request(rng, msg_id) for msg_id in rng.sample(range(2000), 500)]
    requests += [
        _random_request(rng, 2000 + n) | {"run_id": 2, "arrived_at": at(240)}
        for n in range(60)
    ]
    events = [_random_event(rng, seq) for seq in rng.sample(range(2000), 500)]
    events += [
        _random_event(rng, 2000 + n)
        | {"run_id": 1 + n % 2, "outcome": "retry", "ts": T0 + 300}
        for n in range(24)
    ]
    events += [{"seq": 3000, "run_id": 1}, {"seq": 3001, "run_id": 8}]
    return {
        "zones": [dict(zip(schemas.ZONE.names, zone)) for zone in _ZONES],
        "buildings": [_random_building(rng) for _ in range(400)]
        + [make_building(0.01, 0.01, 50.0, 0.5)] * 40,
        "building_lines": [
            line
            for name in ("a.csv.gz", "ñ c+%~.csv", "")
            for line in _random_file_lines(rng, name)
        ],
        "runs": [_run(rng, run_id) for run_id in range(1, 6)],
        "requests": requests,
        "request_messages": [
            _random_request_message(rng, request) for request in requests[:250]
        ],
        "metric_events": events,
        "metric_messages": [
            _random_metric_message(rng, event) for event in events[:250]
        ],
        "offset_snapshots": [
            row for run_id in (1, 2, 7) for row in _random_polls(rng, run_id)
        ],
        "window_updates": [
            _random_window_write(rng, write_seq)
            for write_seq in rng.sample(range(900), 200)
        ],
        "backlog_samples": [
            row
            for run_id, n in ((1, 90), (2, 12), (4, 1), (7, 7))
            for row in _random_lag_samples(rng, run_id, n)
        ],
    }


def _random_seconds(rng: random.Random) -> float:
    """Return a time offset chosen to produce ties and gaps of exactly one backoff, window, deadline or TTL."""
    return (
        rng.choice((0, 0, 3600, 7200, 11400))
        + rng.choice((0, 10, 30, 60, 90))
        + rng.choice((0, 0, 0.5, -0.25))
    )


def _random_building(rng: random.Random) -> dict:
    latitude, longitude = (
        rng.choice(_COORDINATES * 5 + _EDGE_CASE_COORDINATES) for _ in range(2)
    )
    return make_building(
        latitude, longitude, rng.choice(_AREAS), rng.choice(_CONFIDENCES)
    )


def _random_file_lines(rng: random.Random, file_name: str) -> list[dict]:
    columns = rng.sample([*schemas.BUILDING.names, "outline"], 5)

    def random_line() -> str:
        values = {
            column: "" if value is None else value
            for column, value in _random_building(rng).items()
        }
        formats = ("{}",) * 6 + ('"{}"', " {} ", "n/a")
        fields = [
            (
                rng.choice(formats).format(values[name])
                if name in values
                else '"1,""2"",3"'
            )
            for name in columns
        ]
        return rng.choice(
            [",".join(fields)] * 12 + [",".join(fields[:3]), "", ",".join(columns)]
        )

    lines = [",".join(columns), *(random_line() for _ in range(40))]
    return [
        {"file_name": file_name, "line_no": n, "line_text": text}
        for n, text in enumerate(lines, start=1)
    ]


def _run(rng: random.Random, run_id: int) -> dict:
    return {
        "run_id": run_id,
        "scenario": "outage" if run_id % 2 else "steady",
        "started_at": at(rng.choice((0, 30))),
        "dist": rng.choice(("zipf", "uniform")),
        "rate_per_s": 5.0,
        "consumers": rng.choice((0, 2)),
        "failure_rate": rng.choice((0.0, 0.3)),
        "added_latency_ms": rng.choice((0.0, 50.0)),
        "down_at_s": -1.0 if run_id == 2 else 30.0,
        "down_duration_s": 30.0,
        "spike_factor": 1.0,
    }


def _random_request(rng: random.Random, msg_id: int) -> dict:
    return {
        "msg_id": msg_id,
        "run_id": rng.choice(_RUN_IDS),
        "topic": rng.choice(
            (*["queries.main"] * 8, *REQUEST_TOPICS, *REQUEST_TOPICS, "Queries.Main")
        ),
        "arrived_at": at(_random_seconds(rng)),
        "id": rng.choice(_IDS),
        "query_type": rng.choice(_TYPES),
        "zone_id": rng.choice(_ZONE_IDS),
        "confidence_min": rng.choice((0.0, 0.0, 0.0, 0.3, 0.65, 1.0, 1.5, -0.5, None)),
        "retry_count": rng.choice((0, 0, 1, 2, 5, None)),
        "created_at": rng.choice((T0 + _random_seconds(rng), 0.0, None)),
        "zone_id_b": rng.choice(_ZONE_IDS),
        "bins": rng.choice((5, 5, 10, 1, 100, 0, -1, None)),
        "last_error": rng.choice(_ERRORS),
    }


def _random_request_message(rng: random.Random, request: dict) -> dict:
    fields = {
        "type" if name == "query_type" else name: request[name]
        for name in schemas.REQUEST_FIELDS.names
    }
    mistyped_values = {
        "confidence_min": ("0.5", "high", 1),
        "bins": ("7", "", "many"),
        "retry_count": ("2",),
    }
    fields |= {
        name: rng.choice(values)
        for name, values in mistyped_values.items()
        if rng.random() < 0.15
    }
    return request | {"msg_key": request["id"], "payload": _random_payload(rng, fields)}


def _random_payload(rng: random.Random, fields: dict) -> str | None:
    items = [
        item
        for item in (fields | {"extra": {"id": "nested", "ts": [1]}}).items()
        if rng.random() < 0.95
    ]
    return (
        json.dumps(dict(rng.sample(items, len(items))))
        if rng.random() < 0.85
        else rng.choice(_MALFORMED_PAYLOADS)
    )


def _random_event(rng: random.Random, seq: int) -> dict:
    ts = T0 + _random_seconds(rng)
    return {
        "seq": seq,
        "run_id": rng.choice(_RUN_IDS),
        "id": rng.choice(_IDS),
        "consumer_id": rng.choice(("c1", "c2", "retry-1", "unknown", None)),
        "tipo": rng.choice(_TYPES),
        "zona": rng.choice(_ZONE_IDS),
        "outcome": rng.choice(_OUTCOMES),
        "retry_count": rng.choice((0, 0, 1, 3, None)),
        "retried": rng.choice((False, False, True, None)),
        "latencia_ms": rng.choice(
            (rng.randrange(1, 9000) / 4, rng.randrange(1, 90) / 4, 2.0, 0.0, -3.0, None)
        ),
        "created_at": rng.choice((ts, ts - 0.5, ts - 10, ts - 30, ts + 1, 0.0, None)),
        "ts": rng.choice((*[ts] * 10, 0.0, None)),
    }


def _random_timestamp_string(rng: random.Random, timestamp: datetime) -> str | None:
    naive_iso = timestamp.replace(tzinfo=None).isoformat()
    return rng.choice(
        (
            *[f"{naive_iso}+00:00"] * 5,
            f"{naive_iso}Z",
            f"{naive_iso}+00:01",
            naive_iso,
            f"{naive_iso} or so",
            "soon",
            None,
        )
    )


def _random_metric_message(rng: random.Random, event: dict) -> dict:
    seconds = _random_seconds(rng)
    fields = {name: event[name] for name in schemas.EVENT_FIELDS.names} | {
        "event_time": _random_timestamp_string(rng, at(seconds))
    }
    mistyped_values = {
        "latencia_ms": ("9.5", "NaN", 7, [1]),
        "retried": ("true", 1),
        "retry_count": ("1", {"n": 1}),
    }
    fields |= {
        name: rng.choice(values)
        for name, values in mistyped_values.items()
        if rng.random() < 0.1
    }
    arrived_at = at(seconds + rng.choice((1, 1, 1, 4000)))
    return event | {
        "msg_id": event["seq"],
        "arrived_at": arrived_at,
        "payload": _random_payload(rng, fields),
    }


def _random_polls(rng: random.Random, run_id: int) -> list[dict]:
    rows = []
    for step, seconds in enumerate(sorted({_random_seconds(rng) for _ in range(40)})):
        for topic in rng.sample((*REQUEST_TOPICS, "other"), 3):
            poll = {"run_id": run_id, "sampled_at": at(seconds), "topic": topic}
            if rng.random() < 0.15:
                rows.append(poll | {"poll_error": rng.choice(("timed out", "", None))})
            for partition_no in range(rng.choice((0, 2, 2, 2))):
                end_offset = rng.choice((step, 3 * step, 3 * step, 9 * step, None))
                committed_offset = rng.choice((*[step // 8 * 20] * 4, 999, None))
                rows.append(
                    poll
                    | {
                        "partition_no": partition_no,
                        "end_offset": end_offset,
                        "committed_offset": committed_offset,
                    }
                )
    return rows


def _random_window_write(rng: random.Random, write_seq: int) -> dict:
    start_s = 30 * rng.choice((*range(-2, 9), 12, 59, 60, 61, 68))
    metadata = {
        "write_seq": write_seq,
        "run_id": rng.choice(_RUN_IDS),
        "batch_no": rng.randrange(5),
        "window_start": at(start_s),
        "window_end": at(start_s + 60),
        "ingested_at": _random_timestamp_string(
            rng, at(start_s + rng.choice((0, 30, 60, 71.5)))
        ),
    }
    values_by_type = {
        schemas.LONG: (0, 1, 7, None),
        schemas.DOUBLE: (0.0, 0.1, 0.1, 0.3719, 0.8123, None),
    }
    return metadata | {
        field.name: rng.choice(values_by_type[field.dataType])
        for field in schemas.WINDOW_METRICS
    }


def _random_lag_samples(
    rng: random.Random, run_id: int, num_samples: int
) -> list[dict]:
    rows = []
    for n in range(num_samples):
        main_lag = rng.choice((0, 1, 2, 5, 6, 19, 20, 40, 100, 100, 400))
        retry_lag = rng.choice((0, 0, 3))
        lags = {
            "lag_main": main_lag,
            "lag_retry": retry_lag,
            "lag_total": main_lag + retry_lag,
        }
        metadata = {"run_id": run_id, "t_rel": n * 25.25, "ts": T0 + n * 25.25}
        rows.append(dict.fromkeys(schemas.BACKLOG_SAMPLE.names, 0) | metadata | lags)
    return rows
