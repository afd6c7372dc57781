"""Explicit schemas for the input tables, messages and reports. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema of nullable fields from ``bases``, then ``fields``. A repeated name overrides the earlier type."""
    field_types = {
        field.name: field.dataType for base in bases for field in base
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


ZONE = build_schema(
    zone_id=STRING,
    zone_name=STRING,
    lat_min=DOUBLE,
    lat_max=DOUBLE,
    lon_min=DOUBLE,
    lon_max=DOUBLE,
    area_km2=DOUBLE,
)

BUILDING = build_schema(
    latitude=DOUBLE, longitude=DOUBLE, area_in_meters=DOUBLE, confidence=DOUBLE
)

BUILDING_LINE = build_schema(file_name=STRING, line_no=LONG, line_text=STRING)

RUN = build_schema(
    run_id=LONG,
    scenario=STRING,
    started_at=TIMESTAMP,
    dist=STRING,
    rate_per_s=DOUBLE,
    consumers=INT,
    failure_rate=DOUBLE,
    added_latency_ms=DOUBLE,
    down_at_s=DOUBLE,
    down_duration_s=DOUBLE,
    spike_factor=DOUBLE,
)

# Broker metadata for a message, excluding its key and payload.
ENVELOPE = build_schema(msg_id=LONG, run_id=LONG, topic=STRING, arrived_at=TIMESTAMP)

MESSAGE = build_schema(ENVELOPE, msg_key=STRING, payload=STRING)

# Either the service's response (status_code, body) or the reason no response was received (error, msg).
LAST_ERROR = build_schema(status_code=INT, body=STRING, error=STRING, msg=STRING)

REQUEST_FIELDS = build_schema(
    id=STRING,
    query_type=STRING,
    zone_id=STRING,
    confidence_min=DOUBLE,
    retry_count=INT,
    created_at=DOUBLE,
    zone_id_b=STRING,
    bins=INT,
    last_error=LAST_ERROR,
)

REQUEST = build_schema(ENVELOPE, REQUEST_FIELDS)

# The ten fields of a metric event as consumers report it. created_at and ts are epoch seconds.
EVENT_FIELDS = build_schema(
    id=STRING,
    consumer_id=STRING,
    tipo=STRING,
    zona=STRING,
    outcome=STRING,
    retry_count=INT,
    retried=BOOLEAN,
    latencia_ms=DOUBLE,
    created_at=DOUBLE,
    ts=DOUBLE,
)

LOGGED_EVENT = build_schema(build_schema(seq=LONG, run_id=LONG), EVENT_FIELDS)

# Maps field names in messages and files to the column names used by the operators.
API_NAMES = {
    "tipo": "query_type",
    "zona": "zone_id",
    "latencia_ms": "latency_ms",
    "total_eventos": "total_events",
    "ventanas": "windows",
}


def api_name(stored_name: str) -> str:
    """Return the column name that the operators use for a message or file field."""
    return API_NAMES.get(stored_name, stored_name)


EVENT = build_schema(**{api_name(field.name): field.dataType for field in EVENT_FIELDS})

OFFSET_SNAPSHOT = build_schema(
    run_id=LONG,
    sampled_at=TIMESTAMP,
    topic=STRING,
    partition_no=INT,
    end_offset=LONG,
    committed_offset=LONG,
    poll_error=STRING,
)

WINDOW_BOUNDS = build_schema(window_start=TIMESTAMP, window_end=TIMESTAMP)

WINDOW_METRICS = build_schema(
    total_events=LONG,
    ok_events=LONG,
    hit_events=LONG,
    miss_ok_events=LONG,
    retry_events=LONG,
    dlq_count=LONG,
    throughput_per_min=DOUBLE,
    latency_p50_ms=DOUBLE,
    latency_p95_ms=DOUBLE,
    hit_rate=DOUBLE,
    retry_rate=DOUBLE,
)

WINDOW = build_schema(build_schema(run_id=LONG), WINDOW_BOUNDS, WINDOW_METRICS)

WINDOW_UPDATE = build_schema(
    build_schema(write_seq=LONG, run_id=LONG, batch_no=LONG),
    WINDOW_BOUNDS,
    build_schema(ingested_at=STRING),
    WINDOW_METRICS,
)

BACKLOG_FIELDS = build_schema(
    t_rel=DOUBLE,
    ts=DOUBLE,
    lag_main=LONG,
    lag_retry=LONG,
    lag_dlq=LONG,
    lag_total=LONG,
    throughput_ok_per_s=DOUBLE,
    p50_ms=DOUBLE,
    p95_ms=DOUBLE,
    retry_rate_pct=DOUBLE,
    dlq_rate_pct=DOUBLE,
    recovery_rate_pct=DOUBLE,
    ok_total=LONG,
    total_eventos=LONG,
)

BACKLOG_SAMPLE = build_schema(build_schema(run_id=LONG), BACKLOG_FIELDS)

SUMMARY_METRICS = build_schema(
    windows=LONG,
    throughput_max_per_min=DOUBLE,
    throughput_avg_per_min=DOUBLE,
    p50_ms_avg=DOUBLE,
    p95_ms_max=DOUBLE,
    hit_rate_avg=DOUBLE,
    retry_rate_max=DOUBLE,
    dlq_total=LONG,
    backlog_max=DOUBLE,
    backlog_avg=DOUBLE,
    recovery_time_s=DOUBLE,
    drain_time_main_s=DOUBLE,
)
