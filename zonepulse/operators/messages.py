"""JSON encoding and decoding of requests and metric events. Malformed payloads never fail a job."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from zonepulse import schemas
from zonepulse.functions.barriers import with_optimizer_barrier
from zonepulse.functions.numbers import coalesce_zero, parse_decimal
from zonepulse.functions.requests import DEFAULT_BINS, METRICS_TOPIC, message_key
from zonepulse.functions.times import (
    from_epoch_seconds,
    format_iso_timestamp,
    parse_iso,
)
from zonepulse.operators.requests import BAD_PARAMETER, OK, UNREADABLE

BAD_TIME = "bad_time"

# query_type is serialized as "type" in request payloads.
_REQUEST_WIRE_NAMES = {
    name: "type" if name == "query_type" else name
    for name in schemas.REQUEST_FIELDS.names
}

REQUEST_PAYLOAD = schemas.build_schema(
    **{
        _REQUEST_WIRE_NAMES[field.name]: field.dataType
        for field in schemas.REQUEST_FIELDS
    }
)

EVENT_PAYLOAD = schemas.build_schema(schemas.EVENT_FIELDS, event_time=schemas.STRING)

# Maps a parameter to the column that preserves its raw JSON text from the payload.
RAW_PARAM_COLUMNS = {"confidence_min": "sent_confidence_min", "bins": "sent_bins"}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_payload(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``payload`` into ``_fields``, which is null unless the payload is exactly one complete JSON object.

    A field with a type mismatch becomes null without affecting the other fields.
    """
    # from_json ignores trailing text and parses a malformed payload as an empty object. To detect both, wrap the
    # payload in an array and append its hash as a sentinel, which is element 1 only if the payload is well formed.
    sentinel = F.xxhash64("payload").cast("string")
    wrapped = F.concat(F.lit("["), "payload", F.lit(',{"id":"'), sentinel, F.lit('"}]'))
    parsed = messages.withColumn(
        "_pair",
        with_optimizer_barrier(F.from_json(wrapped, ArrayType(schema), _STRICT_JSON)),
    )
    is_well_formed = F.get("_pair", 1)["id"] == sentinel
    return parsed.withColumn("_fields", F.when(is_well_formed, F.get("_pair", 0))).drop(
        "_pair"
    )


def _field(name: str) -> Column:
    return F.col("_fields")[name]


def encode_requests(requests: DataFrame) -> DataFrame:
    """Replace the request fields with ``msg_key`` and a JSON ``payload`` that omits null fields.

    Any ``RAW_PARAM_COLUMNS`` present are written verbatim, so invalid parameter values are preserved.
    """
    raw_cols = {
        name: column
        for name, column in RAW_PARAM_COLUMNS.items()
        if column in requests.columns
    }
    fields = [
        F.col(name).alias(wire_name)
        for name, wire_name in _REQUEST_WIRE_NAMES.items()
        if name not in raw_cols
    ]
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    if raw_cols:
        raw_members = [
            F.concat(F.lit(f'"{name}":'), column) for name, column in raw_cols.items()
        ]
        encoded_members = F.regexp_substr(payload, F.lit(r"(?s)(?<=\A\{).+(?=\}\z)"))
        payload = F.concat(
            F.lit("{"), F.concat_ws(",", encoded_members, *raw_members), F.lit("}")
        )
    encoded = requests.withColumns({"msg_key": message_key(), "payload": payload})
    return encoded.drop(*_REQUEST_WIRE_NAMES, *raw_cols.values())


def _request_columns() -> dict[str, Column]:
    return {name: _field(wire_name) for name, wire_name in _REQUEST_WIRE_NAMES.items()}


def decode_requests(messages: DataFrame) -> DataFrame:
    """Decode the payload into request columns without applying defaults or validation."""
    return (
        _parse_payload(messages, REQUEST_PAYLOAD)
        .withColumns(_request_columns())
        .drop("_fields")
    )


def _is_text(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def _try_cast_int(value: Column) -> Column:
    # Exclude booleans, since a plain cast would convert true to 1.
    return F.when(F.schema_of_variant(value) != "BOOLEAN", value.try_cast("int"))


def _raw_param_value(name: str) -> Column:
    # Parsing loses the distinction between 0 and 0.0, which the cache key must preserve.
    value = _field(name)
    raw_json = F.when(~_is_text(value), F.get_json_object("payload", f"$.{name}"))
    return F.coalesce(raw_json, F.to_json(value))


def interpret_requests(messages: DataFrame) -> DataFrame:
    """Parse request fields as the answer service does, adding ``RAW_PARAM_COLUMNS`` and an initial ``verdict``.

    Parameters may be numbers or numeric strings; other values become null. Defaults apply to missing parameters
    and to ``bins`` that is null, empty or 0. The verdict is ``bad_parameter`` if the threshold is non-numeric
    (including JSON null) or ``bins`` is a non-integer string.
    """
    variant_schema = schemas.build_schema(
        REQUEST_PAYLOAD,
        confidence_min=VariantType(),
        bins=VariantType(),
        retry_count=VariantType(),
    )
    is_parsed = F.col("_fields").isNotNull()
    threshold = _field("confidence_min")
    bins = _field("bins")
    use_default_bins = (
        bins.isNull()
        | F.to_json(bins).isin("null", '""', "[]", "{}")
        | (_try_cast_int(bins) == 0)
    )
    coerced_params = {
        "confidence_min": F.when(threshold.isNull(), 0.0).otherwise(
            parse_decimal(F.trim(threshold.try_cast("string")))
        ),
        "bins": F.when(use_default_bins, DEFAULT_BINS).otherwise(_try_cast_int(bins)),
        "retry_count": coalesce_zero(_try_cast_int(_field("retry_count"))),
    }
    has_invalid_param = F.col("confidence_min").isNull() | (
        F.col("bins").isNull() & _is_text(bins)
    )
    return (
        _parse_payload(messages, variant_schema)
        .withColumns(
            _request_columns()
            | {name: F.when(is_parsed, value) for name, value in coerced_params.items()}
        )
        .withColumns(
            {
                column: _raw_param_value(name)
                for name, column in RAW_PARAM_COLUMNS.items()
            }
        )
        .withColumn(
            "verdict",
            F.when(~is_parsed, UNREADABLE)
            .when(has_invalid_param, BAD_PARAMETER)
            .otherwise(OK),
        )
        .drop("_fields")
    )


def with_event_time(events: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Drop all-null events and derive ``event_time`` from ``ts``, falling back to ``clock`` (default: now)."""
    now = F.current_timestamp() if clock is None else F.lit(clock)
    non_empty_events = events.dropna(how="all", subset=schemas.EVENT.names)
    return non_empty_events.withColumn(
        "event_time", F.coalesce(from_epoch_seconds("ts"), now)
    )


def encode_metric_events(events: DataFrame) -> DataFrame:
    """Encode logged events as messages for the metrics topic. Requires an ``event_time`` column."""
    fields = [
        F.col(schemas.api_name(name)).alias(name) for name in schemas.EVENT_FIELDS.names
    ]
    payload = F.struct(*fields, format_iso_timestamp("event_time").alias("event_time"))
    return events.select(
        F.col("seq").alias("msg_id"),
        "run_id",
        F.lit(METRICS_TOPIC).alias("topic"),
        F.current_timestamp().alias("arrived_at"),
        message_key().alias("msg_key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"),
    )


def decode_metric_events(messages: DataFrame) -> DataFrame:
    """Decode the payload into event columns, an ``event_time`` timestamp and a ``verdict``.

    The verdict is ``unreadable`` for a malformed payload, ``bad_time`` if ``event_time`` is missing or not
    ISO-8601 (there is no fallback to ``ts``), and ``ok`` otherwise.
    """
    fields = {
        schemas.api_name(name): _field(name) for name in schemas.EVENT_FIELDS.names
    }
    verdict = (
        F.when(F.col("_fields").isNull(), UNREADABLE)
        .when(F.col("event_time").isNull(), BAD_TIME)
        .otherwise(OK)
    )
    return (
        _parse_payload(messages, EVENT_PAYLOAD)
        .withColumn(
            "event_time", with_optimizer_barrier(parse_iso(_field("event_time")))
        )
        .withColumns({"verdict": verdict, **fields})
        .drop("_fields")
    )
