"""Request defaults, validation and keys. Invalid requests are flagged with a verdict instead of raising errors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.numbers import coalesce_zero
from zonepulse.functions.requests import (
    COMPARISON,
    HISTOGRAM,
    MAIN_TOPIC,
    QUERY_TYPES,
    RETRY_TOPIC,
    effective_bins,
    effective_threshold,
    on_topic,
    request_key,
    result_key,
    query_type_is,
)
from zonepulse.operators.zones import with_known_zone_flags

# Validation verdicts, in order of precedence. The first two apply only to raw messages.
UNREADABLE = "unreadable"
BAD_PARAMETER = "bad_parameter"
BAD_ZONE = "bad_zone"
BAD_ZONE_B = "bad_zone_b"
BAD_BINS = "bad_bins"
BAD_TYPE = "bad_type"
OK = "ok"

# Status codes of the answer service.
STATUS_OK = 200
STATUS_REJECTED = 400
STATUS_FAILED = 500


def is_valid() -> Column:
    """Return whether a request or decoded message passed validation."""
    return F.col("verdict") == OK


def merge_requests(main_requests: DataFrame, retry_requests: DataFrame) -> DataFrame:
    """Union the main and retry streams, tagging each row with its source ``topic``."""
    return main_requests.withColumn("topic", F.lit(MAIN_TOPIC)).unionByName(
        retry_requests.withColumn("topic", F.lit(RETRY_TOPIC)), allowMissingColumns=True
    )


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults: a threshold of 0, five histogram bins and a retry count of 0."""
    return requests.withColumns(
        {
            "confidence_min": effective_threshold(),
            "bins": effective_bins(),
            "retry_count": coalesce_zero("retry_count"),
        }
    )


def validate_requests(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a validation ``verdict`` and the ``status`` and ``error`` message the service would return.

    Strings must match exactly, and thresholds outside [0, 1] are allowed. An existing non-``ok`` ``verdict``
    from decoding is preserved. Unreadable messages never reach the service, so their status is
    null.
    """
    input_verdict = F.col("verdict") if "verdict" in requests.columns else F.lit(OK)
    verdict = (
        F.when(input_verdict != OK, input_verdict)
        .when(~F.col("_zone_known"), BAD_ZONE)
        .when(query_type_is(COMPARISON) & ~F.col("_zone_b_known"), BAD_ZONE_B)
        .when(query_type_is(HISTOGRAM) & (F.col("bins") < 0), BAD_BINS)
        .when(~query_type_is(*QUERY_TYPES), BAD_TYPE)
        .otherwise(OK)
    )
    return (
        with_known_zone_flags(
            requests, zones, _zone_known="zone_id", _zone_b_known="zone_id_b"
        )
        .withColumn("verdict", verdict)
        .withColumns({"status": _status(), "error": _error_text()})
        .drop("_zone_known", "_zone_b_known")
    )


def _status() -> Column:
    verdict = F.col("verdict")
    return (
        F.when(verdict == OK, STATUS_OK)
        .when(verdict == BAD_PARAMETER, STATUS_FAILED)
        .when(verdict != UNREADABLE, STATUS_REJECTED)
    )


def _error_text() -> Column:
    verdict = F.col("verdict")
    return (
        F.when(verdict == UNREADABLE, "payload is not a JSON object")
        .when(verdict == BAD_PARAMETER, "confidence_min and bins must be numbers")
        .when(verdict == BAD_ZONE, F.format_string("unknown zone: %s", "zone_id"))
        .when(
            verdict == BAD_ZONE_B,
            F.format_string("unknown second zone: %s", "zone_id_b"),
        )
        .when(verdict == BAD_BINS, F.format_string("bins must be positive: %s", "bins"))
        .when(
            verdict == BAD_TYPE,
            F.format_string("unsupported query type: %s", "query_type"),
        )
    )


def valid_main_requests(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the main-topic requests that pass validation."""
    main_requests = requests.filter(on_topic(MAIN_TOPIC))
    return (
        validate_requests(main_requests, zones)
        .filter(is_valid())
        .select(*requests.columns)
    )


def request_keys(requests: DataFrame) -> DataFrame:
    """Add ``request_key`` (the cache key as a string) and ``result_key``, which also distinguishes thresholds."""
    return requests.withColumns(
        {"request_key": request_key(), "result_key": result_key()}
    )


def rejection_summary(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Count messages per run, topic and verdict, with how many use defaults and each verdict's share of the topic."""
    topic_window = Window.partitionBy("run_id", "topic")
    return (
        validate_requests(requests, zones)
        .groupBy("run_id", "topic", "verdict")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("confidence_min").isNull()).alias("default_threshold"),
            F.count_if(query_type_is(HISTOGRAM) & (coalesce_zero("bins") == 0)).alias(
                "default_bins"
            ),
        )
        .withColumn("share", F.col("messages") / F.sum("messages").over(topic_window))
    )
