"""Dead-letter queue (DLQ) triage and replay for requests that exhausted their retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.functions.events import has_id, is_success, coalesce_unknown
from zonepulse.functions.requests import DLQ_TOPIC, MAIN_TOPIC, on_topic
from zonepulse.operators.requests import is_valid, validate_requests
from zonepulse.parallel.joins import look_up
from zonepulse.parallel.ordering import latest_per_key
from zonepulse.workspace import materialize


def failure_cause() -> Column:
    """Return the last attempt's failure cause: ``http_<status_code>``, the error name, or ``unknown``."""
    http_status = F.concat(
        F.lit("http_"), F.col("last_error.status_code").cast("string")
    )
    return coalesce_unknown(F.coalesce(http_status, "last_error.error"))


def dead_letters(requests: DataFrame) -> DataFrame:
    """Return the latest DLQ message for each request. Messages without an id are not deduplicated."""
    dlq_messages = requests.filter(on_topic(DLQ_TOPIC)).withColumn(
        "_own", F.when(~has_id(), F.col("msg_id"))
    )
    return latest_per_key(dlq_messages, ["run_id", "id", "_own"], ["msg_id"]).drop(
        "_own"
    )


def triage_dead_letters(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Count dead letters by run and cause, including how many are valid and would succeed on a healthy service."""
    return (
        validate_requests(dead_letters(requests), zones)
        .groupBy("run_id", failure_cause().alias("cause"))
        .agg(
            F.count("*").alias("dead_letters"),
            F.count_if(is_valid()).alias("replayable"),
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
        )
    )


def replayable_requests(
    requests: DataFrame, events: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return valid dead letters that never succeeded as new main-topic requests, preserving ``msg_id``."""
    join_keys = ["run_id", "id"]
    valid_messages = validate_requests(
        dead_letters(requests.filter(has_id())), zones
    ).filter(is_valid())
    candidates = materialize(valid_messages.select(schemas.REQUEST.names), "letters")
    # The DLQ is usually small, so use it as a lookup table to avoid shuffling every successful request id.
    succeeded = (
        look_up(
            events.filter(is_success()),
            candidates.select(join_keys),
            join_keys,
            ["seq"],
        )
        .select(join_keys)
        .distinct()
    )
    reset_cols = {
        "topic": F.lit(MAIN_TOPIC),
        "arrived_at": F.current_timestamp(),
        "retry_count": F.lit(0),
        "last_error": F.lit(None).cast(schemas.LAST_ERROR),
    }
    return (
        candidates.join(succeeded, join_keys, "left_anti")
        .withColumns(reset_cols)
        .select(schemas.REQUEST.names)
    )
