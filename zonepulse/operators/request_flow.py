"""Consumer request processing: cache lookups, service calls, retries, dead-lettering and per-attempt metrics.

Each attempt checks the cache first, so a hit cannot fail. On a miss it calls the service, which may be unavailable
or reject the request. Only successful answers are cached. Attempts are ordered by time, then ``msg_id``.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from zonepulse import schemas
from zonepulse.frames import conform_to_schema
from zonepulse.functions.events import (
    DLQ,
    HIT,
    MISS_OK,
    RETRY,
    has_id,
    is_failure,
    outcome_is,
)
from zonepulse.functions.numbers import coalesce_zero
from zonepulse.functions.requests import (
    COMPARISON,
    DEFAULT_BACKOFF_MS,
    DEFAULT_MAX_ATTEMPTS,
    DEFAULT_TTL_S,
    DLQ_TOPIC,
    HISTOGRAM,
    MAIN_TOPIC,
    RETRY_TOPIC,
    on_topic,
    query_type_is,
)
from zonepulse.functions.times import add_seconds, epoch_seconds, to_micros
from zonepulse.operators.answers import ANSWER, confidence_profile, with_answers
from zonepulse.operators.messages import RAW_PARAM_COLUMNS
from zonepulse.operators.requests import STATUS_FAILED, is_valid, validate_requests
from zonepulse.parallel.expiry import with_cache_source
from zonepulse.parallel.hot_groups import HotGroups
from zonepulse.parallel.joins import look_up
from zonepulse.parallel.ordering import latest_per_key
from zonepulse.parallel.running import count, with_running_aggregates
from zonepulse.schemas import BOOLEAN, TIMESTAMP, INT, LAST_ERROR, LONG, STRING
from zonepulse.workspace import materialize

# A message with its next attempt scheduled. rejection is the service's response to an invalid request.
# service_errors maps attempt numbers to call failures, which take precedence over the rejection.
SCHEDULED = schemas.build_schema(
    schemas.REQUEST,
    **dict.fromkeys(RAW_PARAM_COLUMNS.values(), STRING),
    cache_key=STRING,
    rejection=LAST_ERROR,
    service_errors=MapType(INT, LAST_ERROR),
    attempt=INT,
    attempted_at=TIMESTAMP,
)

# One processing attempt, with the resulting retry_count and last_error. A null outcome means it is still pending.
ATTEMPT = schemas.build_schema(
    SCHEDULED,
    service_down=BOOLEAN,
    outcome=STRING,
    retried=BOOLEAN,
    next_topic=STRING,
    source_msg_id=LONG,
)

CACHED_ANSWER = schemas.build_schema(
    schemas.build_schema(
        run_id=LONG,
        cache_key=STRING,
        msg_id=LONG,
        attempt=INT,
        written_at=TIMESTAMP,
        expires_at=TIMESTAMP,
    ),
    ANSWER,
)

# Optional request column holding the service error for the message's next attempt. Same type as last_error.
SERVICE_ERROR = "service_error"

MAX_ERROR_CHARS = 200

_KEY = ("run_id", "cache_key")


@dataclass(frozen=True)
class ConsumerSettings:
    """Configuration for request processing.

    ``max_attempts`` includes the first attempt. With ``strict_keys``, histogram cache keys include the threshold,
    which lowers the hit rate but prevents serving an answer computed for a different threshold.
    """

    ttl_s: float = DEFAULT_TTL_S
    max_attempts: int = DEFAULT_MAX_ATTEMPTS
    backoff_ms: int = DEFAULT_BACKOFF_MS
    consumer_id: str = "c1"
    retry_consumer_id: str = "retry-1"
    strict_keys: bool = False

    def __post_init__(self):
        if self.max_attempts < 1 or not 0 <= self.backoff_ms / 1000 < self.ttl_s:
            raise ValueError(
                "max_attempts must be positive, and backoff_ms not negative and shorter than ttl_s"
            )


def logged_service_errors(
    requests: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS
) -> DataFrame:
    """Extract ``service_errors`` (calls with a server error or no response) for each ``run_id`` and ``id``.

    These calls are logged as retry or DLQ messages whose ``retry_count`` is the attempt number.
    """
    error = F.col("last_error")
    attempt_keys = ["run_id", "id", "retry_count"]
    is_service_error = (error["status_code"] >= STATUS_FAILED) | error[
        "error"
    ].isNotNull()
    failures = requests.filter(
        on_topic(RETRY_TOPIC, DLQ_TOPIC) & has_id() & is_service_error
    )
    latest_failures = latest_per_key(
        failures.filter(F.col("retry_count").between(1, max_attempts)),
        attempt_keys,
        ["msg_id"],
    )
    errors_by_attempt = F.map_from_entries(
        F.collect_list(F.struct("retry_count", error))
    ).alias("service_errors")
    return materialize(
        latest_failures.groupBy("run_id", "id").agg(errors_by_attempt), "errors"
    )


def with_service_errors(
    requests: DataFrame, service_errors: DataFrame | None
) -> DataFrame:
    """Left-join requests to ``service_errors``, if provided. See ``logged_service_errors`` for its schema."""
    if service_errors is None:
        return requests
    return look_up(
        requests.drop("service_errors"),
        service_errors,
        ["run_id", "id"],
        ["msg_id"],
        "left",
    )


def with_logged_errors(requests: DataFrame) -> DataFrame:
    """Return the logged main and retry messages, each with the ``service_error`` it encountered, if any.

    A failed attempt is logged as a later retry or DLQ message for the same request, with ``retry_count`` + 1.
    """
    join_keys = ["run_id", "id", "_failures"]
    follow_ups = requests.filter(
        on_topic(RETRY_TOPIC, DLQ_TOPIC) & has_id() & F.col("last_error").isNotNull()
    )
    errors = latest_per_key(
        follow_ups.withColumn("_failures", F.col("retry_count") - 1),
        join_keys,
        ["msg_id"],
    )
    errors = materialize(
        errors.select(*join_keys, F.col("last_error").alias(SERVICE_ERROR)), "errors"
    )
    processed = requests.filter(on_topic(MAIN_TOPIC, RETRY_TOPIC)).withColumn(
        "_failures", coalesce_zero("retry_count")
    )
    return look_up(processed, errors, join_keys, ["msg_id"], "left").drop("_failures")


def schedule_attempts(
    requests: DataFrame, zones: DataFrame, settings: ConsumerSettings
) -> DataFrame:
    """Validate batch or streaming requests and add the ``SCHEDULED`` columns.

    Backoff is applied to retry-topic messages as an event-time delay, without sleeping. If the input has an
    ``attempt`` column, numbering continues from it.
    """

    def col_or_default(name: str, default: Column) -> Column:
        return F.col(name) if name in requests.columns else default

    attempt = coalesce_zero(col_or_default("attempt", F.lit(0))) + 1
    null_string = F.lit(None).cast(STRING)
    rejection = F.struct(
        "status", F.to_json(F.struct("error")), null_string, null_string
    ).cast(LAST_ERROR)
    next_error = F.create_map(
        attempt, col_or_default(SERVICE_ERROR, F.lit(None).cast(LAST_ERROR))
    )
    delay_s = F.when(on_topic(RETRY_TOPIC), settings.backoff_ms / 1000).otherwise(0.0)
    return (
        validate_requests(requests, zones)
        # Adding zero normalizes -0.0 to 0.0.
        .withColumns(
            {
                column: col_or_default(column, (F.col(name) + 0).cast(STRING))
                for name, column in RAW_PARAM_COLUMNS.items()
            }
        ).withColumns(
            {
                "cache_key": _cache_key(settings.strict_keys),
                "rejection": F.when(~is_valid(), rejection),
                "service_errors": col_or_default("service_errors", next_error),
                "attempt": attempt,
                "attempted_at": add_seconds("arrived_at", delay_s),
                "retry_count": F.greatest("retry_count", F.lit(0)),
            }
        )
    )


def _cache_key(strict: bool) -> Column:
    """Build the cache key from the query type's raw parameters, with quotes stripped and no defaults applied."""

    def get_raw_param(name: str) -> Column:
        raw_value = F.col(RAW_PARAM_COLUMNS[name])
        return F.when(raw_value != "null", F.btrim(raw_value, F.lit('"')))

    threshold = F.when(
        F.lit(strict) | ~query_type_is(HISTOGRAM), get_raw_param("confidence_min")
    )
    zone_b = F.when(query_type_is(COMPARISON), F.col("zone_id_b"))
    bins = F.when(query_type_is(HISTOGRAM), get_raw_param("bins"))
    return F.to_json(F.array("query_type", "zone_id", threshold, zone_b, bins))


def resolve_attempts(
    scheduled: DataFrame,
    settings: ConsumerSettings,
    follow_retries: bool = True,
    cached_answers: DataFrame | None = None,
    due: Column | bool = True,
    most_messages: float = math.inf,
) -> DataFrame:
    """Return an ``ATTEMPT`` row for each scheduled message and, with ``follow_retries``, for each of its retries.

    ``cached_answers`` holds answers from earlier attempts. A message's first attempt that is not ``due`` is returned
    with a null outcome for rescheduling. ``most_messages`` is a size bound that lets small batches skip hot key detection.

    Retries are resolved without iteration: each message is expanded into every attempt it would make without a
    cache, all are looked up in a single pass, and attempts after the first success are dropped.
    """
    error = _get_attempt_error(F.col("attempt"))
    ttl_us = to_micros(settings.ttl_s)
    candidates = _expand_attempts(
        conform_to_schema(scheduled, SCHEDULED), settings, follow_retries
    ).withColumn("_due", F.lit(due))
    # If an earlier attempt hit the cache, the retry never runs and so writes no cache entry.
    timeline = candidates.withColumn(
        "_asking", F.when(F.col("_due") & error.isNull(), F.col("_first_at"))
    )
    if cached_answers is not None:
        write_time_cols = [
            F.col("written_at").alias(name) for name in ("attempted_at", "_asking")
        ]
        timeline = timeline.unionByName(
            cached_answers.select(*_KEY, "msg_id", "attempt", *write_time_cols),
            allowMissingColumns=True,
        )
    attempt_id = F.struct("msg_id", "attempt")
    hot_groups = HotGroups.find(scheduled, _KEY, most_messages)
    lookups = with_cache_source(
        timeline.withColumn("_turn", attempt_id),
        _KEY,
        "attempted_at",
        "_turn",
        ttl_us,
        candidates.columns,
        (),
        "_asking",
        hot_groups,
    )

    is_served = F.col("_due") & F.col("source").isNotNull()
    attempts = lookups.dropna(subset="_due")
    if follow_retries:
        message_window = Window.partitionBy("msg_id", "_first_at", *_KEY).orderBy(
            "attempt"
        )
        has_ended = F.bool_or(is_served | ~F.col("_due")).over(
            message_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        attempts = attempts.withColumn("_ended", has_ended).filter(
            ~F.col("_ended").eqNullSafe(True)
        )
    is_cache_miss = (F.col("source._turn") == attempt_id) & (
        F.col("source.expires_us") == F.unix_micros("attempted_at") + ttl_us
    )
    is_failed = F.col("_due") & ~is_served
    result_cols = {
        "service_down": F.try_element_at("service_errors", "attempt").isNotNull(),
        "outcome": F.when(is_served, F.when(is_cache_miss, MISS_OK).otherwise(HIT)),
        "source_msg_id": F.when(is_served, F.col("source._turn.msg_id")),
        "last_error": F.when(is_failed, error).otherwise(F.col("last_error")),
    }
    return route_failures(
        attempts.withColumns(result_cols), is_failed, settings.max_attempts
    ).select(ATTEMPT.names)


def _get_attempt_error(attempt: Column) -> Column:
    return F.coalesce(F.try_element_at("service_errors", attempt), "rejection")


def _expand_attempts(
    scheduled: DataFrame, settings: ConsumerSettings, follow_retries: bool
) -> DataFrame:
    """Explode each message into attempts up to the first that would succeed, adding its first attempt's timestamp."""
    scheduled = scheduled.withColumn("_first_at", F.col("attempted_at"))
    if not follow_retries:
        return scheduled
    retries_left = F.greatest(
        settings.max_attempts - 1 - F.col("retry_count"), F.lit(0)
    )
    retry_index = F.col("_earlier")
    success_indices = F.filter(
        F.sequence(F.lit(0), retries_left),
        lambda n: _get_attempt_error(F.col("attempt") + n).isNull(),
    )
    num_retries = F.coalesce(F.array_min(success_indices), retries_left)
    retry_cols = {
        "topic": F.when(retry_index > 0, RETRY_TOPIC).otherwise(F.col("topic")),
        "attempt": F.col("attempt") + retry_index,
        "attempted_at": add_seconds(
            "attempted_at", retry_index * (settings.backoff_ms / 1000)
        ),
        "retry_count": F.col("retry_count") + retry_index,
        "last_error": F.when(
            retry_index > 0, _get_attempt_error(F.col("attempt") + retry_index - 1)
        ).otherwise(F.col("last_error")),
    }
    attempts = scheduled.withColumn(
        "_earlier", F.explode(F.sequence(F.lit(0), num_retries))
    )
    return attempts.withColumns(retry_cols).drop("_earlier")


def route_failures(
    attempts: DataFrame, is_failed: Column, max_attempts: int = DEFAULT_MAX_ATTEMPTS
) -> DataFrame:
    """Increment ``retry_count`` for failed attempts and set their ``outcome`` and ``next_topic``.

    For all attempts, add ``retried`` and truncate the ``body`` and ``msg`` of ``last_error`` to 200 characters.
    """
    failure_count = F.coalesce(
        F.try_add("retry_count", is_failed.cast("int")), "retry_count"
    )
    retries_exhausted = is_failed & (failure_count >= max_attempts)
    error = F.col("last_error")
    for field in ("body", "msg"):
        error = error.withField(
            field, F.substring(F.col("last_error")[field], 1, MAX_ERROR_CHARS)
        )
    return attempts.withColumns(
        {
            "retry_count": failure_count,
            "last_error": error,
            "outcome": F.when(retries_exhausted, DLQ)
            .when(is_failed, RETRY)
            .otherwise(F.col("outcome")),
            "next_topic": F.when(retries_exhausted, DLQ_TOPIC).when(
                is_failed, RETRY_TOPIC
            ),
            "retried": failure_count > 0,
        }
    )


def attempt_once(
    requests: DataFrame,
    zones: DataFrame,
    settings: ConsumerSettings = ConsumerSettings(),
) -> DataFrame:
    """Process each message once, without retries, starting from an empty cache."""
    return resolve_attempts(
        schedule_attempts(requests, zones, settings), settings, follow_retries=False
    )


def follow_up_requests(attempts: DataFrame) -> DataFrame:
    """Convert failed attempts into requests for the retry and DLQ topics, preserving their raw parameters."""
    return (
        attempts.dropna(subset="next_topic")
        .withColumns(
            {"topic": F.col("next_topic"), "arrived_at": F.col("attempted_at")}
        )
        .select(*schemas.REQUEST.names, *RAW_PARAM_COLUMNS.values(), "attempt")
    )


def build_cache_entries(
    attempts: DataFrame, profile: DataFrame, settings: ConsumerSettings
) -> DataFrame:
    """Compute a ``CACHED_ANSWER`` row for each ``miss_ok`` attempt from a ``confidence_profile``."""
    timestamp_cols = {
        "written_at": F.col("attempted_at"),
        "expires_at": add_seconds("attempted_at", settings.ttl_s),
    }
    return (
        with_answers(attempts.filter(outcome_is(MISS_OK)), profile)
        .withColumns(timestamp_cols)
        .select(CACHED_ANSWER.names)
    )


def with_served_answers(attempts: DataFrame, cached_answers: DataFrame) -> DataFrame:
    """Left-join each attempt to the answer cached by its source message. Failed attempts get nulls."""
    answers_by_source = cached_answers.select(
        *_KEY, F.col("msg_id").alias("source_msg_id"), *ANSWER.names
    )
    return look_up(
        attempts, answers_by_source, [*_KEY, "source_msg_id"], ["msg_id"], "left"
    )


def final_outcomes(attempts: DataFrame) -> DataFrame:
    """Return each message's final ``outcome``, attempt count, last ``error_status`` and ``source_msg_id``."""
    failed_attempt = F.when(is_failure(), F.col("attempt"))
    return attempts.groupBy("msg_id", "run_id").agg(
        F.max_by("outcome", "attempt").alias("outcome"),
        F.max("attempt").alias("attempts"),
        F.max_by("last_error.status_code", failed_attempt).alias("error_status"),
        F.max("source_msg_id").alias("source_msg_id"),
    )


def to_metric_events(
    attempts: DataFrame,
    settings: ConsumerSettings,
    latency_ms: Column,
    after_seq: int = 0,
    max_rows: float = math.inf,
) -> DataFrame:
    """Build one ten-field metric event per attempt for the log. ``seq`` is ordered by time, ``msg_id`` and attempt."""
    timestamped = attempts.withColumn("_at", F.unix_micros("attempted_at"))
    numbered = with_running_aggregates(
        timestamped,
        [],
        ["_at", "msg_id", "attempt"],
        HotGroups.find(timestamped, [], max_rows),
        _n=count(),
    )
    consumer_id = F.when(on_topic(RETRY_TOPIC), settings.retry_consumer_id).otherwise(
        settings.consumer_id
    )
    return numbered.select(
        (F.col("_n") + after_seq).alias("seq"),
        "run_id",
        "id",
        consumer_id.alias("consumer_id"),
        "query_type",
        "zone_id",
        "outcome",
        "retry_count",
        "retried",
        latency_ms.cast("double").alias("latency_ms"),
        "created_at",
        epoch_seconds("attempted_at").alias("ts"),
    )


def process_requests(
    requests: DataFrame,
    buildings: DataFrame,
    zones: DataFrame,
    settings: ConsumerSettings = ConsumerSettings(),
    service_errors: DataFrame | None = None,
) -> DataFrame:
    """Process a complete batch of requests end to end, returning every attempt with the cached answer that served it.

    Call failures come from ``service_errors`` if provided, otherwise from the requests' ``service_error`` column.
    """
    scheduled = schedule_attempts(
        with_service_errors(requests, service_errors), zones, settings
    )
    attempts = materialize(resolve_attempts(scheduled, settings), "attempts")
    cached_answers = materialize(
        build_cache_entries(attempts, confidence_profile(buildings, zones), settings),
        "answers",
    )
    return with_served_answers(attempts, cached_answers)
