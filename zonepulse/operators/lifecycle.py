"""Request lifecycle metrics: aggregate attempts per request and reconcile events with sent messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.events import (
    BY_RUN,
    DLQ,
    RETRY,
    UNKNOWN,
    has_id,
    is_failure,
    is_final,
    is_success,
    is_recovery,
    has_timestamp,
    outcome_is,
)
from zonepulse.functions.numbers import coalesce_zero
from zonepulse.functions.requests import DLQ_TOPIC, MAIN_TOPIC, on_topic
from zonepulse.parallel.hot_groups import HotGroups
from zonepulse.parallel.running import with_running_aggregates, total
from zonepulse.workspace import materialize


def request_lifecycle(events: DataFrame) -> DataFrame:
    """Return one row per request with its attempt count, final state and end-to-end latency in seconds.

    Redelivered events count toward ``events`` but are deduplicated in ``attempts``. The final state is the
    first match among ``dead``, ``recovered``, ``answered``, ``pending`` and ``unknown``.
    """
    attempts = (
        events.filter(has_id())
        .groupBy("run_id", "id", "outcome", "retry_count", "ts")
        .agg(
            F.count("*").alias("copies"),
            F.bool_or("retried").alias("retried"),
            F.min(F.when(F.col("created_at") > 0, F.col("created_at"))).alias(
                "created_at"
            ),
        )
    )
    final_state = (
        F.when(F.bool_or(outcome_is(DLQ)), "dead")
        .when(F.bool_or(is_recovery()), "recovered")
        .when(F.bool_or(is_success()), "answered")
        .when(F.bool_or(outcome_is(RETRY)), "pending")
        .otherwise(UNKNOWN)
    )
    return attempts.groupBy("run_id", "id").agg(
        F.sum("copies").alias("events"),
        F.count("*").alias("attempts"),
        final_state.alias("final_state"),
        (
            F.max(F.when(is_final() & has_timestamp(), F.col("ts")))
            - F.min("created_at")
        ).alias("end_to_end_s"),
    )


def reconcile_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile sent requests with final events, and DLQ messages with DLQ events, for each run."""
    records = requests.select("run_id", "id", "topic").unionByName(
        events.select("run_id", "id", "outcome"), allowMissingColumns=True
    )
    is_message = F.col("topic").isNotNull()
    per_request = records.groupBy("run_id", "id").agg(
        F.count_if(is_message).alias("messages"),
        F.count_if(~is_message).alias("events"),
        F.bool_or(is_message & on_topic(MAIN_TOPIC)).alias("was_sent"),
        F.bool_or(is_message & on_topic(DLQ_TOPIC)).alias("has_letter"),
        F.bool_or(is_final()).alias("has_end"),
        F.bool_or(outcome_is(DLQ)).alias("has_dlq_event"),
    )
    is_sent = F.col("was_sent")
    is_reported = F.col("events") > 0
    is_finished = F.col("has_end")
    has_dlq_message = F.col("has_letter")
    has_dlq_event = F.col("has_dlq_event")
    conditions = {
        "sent": is_sent,
        "finished": is_sent & is_finished,
        "unfinished": is_sent & is_reported & ~is_finished,
        "unreported": is_sent & ~is_reported,
        "unsent": is_reported & ~is_sent,
        "letters_without_event": has_dlq_message & ~has_dlq_event,
        "events_without_letter": has_dlq_event & ~has_dlq_message,
    }

    def count_missing_ids(count_col: str) -> Column:
        return coalesce_zero(F.sum(F.when(~has_id(), F.col(count_col)))).alias(
            f"anonymous_{count_col}"
        )

    return per_request.groupBy("run_id").agg(
        *[
            F.count_if(has_id() & condition).alias(name)
            for name, condition in conditions.items()
        ],
        count_missing_ids("messages"),
        count_missing_ids("events"),
    )


def retry_funnel(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Count requests and their outcomes per scenario and attempt number, to help tune the retry limit."""
    # retry_count includes the current attempt for a failure, but not for a success.
    attempt = (F.col("retry_count") + is_success().cast("int")).alias("attempt")
    attempts = (
        events.filter(
            has_id() & F.col("retry_count").isNotNull() & (is_success() | is_failure())
        )
        .groupBy("run_id", "id", attempt)
        .agg(
            F.bool_or(is_success()).alias("ok"), F.bool_or(outcome_is(DLQ)).alias("dlq")
        )
    )
    is_ok, is_dlq = F.col("ok"), F.col("dlq")
    conditions = {
        "reached": F.lit(True),
        "succeeded": is_ok,
        "retried": ~is_ok & ~is_dlq,
        "dead": ~is_ok & is_dlq,
    }
    return (
        attempts.groupBy("run_id", "attempt")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .join(runs.select("run_id", "scenario"), "run_id")
        .groupBy("scenario", "attempt")
        .agg(*[F.sum(name).alias(name) for name in conditions])
        .withColumn("success_rate", F.col("succeeded") / F.col("reached"))
    )


def requests_in_flight(events: DataFrame) -> DataFrame:
    """Compute the exact peak and mean number of in-flight requests per run, which polling can miss.

    A request is in flight from its creation (inclusive) to its first final event (exclusive).
    """
    final_events = events.filter(
        has_id()
        & is_final()
        & (F.col("created_at") > 0)
        & (F.col("created_at") < F.col("ts"))
    )
    hot_groups = HotGroups.find(events, BY_RUN)
    spans = final_events.groupBy("run_id", "id").agg(
        F.min("created_at").alias("start"), F.min("ts").alias("end")
    )
    spans = materialize(spans.drop("id"), "spans") if hot_groups else spans
    is_start = F.col("step") == 1
    deltas = spans.withColumn("step", F.explode(F.lit([1, -1]))).select(
        "run_id",
        "step",
        F.when(is_start, F.col("start")).otherwise(F.col("end")).alias("time"),
        (F.col("end") - F.col("start")).alias("duration"),
    )
    # Ends sort before starts on timestamp ties, so the running count never overstates concurrency.
    concurrency = with_running_aggregates(
        deltas,
        BY_RUN,
        ["time", "step", "duration"],
        hot_groups,
        in_flight=total("step"),
    )
    first_peak_time = F.min_by("time", F.struct(-F.col("in_flight"), "time"))
    return concurrency.groupBy("run_id").agg(
        F.count_if(is_start).alias("finished_requests"),
        F.max("in_flight").alias("peak_in_flight"),
        (first_peak_time - F.min("time")).alias("peak_at_s"),
        (
            F.sum(F.when(is_start, F.col("duration"))) / (F.max("time") - F.min("time"))
        ).alias("avg_in_flight"),
    )
