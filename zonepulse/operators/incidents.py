"""Detect outages and traffic spikes, and measure the impact of planned outages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.events import (
    BY_RUN,
    DLQ,
    HIT,
    MISS_OK,
    RETRY,
    count_outcome,
    has_id,
    is_failure,
    is_success,
    has_timestamp,
    success_latency,
    outcome_is,
)
from zonepulse.functions.numbers import coalesce_zero
from zonepulse.functions.requests import MAIN_TOPIC, on_topic
from zonepulse.functions.times import (
    add_seconds,
    bucket_start,
    epoch_seconds,
    seconds_between,
)
from zonepulse.parallel.joins import look_up
from zonepulse.parallel.percentiles import aggregate_with_percentiles, interpolated
from zonepulse.parallel.running import count, previous, with_running_aggregates

PHASES = ("before", "during", "after")


def planned_outages(runs: DataFrame) -> DataFrame:
    """Return the runs configured with a planned outage of the answer service."""
    return runs.filter((F.col("down_at_s") >= 0) & (F.col("down_duration_s") > 0))


def outage_impact(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute service metrics before, during and after each planned outage.

    ``failed_requests`` counts requests with a failed attempt in the phase; ``saved_requests`` counts the
    subset that succeeded at any time.
    """
    outage_start = epoch_seconds("started_at") + F.col("down_at_s")
    outages = planned_outages(runs).select(
        "run_id",
        outage_start.alias("down_from"),
        (outage_start + F.col("down_duration_s")).alias("down_until"),
    )
    before, during, after = PHASES
    phase = F.when(F.col("ts") < F.col("down_from"), before).when(
        F.col("ts") < F.col("down_until"), during
    )
    with_phase = look_up(
        events.filter(has_timestamp()), outages, BY_RUN, ["seq"]
    ).withColumn("phase", phase.otherwise(after))

    outcome_counts = {
        f"{outcome}_events": count_outcome(outcome)
        for outcome in (HIT, MISS_OK, RETRY, DLQ)
    }
    service_metrics = aggregate_with_percentiles(
        with_phase,
        ["run_id", "phase"],
        success_latency(),
        {"p95_ms": interpolated(0.95)},
        F.count("*").alias("events"),
        *[expr.alias(name) for name, expr in outcome_counts.items()],
    )
    failure_phases = [
        F.when(F.bool_or(is_failure() & (F.col("phase") == name)), name)
        for name in PHASES
    ]
    request_counts = (
        with_phase.filter(has_id())
        .groupBy("run_id", "id")
        .agg(
            F.bool_or(is_success()).alias("answered"),
            F.array_compact(F.array(*failure_phases)).alias("failed_in"),
        )
        .select("run_id", "answered", F.explode("failed_in").alias("phase"))
        .groupBy("run_id", "phase")
        .agg(
            F.count("*").alias("failed_requests"),
            F.count_if("answered").alias("saved_requests"),
        )
    )
    return (
        service_metrics.join(request_counts, ["run_id", "phase"], "left")
        .fillna(0)
        .select(
            "run_id",
            "phase",
            "events",
            *outcome_counts,
            "failed_requests",
            "saved_requests",
            "p95_ms",
        )
    )


def failure_episodes(events: DataFrame, min_failures: int = 10) -> DataFrame:
    """Detect planned and unplanned answer service outages as sequences of consecutive failed calls.

    Cache hits never reach the service, so they do not end an episode. ``restored_ts`` is the time of the
    next successful call.
    """
    calls = events.filter(has_timestamp() & outcome_is(MISS_OK, RETRY, DLQ)).select(
        "run_id",
        "ts",
        "seq",
        "outcome",
        F.when(is_failure() & has_id(), F.col("id")).alias("failed_id"),
    )
    succeeded = outcome_is(MISS_OK)
    failed_at = F.when(is_failure(), F.col("ts"))
    running_aggregates = {
        "call_no": count(),
        "successes": count(succeeded),
        "follows_failure": previous(is_failure()),
    }
    return (
        with_running_aggregates(calls, BY_RUN, ["ts", "seq"], **running_aggregates)
        .filter(is_failure() | F.col("follows_failure"))
        # Assign each success to the failure episode it ends.
        .groupBy(
            "run_id", (F.col("successes") - succeeded.cast("int")).alias("episode")
        )
        .agg(
            F.min_by("seq", "call_no").alias("first_seq"),
            F.min(failed_at).alias("first_ts"),
            F.max(failed_at).alias("last_ts"),
            F.max(F.when(succeeded, F.col("ts"))).alias("restored_ts"),
            F.count(failed_at).alias("failures"),
            count_outcome(DLQ).alias("dlq_events"),
            F.count_distinct("failed_id").alias("failed_requests"),
        )
        .filter(F.col("failures") >= min_failures)
        .drop("episode")
    )


def traffic_spikes(
    requests: DataFrame,
    slot_s: int = 5,
    baseline_slots: int = 3,
    factor: int = 3,
    min_messages: int = 20,
) -> DataFrame:
    """Find time slots whose traffic is at least ``factor`` times the moving average of the preceding slots.

    A run's first slot is partial, so slots are skipped until a full baseline window is available after it.
    """
    slots = (
        requests.filter(on_topic(MAIN_TOPIC))
        .groupBy("run_id", bucket_start("arrived_at", slot_s).alias("slot_start"))
        .agg(F.count("*").alias("n"))
    )
    first_slots = slots.groupBy("run_id").agg(F.min("slot_start").alias("first_slot"))
    slot_offset = F.col("ahead")
    messages = F.col("messages")
    baseline = F.col("earlier") / baseline_slots
    # Explode each slot's count into the later slots whose baseline includes it, so empty slots need no rows.
    return (
        slots.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(baseline_slots)))
        )
        .groupBy(
            "run_id",
            add_seconds("slot_start", slot_offset * slot_s).alias("slot_start"),
        )
        .agg(
            F.sum(F.when(slot_offset == 0, F.col("n"))).alias("messages"),
            coalesce_zero(F.sum(F.when(slot_offset > 0, F.col("n")))).alias("earlier"),
        )
        .filter(
            (messages >= min_messages)
            & (messages * baseline_slots >= factor * F.col("earlier"))
        )
        .join(first_slots, "run_id")
        .filter(seconds_between("first_slot", "slot_start") > baseline_slots * slot_s)
        .withColumns({"baseline": baseline, "ratio": F.try_divide(messages, baseline)})
        .drop("earlier", "first_slot")
    )
