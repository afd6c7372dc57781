"""Cumulative run statistics as of each poll.

Events are pre-aggregated between polls before the shuffle, so running totals are computed over polls, not events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.events import (
    BY_RUN,
    DLQ,
    RETRY,
    has_id,
    is_success,
    is_recovery,
    has_timestamp,
    success_latency,
    outcome_is,
)
from zonepulse.functions.numbers import coalesce_zero
from zonepulse.functions.times import epoch_seconds
from zonepulse.operators.run_stats import LATENCY_PERCENTILES, run_rates
from zonepulse.parallel.joins import look_up
from zonepulse.parallel.running import (
    running_max,
    running_min,
    with_running_aggregates,
    total,
)
from zonepulse.parallel.running_percentiles import running_percentiles
from zonepulse.workspace import materialize

RUNNING_FIGURES = (
    "throughput_ok_per_s",
    "p50_ms",
    "p95_ms",
    "retry_rate_pct",
    "dlq_rate_pct",
    "recovery_rate_pct",
    "ok_total",
    "total_events",
)

_EVENT_COUNTS = ("total_events", "ok_events", "retry_events", "seen")
_REQUEST_COUNTS = (
    "unique_requests",
    "troubled_count",
    "dlq_count",
    "revived",
    "revived_and_dead",
)

# Time bucket width in seconds. A power of two keeps floating-point division exact.
_CELL_S = 16


def event_ticks(events: DataFrame, interval_s: int = 10) -> DataFrame:
    """Generate synthetic ``polls`` at the end of each interval in which a run has events, for use without samples."""
    interval_end = F.timestamp_seconds(F.ceil(F.ceil("ts") / interval_s) * interval_s)
    return (
        events.filter(has_timestamp())
        .select("run_id", interval_end.alias("sampled_at"))
        .distinct()
    )


def running_stats(events: DataFrame, polls: DataFrame) -> DataFrame:
    """Add ``RUNNING_FIGURES`` to each poll, computed over its run's events with ``0 < ts <= sampled_at``.

    ``polls`` must be materialized, with one row per ``run_id`` and ``sampled_at``. The metrics exactly match
    ``run_stats`` over the same events and default to 0 where undefined.
    """
    timestamped_polls = polls.withColumn("time", epoch_seconds("sampled_at"))
    bucketed_events = _assign_next_poll(
        events.filter(has_timestamp()), timestamped_polls
    )
    event_counts = materialize(_count_events(bucketed_events), "tallies")
    deltas = timestamped_polls.select("run_id", "time", F.lit(True).alias("is_poll"))
    for counts in (event_counts, _count_requests(bucketed_events)):
        deltas = deltas.unionByName(counts, allowMissingColumns=True)
    interval_totals = deltas.groupBy("run_id", "time").agg(
        *[
            coalesce_zero(F.sum(name)).alias(name)
            for name in _EVENT_COUNTS + _REQUEST_COUNTS
        ],
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.bool_or("is_poll").alias("is_poll"),
    )
    aggregates = {name: total(name) for name in _EVENT_COUNTS + _REQUEST_COUNTS}
    aggregates |= {
        "first_ts": running_min("first_ts"),
        "last_ts": running_max("last_ts"),
    }
    snapshots = materialize(
        with_running_aggregates(
            materialize(interval_totals, "steps"), BY_RUN, ["time"], **aggregates
        ).filter("is_poll"),
        "moments",
    )
    latencies = event_counts.dropna(subset="value").withColumnRenamed("seen", "copies")
    return (
        timestamped_polls.join(snapshots, ["run_id", "time"])
        .join(
            running_percentiles(latencies, snapshots, BY_RUN, LATENCY_PERCENTILES),
            ["run_id", "time"],
            "left",
        )
        .fillna(0.0, list(LATENCY_PERCENTILES))
        .withColumn("recovered_count", F.col("revived") - F.col("revived_and_dead"))
        .withColumns({**run_rates(), "ok_total": F.col("ok_events")})
        .select(*polls.columns, *RUNNING_FIGURES)
    )


def _assign_next_poll(events: DataFrame, polls: DataFrame) -> DataFrame:
    """Add ``time``: the first poll at or after the event in the same time bucket, falling back to the bucket's end."""
    polls_by_bucket = polls.groupBy(
        "run_id", F.ceil(F.col("time") / _CELL_S).alias("cell")
    )
    bucketed_events = events.withColumn("cell", F.ceil(F.col("ts") / _CELL_S))
    joined = look_up(
        bucketed_events,
        polls_by_bucket.agg(F.collect_list("time").alias("polls")),
        ["run_id", "cell"],
        ["seq"],
        "left",
    )
    next_poll = F.array_min(F.filter("polls", lambda poll: poll >= F.col("ts")))
    return joined.withColumn("time", F.coalesce(next_poll, F.col("cell") * _CELL_S))


def _count_events(events: DataFrame) -> DataFrame:
    """Aggregate ``_EVENT_COUNTS`` by run, time and latency ``value``. ``seen`` counts events with a non-null latency."""
    return events.groupBy("run_id", "time", success_latency().alias("value")).agg(
        F.count("*").alias("total_events"),
        F.count_if(is_success()).alias("ok_events"),
        F.count_if(outcome_is(RETRY)).alias("retry_events"),
        F.count(success_latency()).alias("seen"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _count_requests(events: DataFrame) -> DataFrame:
    """Emit an increment when a request first qualifies for each of ``_REQUEST_COUNTS``, so distinct counts become sums."""

    def first_match_time(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("time")))

    dlq_time = first_match_time(outcome_is(DLQ))
    recovery_time = first_match_time(is_recovery())
    first_times = {
        "unique_requests": first_match_time(has_id()),
        "troubled_count": first_match_time(outcome_is(RETRY) | is_recovery()),
        "dlq_count": dlq_time,
        "revived": recovery_time,
        "revived_and_dead": F.when(
            dlq_time.isNotNull() & recovery_time.isNotNull(),
            F.greatest(dlq_time, recovery_time),
        ),
    }
    per_request = events.groupBy("run_id", "id").agg(
        F.array(*first_times.values()).alias("times")
    )
    increments = per_request.select(
        "run_id", F.posexplode("times").alias("kind", "time")
    ).dropna(subset="time")
    return increments.withColumns(
        {
            name: (F.col("kind") == index).cast("long")
            for index, name in enumerate(first_times)
        }
    )
