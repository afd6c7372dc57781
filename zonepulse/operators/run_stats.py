"""Run-level statistics over the full event log. Duplicate events are not removed.

Rates in this module are percentages. DLQ and recovery metrics count requests, not events; in those counts all
events with a null id are treated as a single request, as are all events with an empty id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.events import (
    BY_RUN,
    DLQ,
    HIT,
    MISS_OK,
    RETRY,
    count_outcome,
    has_id,
    is_recovery,
    has_timestamp,
    success_latency,
    coalesce_unknown,
    outcome_is,
)
from zonepulse.functions.numbers import coalesce_zero, safe_divide
from zonepulse.functions.requests import supported_query_type
from zonepulse.parallel.joins import join_null_safe, look_up
from zonepulse.parallel.percentiles import aggregate_with_percentiles, interpolated
from zonepulse.parallel.running import count, with_running_aggregates
from zonepulse.workspace import materialize

LATENCY_PERCENTILES = {"p50_ms": interpolated(0.5), "p95_ms": interpolated(0.95)}

RUN_FIGURES = (
    "total_events",
    "unique_requests",
    "duration_s",
    "throughput_ok_per_s",
    "p50_ms",
    "p95_ms",
    "retry_rate_pct",
    "dlq_rate_pct",
    "recovery_rate_pct",
    "recovered_count",
    "dlq_count",
)

ALL = "*"

_MIN_DURATION_S = 1e-6


def duration_s() -> Column:
    """Return the seconds from ``first_ts`` to ``last_ts``, clamped to a minimum to avoid division by zero."""
    return F.greatest(F.col("last_ts") - F.col("first_ts"), F.lit(_MIN_DURATION_S))


def recovery_rate_pct() -> Column:
    """Return the percentage of requests with a retry or recovery event that recovered and never reached the DLQ."""
    return safe_divide(100 * F.col("recovered_count"), "troubled_count")


def run_rates() -> dict[str, Column]:
    """Return named expressions for throughput and the retry, DLQ and recovery rates over ``run_counts`` columns."""
    return {
        "throughput_ok_per_s": F.col("ok_events") / duration_s(),
        "retry_rate_pct": safe_divide(100 * F.col("retry_events"), "total_events"),
        "dlq_rate_pct": 100
        * F.col("dlq_count")
        / F.greatest("unique_requests", F.lit(1)),
        "recovery_rate_pct": recovery_rate_pct(),
    }


def run_counts(events: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Compute all counts and rates per run in one pass, using per-request flags instead of collecting id sets."""
    valid_ts = F.when(has_timestamp(), F.col("ts"))
    per_request = events.groupBy(*by, "id").agg(
        F.count("*").alias("total_events"),
        count_outcome(HIT, MISS_OK).alias("ok_events"),
        count_outcome(RETRY).alias("retry_events"),
        F.bool_or(outcome_is(DLQ)).alias("dead"),
        F.bool_or(is_recovery()).alias("revived"),
        F.min(valid_ts).alias("first_ts"),
        F.max(valid_ts).alias("last_ts"),
    )
    counts = per_request.groupBy(*by).agg(
        *[
            coalesce_zero(F.sum(name)).alias(name)
            for name in ("total_events", "ok_events", "retry_events")
        ],
        F.count_if(has_id()).alias("unique_requests"),
        F.count_if("dead").alias("dlq_count"),
        F.count_if(F.col("revived") & ~F.col("dead")).alias("recovered_count"),
        F.count_if(F.col("revived") | (F.col("retry_events") > 0)).alias(
            "troubled_count"
        ),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return counts.withColumns({"duration_s": duration_s(), **run_rates()})


def run_throughput(events: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Return the event count, distinct request count, duration and successful events per second."""
    metric_cols = (
        "total_events",
        "unique_requests",
        "duration_s",
        "throughput_ok_per_s",
    )
    return run_counts(events, by).select(*by, *metric_cols)


def failure_rates(events: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Return retries as a percentage of events, and the count and percentage of dead-lettered requests."""
    return run_counts(events, by).select(
        *by, "retry_rate_pct", "dlq_count", "dlq_rate_pct"
    )


def recovery_stats(events: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Count the requests that needed a retry, and how many of them succeeded and were never dead-lettered."""
    return run_counts(events, by).select(
        *by, "troubled_count", "recovered_count", "recovery_rate_pct"
    )


def _materialize_latency_counts(
    events: DataFrame, by: Sequence[str], *dimensions: str
) -> DataFrame:
    """Count ``events`` by the dimensions and ``latency``, and materialize the result to avoid rescanning the log."""
    group_cols = [
        *(coalesce_unknown(name).alias(name) for name in dimensions if name not in by),
        success_latency().alias("latency"),
    ]
    return materialize(
        events.groupBy(*by, *group_cols).agg(F.count("*").alias("events")), "tally"
    )


def _aggregate_latencies(
    latency_counts: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    latency = F.col("latency")
    weight = F.col("events")
    latencies = aggregate_with_percentiles(
        latency_counts, by, latency, LATENCY_PERCENTILES, *aggregates, copies=weight
    )
    return latencies.fillna(0.0, list(LATENCY_PERCENTILES))


def _aggregate_by_type(latency_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    count_exprs = [
        F.sum(F.when(outcome_is(outcome), F.col("events")).otherwise(0)).alias(outcome)
        for outcome in (HIT, MISS_OK, RETRY, DLQ)
    ]
    return _aggregate_latencies(
        latency_counts,
        [*by, "query_type"],
        F.sum("events").alias("total"),
        *count_exprs,
    )


def run_latency(events: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Compute exact, interpolated ``p50_ms`` and ``p95_ms`` of successful events, or 0 if none has a latency."""
    return _aggregate_latencies(_materialize_latency_counts(events, by), by)


def outcome_counts(events: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Count events per outcome, including unexpected outcomes."""
    return events.groupBy(*by, coalesce_unknown("outcome").alias("outcome")).agg(
        F.count("*").alias("events")
    )


def stats_by_type(events: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Compute outcome counts and exact latency percentiles per raw (unnormalized) query type."""
    return _aggregate_by_type(
        _materialize_latency_counts(events, by, "query_type", "outcome"), by
    )


def run_stats(events: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Build the full report in two passes: ``RUN_FIGURES`` plus the ``outcomes`` and ``by_type`` map columns."""

    def collect_map(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
        entries = F.sort_array(F.collect_list(F.struct(key, value)))
        return df.groupBy(*by).agg(F.map_from_entries(entries).alias(name))

    counts = _materialize_latency_counts(events, by, "query_type", "outcome")
    per_outcome = counts.groupBy(*by, "outcome").agg(F.sum("events").alias("events"))
    per_type = _aggregate_by_type(counts, by)
    report = run_counts(events, by)
    for stats in (
        _aggregate_latencies(counts, by),
        collect_map(per_outcome, "outcome", F.col("events"), "outcomes"),
        collect_map(
            per_type,
            "query_type",
            F.struct(*per_type.drop(*by, "query_type").columns),
            "by_type",
        ),
    ):
        report = join_null_safe(report, stats, by)
    return report.select(*by, *RUN_FIGURES, "outcomes", "by_type")


def approx_run_latency(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each run's latency percentiles per query type and overall (``*``), within ``n / accuracy`` ranks."""
    percentiles = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy).alias(
        "latencies"
    )
    rollup_types = F.explode(
        F.array(coalesce_unknown(supported_query_type()), F.lit(ALL))
    ).alias("query_type")
    return (
        events.select("run_id", success_latency().alias("latency"), rollup_types)
        .dropna(subset="latency")
        .groupBy("run_id", "query_type")
        .agg(F.count("*").alias("n"), percentiles)
        .withColumns(
            {
                name: F.get("latencies", i)
                for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
            }
        )
        .drop("latencies")
    )


def latest_events(events: DataFrame, limit: int = 100) -> DataFrame:
    """Return each run's last ``limit`` events by arrival order, numbered oldest first; 0 means no limit."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    columns = ["run_id", F.col("row_no").cast("int"), *events.drop("run_id").columns]
    # Up to this threshold, Spark keeps only each run's top rows before the shuffle.
    if (
        0
        < limit
        <= int(
            events.sparkSession.conf.get(
                "spark.sql.optimizer.windowGroupLimitThreshold"
            )
        )
    ):
        run_window = Window.partitionBy("run_id")
        ranked = events.withColumn(
            "_age", F.row_number().over(run_window.orderBy(F.desc("seq")))
        )
        latest = ranked.filter(F.col("_age") <= limit)
        return latest.withColumn(
            "row_no", F.row_number().over(run_window.orderBy("seq"))
        ).select(columns)
    numbered = with_running_aggregates(events, BY_RUN, ["seq"], row_no=count())
    if limit:
        row_offsets = events.groupBy("run_id").agg(
            F.greatest(F.count("*") - limit, F.lit(0)).alias("_older")
        )
        numbered = look_up(numbered, row_offsets, BY_RUN, ["seq"]).withColumn(
            "row_no", F.expr("row_no - _older")
        )
    return numbered.filter(F.col("row_no") > 0).select(columns)
