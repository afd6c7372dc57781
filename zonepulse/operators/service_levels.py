"""Service-level metrics by run configuration, consumer, backlog, query type and zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.events import (
    BY_RUN,
    DLQ,
    HIT,
    MISS_OK,
    RETRY,
    UNKNOWN,
    count_outcome,
    has_id,
    has_turnaround,
    is_success,
    has_timestamp,
    measured_latency,
    success_latency,
    coalesce_unknown,
)
from zonepulse.functions.numbers import coalesce_zero, safe_divide
from zonepulse.functions.requests import supported_query_type
from zonepulse.functions.times import epoch_seconds
from zonepulse.operators.offsets import main_backlog
from zonepulse.operators.run_stats import ALL
from zonepulse.operators.zones import nullify_unknown_zones
from zonepulse.parallel.hot_groups import HotGroups
from zonepulse.parallel.joins import join_as_of, look_up
from zonepulse.parallel.percentiles import aggregate_with_percentiles, interpolated
from zonepulse.workspace import materialize

# Backlog band labels and their inclusive lower bounds.
BACKLOG_BANDS = {"0": 0, "1-9": 1, "10-99": 10, "100+": 100}


def scenario_scorecard(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate metrics across runs by scenario, traffic distribution and consumer count.

    Throughput is the mean and standard deviation across runs; hit rate, retry rate and p95 are pooled over events.
    """
    config_cols = ["scenario", "dist", "consumers"]
    run_configs = runs.select("run_id", *config_cols)
    valid_ts = F.when(has_timestamp(), F.col("ts"))
    throughput_stats = (
        events.groupBy("run_id")
        .agg(
            F.try_divide(
                count_outcome(HIT, MISS_OK), F.max(valid_ts) - F.min(valid_ts)
            ).alias("throughput")
        )
        .join(run_configs, "run_id")
        .groupBy(*config_cols)
        .agg(
            F.count("*").alias("run_count"),
            F.avg("throughput").alias("throughput_avg"),
            F.stddev_samp("throughput").alias("throughput_sd"),
        )
    )
    pooled_stats = aggregate_with_percentiles(
        look_up(events, run_configs, BY_RUN, ["seq"]),
        config_cols,
        success_latency(),
        {"p95_ms": interpolated(0.95)},
        F.count("*").alias("events"),
        safe_divide(count_outcome(HIT), count_outcome(HIT, MISS_OK)).alias("hit_rate"),
        safe_divide(count_outcome(RETRY), F.count("*")).alias("retry_rate"),
    )
    return throughput_stats.join(
        pooled_stats.fillna({"p95_ms": 0.0}), config_cols
    ).select(
        *config_cols,
        "run_count",
        "events",
        "throughput_avg",
        "throughput_sd",
        "hit_rate",
        "retry_rate",
        "p95_ms",
    )


def consumer_load_balance(events: DataFrame) -> DataFrame:
    """Compute event counts and busy time per run and consumer; a ``load_ratio`` of 1 is an even share."""
    run_window = Window.partitionBy("run_id")
    return (
        events.groupBy("run_id", coalesce_unknown("consumer_id").alias("consumer_id"))
        .agg(
            F.count("*").alias("events"),
            count_outcome(HIT, MISS_OK).alias("ok_events"),
            count_outcome(RETRY, DLQ).alias("failed_events"),
            coalesce_zero(F.sum(measured_latency()) / 1000).alias("busy_s"),
        )
        .withColumn("share", F.col("events") / F.sum("events").over(run_window))
        .withColumn("load_ratio", F.col("share") * F.count("*").over(run_window))
    )


def queue_wait_breakdown(events: DataFrame) -> DataFrame:
    """Split end-to-end latency into queue wait and processing time, for first attempts and retries."""
    wait_ms = F.greatest(
        (F.col("ts") - F.col("created_at")) * 1000 - F.col("latency_ms"), F.lit(0.0)
    )
    return aggregate_with_percentiles(
        events.filter(
            is_success() & (F.col("latency_ms") > 0) & has_turnaround()
        ).fillna({"retried": False}),
        ["run_id", "outcome", "retried"],
        wait_ms,
        {"wait_p50_ms": interpolated(0.5), "wait_p95_ms": interpolated(0.95)},
        F.count("*").alias("events"),
        F.avg("latency_ms").alias("service_avg_ms"),
        F.avg(wait_ms).alias("wait_avg_ms"),
    )


def latency_by_backlog(
    events: DataFrame, offsets: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute end-to-end latency in seconds by scenario and main backlog band as of request creation."""
    successful_events = events.filter(is_success() & has_turnaround()).select(
        "run_id", "seq", "created_at", "ts"
    )
    events_with_backlog = join_as_of(
        successful_events,
        main_backlog(offsets),
        BY_RUN,
        (F.col("created_at"), F.col("seq")),
        (epoch_seconds("sampled_at"), F.lit(0)),
        HotGroups.find(events.select("run_id").union(offsets.select("run_id")), BY_RUN),
    )
    bands = [
        F.when(F.col("match.lag") >= lower_bound, name)
        for name, lower_bound in reversed(BACKLOG_BANDS.items())
    ]
    banded = look_up(
        events_with_backlog, runs.select("run_id", "scenario"), BY_RUN, ["seq"]
    ).select(
        "scenario",
        F.coalesce(*bands, F.lit(UNKNOWN)).alias("backlog_band"),
        (F.col("ts") - F.col("created_at")).alias("seconds"),
    )
    return aggregate_with_percentiles(
        materialize(banded, "turnarounds"),
        ["scenario", "backlog_band"],
        F.col("seconds"),
        {"p95_s": interpolated(0.95)},
        F.count("*").alias("events"),
        F.avg("seconds").alias("avg_s"),
    )


def service_level_cube(
    events: DataFrame, runs: DataFrame, zones: DataFrame
) -> DataFrame:
    """Build a cube of events, failures, distinct requests and latency by scenario, query type and zone.

    A rolled-up dimension shows ``*``. ``level_no`` is the grouping id: one bit per rolled-up dimension, with
    scenario as the most significant bit.
    """
    normalized = nullify_unknown_zones(events, zones).withColumns(
        {
            "query_type": coalesce_unknown(supported_query_type()),
            "zone_id": coalesce_unknown("zone_id"),
        }
    )
    aggregates = {
        "events": F.count("*"),
        "ok_events": count_outcome(HIT, MISS_OK),
        "retry_events": count_outcome(RETRY),
        "dlq_events": count_outcome(DLQ),
        "ok_ms": F.sum(success_latency()),
        "ok_measured": F.count(success_latency()),
    }
    totals = normalized.groupBy("run_id", "query_type", "zone_id").agg(
        *[v.alias(name) for name, v in aggregates.items()]
    )
    facts = totals.unionByName(
        _additive_request_counts(normalized), allowMissingColumns=True
    )
    dimensions = ["scenario", "query_type", "zone_id"]
    requests_by_level = F.array(*[F.sum(f"requests_{level}") for level in range(4)])
    cube = (
        look_up(
            facts, runs.select("run_id", "scenario"), BY_RUN, dimensions[1:], "left"
        )
        .withColumn("scenario", coalesce_unknown("scenario"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level_no"),
            requests_by_level.alias("credits"),
            *[F.sum(name).alias(name) for name in aggregates],
        )
    )
    return cube.fillna(ALL, dimensions).select(
        "level_no",
        *dimensions,
        "events",
        "ok_events",
        "retry_events",
        "dlq_events",
        coalesce_zero(F.get("credits", F.col("level_no") % 4)).alias("unique_requests"),
        F.try_divide("ok_ms", "ok_measured").alias("avg_ok_ms"),
    )


def _additive_request_counts(events: DataFrame) -> DataFrame:
    """Compute additive distinct request counts, so the cube does not shuffle every id eight times.

    When a subtotal merges several (type, zone) cells of one request, the request is counted only in the first.
    ``requests_N`` holds the counts for the grouping levels whose two low bits are N. A request has one scenario,
    and at most (number of types * number of zones) cells.
    """
    request_cells = (
        events.filter(has_id())
        .groupBy("run_id", "id")
        .agg(
            F.sort_array(F.collect_set(F.struct("query_type", "zone_id"))).alias(
                "footprint"
            )
        )
        .groupBy("run_id", "footprint")
        .agg(F.count("*").alias("requests"))
        .withColumn("cell", F.explode("footprint"))
    )
    cell = F.col("cell")

    def is_first_cell_by(dimension: str) -> Column:
        return ~F.exists(
            "footprint",
            lambda other: (other < cell) & (other[dimension] == cell[dimension]),
        )

    conditions = [
        F.lit(True),
        is_first_cell_by("query_type"),
        is_first_cell_by("zone_id"),
        cell == F.get("footprint", 0),
    ]
    counts = [
        F.when(is_first, F.col("requests")).alias(f"requests_{level}")
        for level, is_first in enumerate(conditions)
    ]
    return request_cells.select("run_id", "cell.*", *counts)
