"""Request demand analysis: per-zone traffic, popularity skew and bounded-memory sketches."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.events import (
    DLQ,
    HIT,
    MISS_OK,
    count_outcome,
    has_id,
    has_timestamp,
    measured_latency,
    outcome_is,
)
from zonepulse.functions.numbers import safe_divide
from zonepulse.functions.requests import (
    COMPARISON,
    MAIN_TOPIC,
    effective_threshold,
    on_topic,
    query_type_is,
)
from zonepulse.functions.times import bucket_start
from zonepulse.operators.zone_stats import zone_count
from zonepulse.operators.zones import filter_known_zones
from zonepulse.parallel.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_ZIPF_EXPONENT = 10.0

# 2 ** 15 registers: at most 32 KiB per sketch, and a standard error near 0.6%.
_SKETCH_PRECISION = 15


def zone_demand_profile(
    zones: DataFrame, buildings: DataFrame, requests: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the building count, request counts and service metrics for each zone."""
    building_counts = zone_count(buildings, zones, [0.0]).select(
        "zone_id", F.col("n").alias("n_buildings")
    )
    zone_ids = F.array("zone_id", F.when(query_type_is(COMPARISON), F.col("zone_id_b")))
    request_counts = (
        requests.where(on_topic(MAIN_TOPIC))
        .select(F.posexplode(zone_ids).alias("role", "zone_id"))
        .groupBy("zone_id")
        .agg(
            F.count_if(F.col("role") == 0).alias("asked"),
            F.count_if(F.col("role") == 1).alias("asked_as_second"),
        )
    )
    miss_ms = F.when(outcome_is(MISS_OK), measured_latency())
    service_metrics = events.groupBy("zone_id").agg(
        count_outcome(DLQ).alias("dlq_events"),
        safe_divide(count_outcome(HIT), count_outcome(HIT, MISS_OK)).alias("hit_rate"),
        (F.sum(miss_ms) / 1000).alias("compute_s"),
        F.avg(miss_ms).alias("miss_avg_ms"),
    )
    profile = building_counts.join(request_counts, "zone_id", "left").join(
        service_metrics, "zone_id", "left"
    )
    return profile.fillna(0, profile.drop("miss_avg_ms").columns)


def zone_requests(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Return main-topic messages of any query type that reference a known zone."""
    return filter_known_zones(requests.where(on_topic(MAIN_TOPIC)), zones)


def zone_traffic(
    requests: DataFrame, zones: DataFrame, window_s: int = 300
) -> DataFrame:
    """Count messages per zone and time window across all runs, using a single aggregation to support streaming."""
    window_start = bucket_start("arrived_at", window_s).alias("window_start")
    return (
        zone_requests(requests, zones)
        .groupBy(window_start, "zone_id")
        .agg(F.count("*").alias("messages"))
    )


def top_zones(traffic: DataFrame, zones: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most requested zones in each ``zone_traffic`` window, with their share of its messages."""
    window_spec = Window.partitionBy("window_start")
    return (
        traffic.withColumn(
            "zone_rank",
            F.row_number().over(window_spec.orderBy(F.desc("messages"), "zone_id")),
        )
        .withColumn("share", F.col("messages") / F.sum("messages").over(window_spec))
        .where(F.col("zone_rank") <= top_n)
        .join(zones.select("zone_id", "zone_name"), "zone_id")
        .select(
            "window_start", "zone_rank", "zone_id", "zone_name", "messages", "share"
        )
    )


def zone_popularity_fit(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Fit a Zipf exponent to each run's per-zone request counts: 0 for uniform demand, null for a single zone.

    The likelihood depends on the counts only through the mean log rank, so Spark aggregates each run to
    that statistic and the fit needs only one row per run.
    """
    counts = (
        zone_requests(requests, zones)
        .groupBy("run_id", "zone_id")
        .agg(F.count("*").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("n")))
    run_stats = (
        counts.withColumn("log_rank", F.log(rank))
        .groupBy("run_id")
        .agg(
            F.sum("n").alias("messages"),
            F.count("*").alias("zones_asked"),
            (F.sum(F.col("n") * F.col("log_rank")) / F.sum("n")).alias("mean_log_rank"),
            (F.min("n") == F.max("n")).alias("is_even"),
        )
    )
    fitted = F.pandas_udf(_fit_zipf_exponents, "double")("zones_asked", "mean_log_rank")
    exponent = F.when(
        F.col("zones_asked") > 1, F.when(F.col("is_even"), 0.0).otherwise(fitted)
    )
    return run_stats.select(
        "run_id", "messages", "zones_asked", exponent.alias("exponent")
    )


def _fit_zipf_exponents(sizes: pd.Series, mean_log_ranks: pd.Series) -> pd.Series:
    """Use bisection to find the exponent whose expected log rank matches the observed mean.

    The expected log rank decreases monotonically as the exponent increases.
    """
    exponents = pd.Series(0.0, index=sizes.index)
    for size, observed in mean_log_ranks.groupby(sizes):
        log_ranks = np.log(np.arange(1, size + 1))
        low = np.zeros(len(observed))
        high = np.full(len(observed), MAX_ZIPF_EXPONENT)
        for _ in range(56):
            mid = (low + high) / 2
            weights = np.exp(-np.outer(mid, log_ranks))
            is_too_low = (weights * log_ranks).sum(
                axis=1
            ) > observed.to_numpy() * weights.sum(axis=1)
            low = np.where(is_too_low, mid, low)
            high = np.where(is_too_low, high, mid)
        exponents[observed.index] = high
    return exponents


def request_sketches(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the exact ``events`` count and a HyperLogLog ``sketch`` of requests per zone and UTC hour."""
    hour_start = bucket_start(F.timestamp_seconds("ts"), 3600).alias("hour_start")
    sketch = F.hll_sketch_agg(F.xxhash64("run_id", "id"), _SKETCH_PRECISION).alias(
        "sketch"
    )
    valid_events = filter_known_zones(events.where(has_timestamp() & has_id()), zones)
    return valid_events.groupBy("zone_id", hour_start).agg(
        F.count("*").alias("events"), sketch
    )


def unique_requests_by_hour(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative distinct request counts for each zone."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("zone_id").orderBy("hour_start")
    )
    return sketches.select(
        "zone_id",
        "hour_start",
        "events",
        F.hll_sketch_estimate("sketch").alias("requests_in_hour"),
        F.hll_sketch_estimate(cumulative_sketch).alias("requests_to_date"),
    )


def unique_requests_between(
    sketches: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Estimate distinct ``requests`` per zone over the hours starting in ``[start, end)``."""
    in_range = sketches.where(
        (F.col("hour_start") >= start) & (F.col("hour_start") < end)
    )
    return in_range.groupBy("zone_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("requests")
    )


def heavy_hitter_requests(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the most frequent combinations of query type, zone and threshold using a frequent-items sketch.

    Every combination with at least ``min_share`` of the messages is returned, and none below ``min_share / 2``.
    Sketch size depends only on ``min_share``, and the count error is at most ``min_share / 4`` of all messages.
    """
    max_error = min_share / 4
    # Adding zero normalizes -0.0 to 0.0 so both count as the same item.
    parameters = F.struct(
        "query_type", "zone_id", (effective_threshold() + 0.0).alias("confidence_min")
    )
    complete_requests = requests.where(on_topic(MAIN_TOPIC)).dropna(
        subset=["query_type", "zone_id"]
    )
    items = complete_requests.select(parameters.alias("item"))
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(3.5 / max_error)
    frequent_items = F.call_function(
        "approx_top_k", F.to_json("item"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        items.agg(F.count("*").alias("all_messages"), frequent_items.alias("frequent"))
        .select("all_messages", F.inline("frequent").alias("item", "messages"))
        .where(F.col("messages") >= (min_share - max_error) * F.col("all_messages"))
        .withColumn("item", F.from_json("item", items.schema["item"].dataType))
        .select("item.*", "messages")
    )
