"""Time series for the five dashboard panels. Windows are assigned to time buckets by ``window_end``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.events import BY_RUN, coalesce_unknown
from zonepulse.functions.times import add_seconds, bucket_start
from zonepulse.parallel.joins import look_up
from zonepulse.workspace import materialize

# Series per panel, as (name, aggregate function, window metric). Windows overlap, so counts are never summed.
PANELS = {
    "throughput": [("throughput_max", F.max, "throughput_per_min")],
    "latency": [
        ("p50_ms_avg", F.avg, "latency_p50_ms"),
        ("p95_ms_avg", F.avg, "latency_p95_ms"),
    ],
    "hit_rate": [("hit_rate_avg", F.avg, "hit_rate")],
    "retry_rate": [("retry_rate_avg", F.avg, "retry_rate")],
    "outcomes": [
        ("ok_max", F.max, "ok_events"),
        ("retry_max", F.max, "retry_events"),
        ("dlq_max", F.max, "dlq_count"),
    ],
}

LOOKBACK_S = 30 * 60
BUCKET_S = 60
ZOOM_LEVELS_S = (60, 600, 3600)


def _panel_aggregates(panels: Sequence[str]) -> list[Column]:
    return [
        agg_fn(metric).alias(name)
        for panel in panels
        for name, agg_fn, metric in PANELS[panel]
    ]


def recent_windows(
    windows: DataFrame, as_of: datetime | None = None, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Return windows ending within ``lookback_s`` before ``as_of``, which defaults to each run's latest window end."""
    if as_of is None:
        latest_ends = windows.groupBy("run_id").agg(F.max("window_end").alias("_as_of"))
        with_as_of = look_up(
            windows, materialize(latest_ends, "ends"), BY_RUN, ["window_end"]
        )
    else:
        with_as_of = windows.withColumn("_as_of", F.lit(as_of))
    in_lookback = F.col("window_end").between(
        add_seconds("_as_of", -lookback_s), F.col("_as_of")
    )
    return with_as_of.filter(in_lookback).drop("_as_of")


def panel_series(
    windows: DataFrame,
    bucket_s: int = BUCKET_S,
    panels: Sequence[str] = tuple(PANELS),
    by: Sequence[str] = BY_RUN,
) -> DataFrame:
    """Aggregate the selected panels' metrics per non-empty time bucket, ignoring nulls."""
    return windows.groupBy(
        *by, bucket_start("window_end", bucket_s).alias("bucket_start")
    ).agg(*_panel_aggregates(panels))


def dashboard(
    windows: DataFrame,
    as_of: datetime | None = None,
    lookback_s: int = LOOKBACK_S,
    bucket_s: int = BUCKET_S,
) -> DataFrame:
    """Compute all five panels for each run from its recent windows."""
    return panel_series(recent_windows(windows, as_of, lookback_s), bucket_s)


def history_rollup(
    windows: DataFrame, runs: DataFrame, zoom_levels_s: Sequence[int] = ZOOM_LEVELS_S
) -> DataFrame:
    """Roll up the full panel history per scenario, aggregating each bucket size directly from the windows."""
    return (
        look_up(
            windows, runs.select("run_id", "scenario"), BY_RUN, ["window_end"], "left"
        )
        .withColumn("bucket_s", F.explode(F.lit(list(zoom_levels_s))))
        .groupBy(
            coalesce_unknown("scenario").alias("scenario"),
            "bucket_s",
            bucket_start("window_end", F.col("bucket_s")).alias("bucket_start"),
        )
        .agg(F.count("*").alias("windows"), *_panel_aggregates(tuple(PANELS)))
    )
