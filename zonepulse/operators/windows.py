"""Throughput, latency, hit rate and retry rate over event-time windows.

Windows are epoch-aligned and end-exclusive. Empty windows produce no rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.functions.events import (
    BY_RUN,
    DLQ,
    HIT,
    MISS_OK,
    RETRY,
    count_outcome,
    is_success,
    has_timestamp,
    coalesce_unknown,
)
from zonepulse.functions.numbers import safe_divide, rounded_ratio
from zonepulse.functions.times import seconds_between, to_micros, format_utc_timestamp
from zonepulse.operators.zones import nullify_unknown_zones
from zonepulse.parallel.ordering import latest_per_key
from zonepulse.parallel.percentiles import aggregate_with_percentiles, nearest_rank

# Default window length, slide and allowed lateness.
WINDOW_S = 60
SLIDE_S = 30
WINDOW = f"{WINDOW_S} seconds"
SLIDE = f"{SLIDE_S} seconds"
LATENESS = "2 minutes"

_LATENCY_PERCENTILES = {"latency_p50_ms": 0.5, "latency_p95_ms": 0.95}
_TWO_MILLENNIA_US = to_micros(2000 * 366 * 86_400)


def _outcome_counts() -> list[Column]:
    return [
        F.count("*").alias("total_events"),
        count_outcome(HIT, MISS_OK).alias("ok_events"),
        count_outcome(HIT).alias("hit_events"),
        count_outcome(MISS_OK).alias("miss_ok_events"),
        count_outcome(RETRY).alias("retry_events"),
        count_outcome(DLQ).alias("dlq_count"),
    ]


def _bounds() -> dict[str, Column]:
    return {"window_start": F.col("window.start"), "window_end": F.col("window.end")}


def _window_latency() -> Column:
    # Unlike run statistics, window metrics include zero and negative latencies.
    return F.when(is_success(), F.col("latency_ms"))


def window_rates(counts: DataFrame, rounded: bool = True) -> DataFrame:
    """Add ``throughput_per_min``, ``hit_rate`` (over successful events) and ``retry_rate`` (over all events).

    Throughput divides by the full window length, even for partial windows. If ``rounded`` is set, rates are
    rounded to four decimal places, and throughput and latencies to two.
    """
    throughput = F.col("ok_events") / (
        seconds_between("window_start", "window_end") / 60
    )
    rates = {
        "hit_rate": ("hit_events", "ok_events"),
        "retry_rate": ("retry_events", "total_events"),
    }
    if not rounded:
        unrounded_rates = {
            name: safe_divide(*operands) for name, operands in rates.items()
        }
        return counts.withColumns({"throughput_per_min": throughput, **unrounded_rates})
    return counts.withColumns(
        {"throughput_per_min": F.round(throughput, 2)}
        | {name: F.round(name, 2) for name in _LATENCY_PERCENTILES}
        | {
            name: rounded_ratio(*operands, decimals=4)
            for name, operands in rates.items()
        }
    )


def window_metrics(
    events: DataFrame,
    window: str = WINDOW,
    slide: str = SLIDE,
    by: Sequence[str] = BY_RUN,
    lateness: str | None = None,
    **more: Column,
) -> DataFrame:
    """Compute the eleven metrics and any ``more`` aggregates per ``event_time`` window, in batch or streaming.

    ``lateness`` sets the watermark delay: streaming windows accept late events until event time is that far
    past their end. Percentiles come from a bounded-size sketch with a relative rank error of at most 1/10,000.
    """
    # The streaming watermark starts at the epoch, which would close all pre-epoch windows. Shift event time forward
    # by a whole number of slides, enough to put any four-digit year after the epoch, then shift the bounds back.
    slide_us = F.unix_micros(F.expr(f"timestamp_micros(0) + INTERVAL '{slide}'"))
    shift_us = _TWO_MILLENNIA_US + F.pmod(F.lit(-_TWO_MILLENNIA_US), slide_us)
    shifted = events.withColumn(
        "event_time", F.timestamp_micros(F.unix_micros("event_time") + shift_us)
    )
    bounds = {
        name: F.timestamp_micros(F.unix_micros(bound) - shift_us)
        for name, bound in _bounds().items()
    }

    percentiles = F.percentile_approx(
        _window_latency(), list(_LATENCY_PERCENTILES.values()), 10_000
    )
    latencies = {
        name: F.get("latencies", index)
        for index, name in enumerate(_LATENCY_PERCENTILES)
    }
    counts = (
        (with_watermark(shifted, lateness) if lateness else shifted)
        .groupBy(*by, F.window("event_time", window, slide))
        .agg(
            *_outcome_counts(),
            percentiles.alias("latencies"),
            *[value.alias(name) for name, value in more.items()],
        )
        .withColumns(bounds | latencies)
    )
    return window_rates(counts).select(
        *by, *bounds, *schemas.WINDOW_METRICS.names, *more
    )


def exact_window_metrics(
    events: DataFrame,
    window: str = WINDOW,
    slide: str = SLIDE,
    by: Sequence[str] = BY_RUN,
    rounded: bool = True,
) -> DataFrame:
    """Compute window metrics by ``ts`` from a complete event log, with exact percentiles and no late events dropped."""
    windowed = (
        events.filter(has_timestamp())
        .select(
            *by,
            "outcome",
            "latency_ms",
            F.window(F.timestamp_seconds("ts"), window, slide),
        )
        .withColumns(_bounds())
    )
    percentiles = {name: nearest_rank(p) for name, p in _LATENCY_PERCENTILES.items()}
    counts = aggregate_with_percentiles(
        windowed, [*by, *_bounds()], _window_latency(), percentiles, *_outcome_counts()
    )
    return window_rates(counts, rounded).select(
        *by, *_bounds(), *schemas.WINDOW_METRICS.names
    )


def zone_window_metrics(
    events: DataFrame, zones: DataFrame, window: str = "300 seconds"
) -> DataFrame:
    """Compute unrounded metrics per zone and tumbling window across all runs."""
    normalized = nullify_unknown_zones(events, zones).withColumn(
        "zone_id", coalesce_unknown("zone_id")
    )
    return exact_window_metrics(
        normalized, window, window, ["zone_id"], rounded=False
    ).select(
        "zone_id",
        "window_start",
        "total_events",
        "ok_events",
        "dlq_count",
        "throughput_per_min",
        "hit_rate",
        "retry_rate",
        *_LATENCY_PERCENTILES,
    )


def with_watermark(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Set a watermark so windows accept late events until event time is ``lateness`` past their end."""
    return events.withWatermark("event_time", lateness)


def with_window_doc_id(windows: DataFrame) -> DataFrame:
    """Add ``doc_id``, the upsert key built from the window bounds formatted as UTC strings."""
    return windows.withColumn(
        "doc_id",
        F.concat_ws(
            "_",
            format_utc_timestamp("window_start"),
            format_utc_timestamp("window_end"),
        ),
    )


def current_windows(updates: DataFrame) -> DataFrame:
    """Rebuild the current window index from a write log, keeping the entire latest row for each window."""
    return latest_per_key(updates, ["run_id", "window_start"], ["write_seq"])
