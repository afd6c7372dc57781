"""Data freshness: the delay before windows, and the failures in them, appear on the dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.functions.barriers import with_optimizer_barrier
from zonepulse.functions.events import BY_RUN
from zonepulse.functions.times import add_seconds, parse_iso_leniently, seconds_between
from zonepulse.operators.incidents import planned_outages
from zonepulse.parallel.joins import look_up
from zonepulse.parallel.percentiles import aggregate_with_percentiles, next_rank


def _parse_ingested_at(windows: DataFrame) -> DataFrame:
    """Parse ``ingested_at`` as a timestamp if needed. Archives store it as a string, which may be malformed."""
    if windows.schema["ingested_at"].dataType == schemas.TIMESTAMP:
        return windows
    return windows.withColumn(
        "ingested_at", with_optimizer_barrier(parse_iso_leniently("ingested_at"))
    )


def window_freshness(windows: DataFrame) -> DataFrame:
    """Compute ``viz_latency_s``, the delay from each window's end to its last write.

    Windows without a parseable ``ingested_at`` are dropped. The delay is negative if the last update
    occurred while the window was still open.
    """
    delay = seconds_between("window_end", "ingested_at").alias("viz_latency_s")
    valid_windows = _parse_ingested_at(windows).dropna(subset="ingested_at")
    return valid_windows.select("run_id", "window_end", "ingested_at", delay)


def freshness_summary(freshness: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Compute the count, min, median, p95 and max of the delays. Percentiles are discrete, not interpolated."""
    delay = F.col("viz_latency_s")
    summary = aggregate_with_percentiles(
        freshness,
        by,
        delay,
        {"p50_s": next_rank(0.5), "p95_s": next_rank(0.95)},
        F.count(delay).alias("samples"),
        F.min(delay).alias("min_s"),
        F.max(delay).alias("max_s"),
    )
    return summary.select(*by, "samples", "min_s", "p50_s", "p95_s", "max_s")


def failure_visibility_delay(
    updates: DataFrame, runs: DataFrame, min_retry_rate: float = 0.1
) -> DataFrame:
    """Find when each planned outage first appeared as an elevated retry rate, including in superseded writes."""
    outages = planned_outages(runs).select(
        "run_id",
        add_seconds("started_at", F.col("down_at_s")).alias("outage_start"),
        "down_duration_s",
    )
    is_outage_visible = (
        (F.col("retry_rate") >= min_retry_rate)
        & (F.col("window_end") > F.col("outage_start"))
        & (F.col("ingested_at") >= F.col("outage_start"))
    )
    return (
        _parse_ingested_at(look_up(updates, outages, BY_RUN, ["write_seq"]))
        .groupBy(*outages.columns)
        .agg(F.min(F.when(is_outage_visible, F.col("ingested_at"))).alias("visible_at"))
        .withColumn("delay_s", seconds_between("outage_start", "visible_at"))
        .withColumn(
            "seen_while_down",
            (F.col("delay_s") < F.col("down_duration_s")).eqNullSafe(True),
        )
        .drop("down_duration_s")
    )
