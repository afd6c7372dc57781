"""Data quality checks for windows: gaps, outliers and late events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.events import BY_RUN, has_timestamp
from zonepulse.functions.times import add_seconds, seconds_between
from zonepulse.operators.windows import SLIDE_S
from zonepulse.parallel.hot_groups import HotGroups
from zonepulse.parallel.joins import look_up
from zonepulse.parallel.percentiles import aggregate_with_percentiles, interpolated
from zonepulse.parallel.running import running_max, previous, with_running_aggregates
from zonepulse.workspace import materialize

SCORED_MEASURES = ("throughput_per_min", "latency_p95_ms", "retry_rate")
AUDITED_ALLOWANCES_S = (0, 30, 120, 600, 3600)

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SD = 1.4826


def window_gaps(windows: DataFrame, slide_s: int = SLIDE_S) -> DataFrame:
    """Find the ranges of missing windows between each run's consecutive observed windows."""
    starts = windows.select("run_id", "window_start").distinct()
    gap_s = seconds_between("earlier", "window_start")
    return (
        with_running_aggregates(
            starts,
            BY_RUN,
            ["window_start"],
            HotGroups.find(windows, BY_RUN),
            earlier=previous("window_start"),
        )
        .filter(gap_s > slide_s)
        .select(
            "run_id",
            add_seconds("earlier", slide_s).alias("first_missing"),
            add_seconds("window_start", -slide_s).alias("last_missing"),
            (F.floor(gap_s / slide_s) - 1).alias("missing_windows"),
        )
    )


def anomaly_scores(
    windows: DataFrame, metrics: Sequence[str] = SCORED_MEASURES
) -> DataFrame:
    """Compute a robust z-score for each window metric, relative to its run's median.

    Uses the median and median absolute deviation (MAD) because they are robust to the outliers being detected.
    The score is null when the MAD is 0.
    """
    series_keys = ["run_id", "metric"]
    unpivoted = windows.unpivot(
        ["run_id", "window_start"], list(metrics), "metric", "observed"
    )
    observations = materialize(unpivoted.dropna(subset="observed"), "observations")
    hot_groups = HotGroups.find(observations, series_keys)
    deviation = F.col("observed") - F.col("run_median")
    for name, value in (
        ("run_median", F.col("observed")),
        ("run_mad", F.abs(deviation)),
    ):
        medians = aggregate_with_percentiles(
            observations, series_keys, value, {name: interpolated(0.5)}, hot=hot_groups
        )
        observations = look_up(
            observations, materialize(medians, name), series_keys, ["window_start"]
        )
    return observations.withColumn(
        "score", F.try_divide(deviation, _MAD_TO_SD * F.col("run_mad"))
    )


def lateness_allowance_audit(
    events: DataFrame,
    allowances_s: Sequence[int] = AUDITED_ALLOWANCES_S,
    slide_s: int = SLIDE_S,
) -> DataFrame:
    """Count the events that would be dropped from one or both of their two windows, per run and allowed lateness.

    ``front`` is the maximum ``ts`` seen in the run before the event arrived. A window closes once the
    watermark (``front`` minus the allowed lateness) reaches its end.
    """
    timestamped = events.filter(has_timestamp()).select("run_id", "seq", "ts")
    with_max_ts = with_running_aggregates(
        timestamped, BY_RUN, ["seq"], front=running_max("ts", include_current=False)
    )
    first_end = F.floor("ts") - F.pmod(F.floor("ts"), F.lit(slide_s)) + slide_s

    def count_late_events(allowance_s: int) -> Column:
        first_closed, both_closed = (
            first_end + offset_s <= F.col("front") - allowance_s
            for offset_s in (0, slide_s)
        )
        return F.struct(
            F.lit(allowance_s).alias("allowance_s"),
            F.count("*").alias("events"),
            F.count_if(F.col("ts") < F.col("front")).alias("out_of_order"),
            F.count_if(first_closed & ~both_closed).alias("lost_one"),
            F.count_if(both_closed).alias("lost_both"),
        )

    per_run = with_max_ts.groupBy("run_id").agg(
        F.array(*map(count_late_events, allowances_s)).alias("losses")
    )
    return per_run.select("run_id", F.inline("losses"))
