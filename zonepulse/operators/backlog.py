"""Peak backlog and recovery time per run. Zeros caused by failed polls are treated as real measurements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.events import BY_RUN
from zonepulse.parallel.joins import look_up
from zonepulse.workspace import materialize

# A backlog has recovered once it drops to this fraction of its peak, or to this many messages.
RECOVERED_FRACTION = 0.05
RECOVERED_MESSAGES = 1


def backlog_summary(
    samples: DataFrame,
    group_cols: Sequence[str] = BY_RUN,
    recovery_fraction: float = RECOVERED_FRACTION,
) -> DataFrame:
    """Compute backlog size, ``lag_total`` recovery time and ``lag_main`` drain time per run.

    Each duration is measured from that lag's first peak to the first sample where it has recovered or, for the
    main topic, reached zero. If that never happens, it is measured to the last sample and ``recovered`` or
    ``drained`` is false. Uses two aggregations and a join to avoid sorting each run.
    """
    t_rel = F.col("t_rel")

    def get_first_peak_time(lag_col: str) -> Column:
        return F.min_by(t_rel, F.struct(-F.col(lag_col), t_rel))

    peaks = samples.groupBy(*group_cols).agg(
        F.max("lag_total").alias("peak_total"),
        get_first_peak_time("lag_total").alias("peak_at_s"),
        F.max("lag_main").alias("peak_main"),
        get_first_peak_time("lag_main").alias("main_peak_at_s"),
    )
    recovery_threshold = F.greatest(
        F.lit(RECOVERED_MESSAGES), recovery_fraction * F.col("peak_total")
    )
    recovered_at = F.min(
        F.when(
            (t_rel >= F.col("peak_at_s")) & (F.col("lag_total") <= recovery_threshold),
            t_rel,
        )
    )
    drained_at = F.min(
        F.when((t_rel >= F.col("main_peak_at_s")) & (F.col("lag_main") == 0), t_rel)
    )
    return (
        look_up(samples, materialize(peaks, "peaks"), group_cols, ["t_rel"])
        .groupBy(*peaks.columns)
        .agg(
            F.max("lag_total").cast("double").alias("backlog_max"),
            F.avg("lag_total").alias("backlog_avg"),
            recovered_at.isNotNull().alias("recovered"),
            (F.coalesce(recovered_at, F.max(t_rel)) - F.col("peak_at_s")).alias(
                "recovery_time_s"
            ),
            drained_at.isNotNull().alias("drained"),
            (F.coalesce(drained_at, F.max(t_rel)) - F.col("main_peak_at_s")).alias(
                "drain_time_main_s"
            ),
        )
    )


def backlog_recovery(
    samples: DataFrame,
    group_cols: Sequence[str] = BY_RUN,
    recovery_fraction: float = RECOVERED_FRACTION,
) -> DataFrame:
    """Return recovery and drain times to two decimals, with flags for whether each completed before sampling ended."""
    return backlog_summary(samples, group_cols, recovery_fraction).select(
        *group_cols,
        "peak_total",
        "peak_at_s",
        "recovered",
        F.round("recovery_time_s", 2).alias("recovery_time_s"),
        "peak_main",
        "drained",
        F.round("drain_time_main_s", 2).alias("drain_time_main_s"),
    )
