"""Per-run summaries of window metrics and backlog series, and scenario comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.functions.events import BY_RUN
from zonepulse.functions.numbers import coalesce_zero
from zonepulse.operators.backlog import backlog_summary
from zonepulse.parallel.running import count, with_running_aggregates

# Decimal places for each floating-point metric in reports.
REPORT_DECIMALS = {
    "throughput_max_per_min": 2,
    "throughput_avg_per_min": 2,
    "p50_ms_avg": 2,
    "p95_ms_max": 2,
    "hit_rate_avg": 4,
    "retry_rate_max": 4,
    "backlog_max": 1,
    "backlog_avg": 1,
    "recovery_time_s": 2,
    "drain_time_main_s": 2,
}


def window_summary(windows: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Compute maxima and unweighted means over each run's windows, treating null metrics as 0.

    ``dlq_total`` sums overlapping windows, so the default window settings count each DLQ event twice.
    """
    return windows.groupBy(*by).agg(
        F.count("*").alias("windows"),
        F.max(coalesce_zero("throughput_per_min")).alias("throughput_max_per_min"),
        F.avg(coalesce_zero("throughput_per_min")).alias("throughput_avg_per_min"),
        F.avg(coalesce_zero("latency_p50_ms")).alias("p50_ms_avg"),
        F.max(coalesce_zero("latency_p95_ms")).alias("p95_ms_max"),
        F.avg(coalesce_zero("hit_rate")).alias("hit_rate_avg"),
        F.max(coalesce_zero("retry_rate")).alias("retry_rate_max"),
        F.sum(coalesce_zero("dlq_count")).alias("dlq_total"),
    )


def scenario_summary(
    windows: DataFrame, backlog_samples: DataFrame, by: Sequence[str] = BY_RUN
) -> DataFrame:
    """Return the twelve unrounded summary metrics for every run that has windows or backlog samples.

    Window metrics are 0 for runs without windows; backlog metrics are null for runs without samples.
    """
    window_stats = window_summary(windows, by)
    return (
        window_stats.join(backlog_summary(backlog_samples, by), list(by), "full")
        .fillna(0, window_stats.drop(*by).columns)
        .select(*by, *schemas.SUMMARY_METRICS.names)
    )


def round_summaries(summaries: DataFrame) -> DataFrame:
    """Round summary metrics to the precision used in reports."""
    return summaries.withColumns(
        {name: F.round(name, decimals) for name, decimals in REPORT_DECIMALS.items()}
    )


def recent_summaries_by_scenario(
    summaries: DataFrame, runs: DataFrame, depth: int
) -> DataFrame:
    """Return the summaries of the last ``depth`` runs per ``scenario``, ranked by ``recency`` (1 is the latest)."""
    joined = summaries.join(runs.select("run_id", "scenario", "started_at"), "run_id")
    recency = F.row_number().over(
        Window.partitionBy("scenario").orderBy(F.desc("started_at"), F.desc("run_id"))
    )
    return (
        joined.withColumn("recency", recency)
        .filter(F.col("recency") <= depth)
        .drop("started_at")
    )


def latest_summary_by_scenario(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the latest run summary per scenario, with a ``scenario`` column; reruns supersede earlier runs."""
    return recent_summaries_by_scenario(summaries, runs, 1).drop("recency")


def compare_summary_metrics(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return both values and their ``ratio`` per current scenario and metric (``figure``), null where undefined."""

    def unpivot_metrics(summaries: DataFrame, value_col: str) -> DataFrame:
        metrics = [F.col(name).cast("double") for name in schemas.SUMMARY_METRICS.names]
        return summaries.select("scenario", *metrics).unpivot(
            "scenario", None, "figure", value_col
        )

    return (
        unpivot_metrics(current, "current_value")
        .join(
            unpivot_metrics(previous, "previous_value"), ["scenario", "figure"], "left"
        )
        .withColumn("ratio", F.try_divide("current_value", "previous_value"))
    )


def scenario_comparison(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per scenario from its latest summarized run, with ``row_no`` ordered by scenario name."""
    numbered = with_running_aggregates(
        latest_summary_by_scenario(summaries, runs), [], ["scenario"], row_no=count()
    )
    return numbered.select(
        "scenario",
        F.col("row_no").cast("int"),
        "run_id",
        *schemas.SUMMARY_METRICS.names
    )
