"""Jobs that write report files: statistics, backlog series, windows, freshness, summaries and comparisons.

Each job overwrites the reports of its input runs, even when a run produces no rows, and leaves other runs
unchanged. Values in the files are rounded for readability. The returned DataFrames keep full precision unless
they are read back from those files.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, MapType

from zonepulse import schemas
from zonepulse.functions.times import epoch_seconds
from zonepulse.operators.freshness import freshness_summary, window_freshness
from zonepulse.operators.offsets import backlog_series
from zonepulse.operators.run_history import running_stats
from zonepulse.operators.run_stats import run_stats
from zonepulse.operators.summaries import (
    compare_summary_metrics,
    round_summaries,
    scenario_comparison,
    scenario_summary,
)
from zonepulse.operators.windows import exact_window_metrics, window_rates
from zonepulse.parallel.joins import look_up
from zonepulse.schemas import DOUBLE, TIMESTAMP, LONG, STRING, build_schema
from zonepulse.sources.reports import RunReport, TableReport, read_scenario_files
from zonepulse.sources.summary_files import read_summary_files
from zonepulse.workspace import materialize

RUN_STATS = RunReport(
    "stats",
    build_schema(
        total_events=LONG,
        unique_requests=LONG,
        duration_s=DOUBLE,
        throughput_ok_per_s=DOUBLE,
        p50_ms=DOUBLE,
        p95_ms=DOUBLE,
        retry_rate_pct=DOUBLE,
        dlq_rate_pct=DOUBLE,
        recovery_rate_pct=DOUBLE,
        recovered_count=LONG,
        dlq_count=LONG,
        outcomes=MapType(STRING, LONG),
        by_type=MapType(
            STRING,
            build_schema(
                total=LONG,
                hit=LONG,
                miss_ok=LONG,
                retry=LONG,
                dlq=LONG,
                p50_ms=DOUBLE,
                p95_ms=DOUBLE,
            ),
        ),
    ),
    file_format="json",
)
SUMMARIES = RunReport("summaries", schemas.SUMMARY_METRICS, file_format="json")

# Use a decimal because a double epoch timestamp would be written in scientific notation.
BACKLOG = RunReport(
    "backlog",
    build_schema(schemas.BACKLOG_FIELDS, ts=DecimalType(15, 3)),
    order=["t_rel", "ts"],
)
WINDOWS = RunReport(
    "windows",
    build_schema(schemas.WINDOW_BOUNDS, schemas.WINDOW_METRICS),
    order=["window_end"],
)
FRESHNESS = RunReport(
    "freshness",
    build_schema(window_end=TIMESTAMP, ingested_at=TIMESTAMP, viz_latency_s=DOUBLE),
    order=["window_end"],
)
FRESHNESS_SUMMARY = RunReport(
    "freshness_summary",
    build_schema(samples=LONG, min_s=DOUBLE, p50_s=DOUBLE, p95_s=DOUBLE, max_s=DOUBLE),
)

SCENARIO_COMPARISON = TableReport(
    "scenario_comparison",
    build_schema(build_schema(scenario=STRING), schemas.SUMMARY_METRICS),
    order=["scenario"],
)
RUN_COMPARISON = TableReport(
    "run_comparison",
    build_schema(build_schema(scenario=STRING, run_id=LONG), schemas.SUMMARY_METRICS),
    order=["scenario", "run_id"],
)
SUMMARY_CHANGES = TableReport(
    "summary_changes",
    build_schema(
        scenario=STRING,
        figure=STRING,
        current_value=DOUBLE,
        previous_value=DOUBLE,
        ratio=DOUBLE,
    ),
    order=["scenario", "figure"],
)


def _round_fractions(df: DataFrame, decimals: int, **overrides: int) -> DataFrame:
    double_columns = [field.name for field in df.schema if field.dataType == DOUBLE]
    return df.withColumns(
        {name: F.round(name, overrides.get(name, decimals)) for name in double_columns}
    )


def report_run_stats(
    events: DataFrame, report_dir: str, runs: DataFrame | None = None
) -> DataFrame:
    """Write each run's statistics as JSON. A run in ``runs`` with no events reports only a total of 0."""
    stats = run_stats(events)
    if runs is not None:
        stats = stats.join(runs.select("run_id"), "run_id", "full").fillna(
            {"total_events": 0}
        )
    stats = materialize(stats, "stats")
    RUN_STATS.write(stats, report_dir)
    return stats


def _union_run_ids(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, [df.select("run_id") for df in dfs])


def export_backlog(series: DataFrame, report_dir: str) -> None:
    """Write each run's backlog samples as CSV in time order."""
    BACKLOG.write(series, report_dir)


def sample_backlog(offsets: DataFrame, events: DataFrame, report_dir: str) -> DataFrame:
    """Write each run's backlog series: consumer lag and cumulative event statistics at each poll."""
    series = materialize(
        running_stats(events, materialize(backlog_series(offsets), "polls")), "series"
    )
    rounded = _round_fractions(
        series.withColumn("ts", epoch_seconds("sampled_at")), 3, t_rel=2
    )
    BACKLOG.write(rounded, report_dir, covered=_union_run_ids(offsets, events))
    return series


def export_windows(windows: DataFrame, report_dir: str) -> None:
    """Write each run's windows as CSV in time order, with the window bounds and the eleven metrics."""
    WINDOWS.write(windows, report_dir)


def report_freshness(windows: DataFrame, report_dir: str) -> DataFrame:
    """Write each window's visibility latency and a latency summary per run."""
    freshness = materialize(window_freshness(windows), "freshness")
    FRESHNESS.write(_round_fractions(freshness, 2), report_dir, covered=windows)
    FRESHNESS_SUMMARY.write(
        _round_fractions(freshness_summary(freshness), 1), report_dir, covered=windows
    )
    return freshness


def write_summaries(
    summaries: DataFrame, report_dir: str, covered_runs: DataFrame | None = None
) -> DataFrame:
    """Write each run's summary metrics as JSON."""
    summaries = materialize(summaries, "summaries")
    SUMMARIES.write(round_summaries(summaries), report_dir, covered_runs)
    return summaries


def summarize_runs(
    windows: DataFrame, report_dir: str, run_ids: Sequence[int] | None = None
) -> DataFrame:
    """Summarize the given runs (default: all) from their windows and any backlog series in ``report_dir``."""
    inputs, covered_runs = [
        windows,
        BACKLOG.read(windows.sparkSession, report_dir),
    ], None
    if run_ids is not None:
        inputs = [df.filter(F.col("run_id").isin(list(run_ids))) for df in inputs]
        covered_runs = windows.sparkSession.createDataFrame(
            [(run_id,) for run_id in run_ids], "run_id long"
        )
    windows, series = inputs
    lags = materialize(
        series.select("run_id", "t_rel", "lag_main", "lag_total"), "lags"
    )
    return write_summaries(scenario_summary(windows, lags), report_dir, covered_runs)


def compare_scenarios(runs: DataFrame, report_dir: str) -> DataFrame:
    """Write the scenario comparison from the summaries in ``report_dir``, using each scenario's latest run."""
    summaries = SUMMARIES.read(runs.sparkSession, report_dir)
    comparison = materialize(scenario_comparison(summaries, runs), "comparison")
    SCENARIO_COMPARISON.write(comparison, report_dir)
    return comparison


def compare_scenario_files(
    spark: SparkSession, input_dir: str, report_dir: str
) -> DataFrame:
    """Write the scenario comparison from ``SCENARIO_aggregated.csv`` (windows) and ``SCENARIO_backlog.csv`` files."""
    windows = read_scenario_files(spark, input_dir, "_aggregated.csv", WINDOWS.schema)
    series = read_scenario_files(spark, input_dir, "_backlog.csv", BACKLOG.schema)
    comparison = materialize(
        round_summaries(scenario_summary(windows, series, ["scenario"])), "comparison"
    )
    SCENARIO_COMPARISON.write(comparison, report_dir)
    return comparison


def gather_summary_files(
    spark: SparkSession, input_dir: str, report_dir: str
) -> DataFrame:
    """Write the scenario comparison from a directory of JSON summaries, one per scenario."""
    comparison = materialize(read_summary_files(spark, input_dir), "comparison")
    SCENARIO_COMPARISON.write(comparison, report_dir)
    return comparison


def compare_summary_folders(
    spark: SparkSession, current_dir: str, previous_dir: str, report_dir: str
) -> DataFrame:
    """Write the per-metric changes between two directories of JSON summaries."""
    changes = materialize(
        compare_summary_metrics(
            *(read_summary_files(spark, path) for path in (current_dir, previous_dir))
        ),
        "changes",
    )
    SUMMARY_CHANGES.write(changes, report_dir)
    return changes


def evaluate_runs(
    events: DataFrame,
    offsets: DataFrame,
    runs: DataFrame,
    report_dir: str,
    scenarios: Sequence[str] | None = None,
) -> DataFrame:
    """Build window, backlog and summary reports from raw events and offsets for each run with timestamped events.

    ``scenarios`` restricts the evaluation to runs of those scenarios. The comparison table includes every run
    with a summary in ``report_dir``, so previously evaluated runs are retained.
    """
    run_scenarios = runs.select("run_id", "scenario")
    if scenarios is not None:
        selected_runs = run_scenarios.filter(
            F.col("scenario").isin(list(scenarios))
        ).select("run_id")
        events = look_up(events, selected_runs, ["run_id"], ["seq"])
        offsets = look_up(offsets, selected_runs, ["run_id"], ["sampled_at"])

    windows = materialize(exact_window_metrics(events, rounded=False), "windows")
    covered_runs = _union_run_ids(offsets, events)
    WINDOWS.write(window_rates(windows), report_dir, covered_runs)
    series = sample_backlog(offsets, events, report_dir)
    summaries = scenario_summary(windows, series).filter(F.col("windows") > 0)
    summaries = write_summaries(
        summaries.join(run_scenarios, "run_id", "left"), report_dir, covered_runs
    )
    RUN_COMPARISON.write(
        SUMMARIES.read(runs.sparkSession, report_dir).join(
            run_scenarios, "run_id", "left"
        ),
        report_dir,
    )
    return summaries.select("run_id", "scenario", *schemas.SUMMARY_METRICS.names)
