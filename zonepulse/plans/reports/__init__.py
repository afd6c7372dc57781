"""Queries that export, summarise and compare runs, and feed the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from zonepulse.functions.events import BY_RUN
from zonepulse.jobs import reports
from zonepulse.operators import dashboard, freshness
from zonepulse.operators.summaries import (
    latest_summary_by_scenario,
    recent_summaries_by_scenario,
    round_summaries,
    scenario_summary,
)
from zonepulse.operators.windows import current_windows
from zonepulse.parallel.running import count, with_running_aggregates
from zonepulse.sources.summary_files import write_summary_files
from zonepulse.sources.tables import read_table, read_tables
from zonepulse.workspace import materialize, new_scratch_path


def _read_current_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_windows(read_table(spark, data_dir, "window_updates"))


def window_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's current windows to CSV in time order, and read them back with row numbers."""
    report_dir = new_scratch_path(spark, "reports")
    reports.export_windows(_read_current_windows(spark, data_dir), report_dir)
    exported = materialize(reports.WINDOWS.read(spark, report_dir), "exported")
    numbered = with_running_aggregates(exported, BY_RUN, ["window_end"], row_no=count())
    return numbered.select("run_id", "row_no", *reports.WINDOWS.schema.names)


def scenario_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the backlog series, then summarise each run's windows and series as a JSON report."""
    report_dir = new_scratch_path(spark, "reports")
    reports.export_backlog(read_table(spark, data_dir, "backlog_samples"), report_dir)
    return reports.summarize_runs(_read_current_windows(spark, data_dir), report_dir)


def scenario_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary of each scenario's latest run, and combine the summaries into a comparison table."""
    report_dir = new_scratch_path(spark, "reports")
    backlog_samples, runs = read_tables(spark, data_dir, "backlog_samples", "runs")
    summaries = scenario_summary(
        _read_current_windows(spark, data_dir), backlog_samples
    )
    reports.write_summaries(latest_summary_by_scenario(summaries, runs), report_dir)
    return reports.compare_scenarios(runs, report_dir)


def summary_folder_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each scenario's latest and previous summary as JSON files, and compare the two directories."""
    backlog_samples, runs = read_tables(spark, data_dir, "backlog_samples", "runs")
    summaries = round_summaries(
        scenario_summary(_read_current_windows(spark, data_dir), backlog_samples)
    )
    recent_summaries = materialize(
        recent_summaries_by_scenario(summaries, runs, depth=2), "summaries"
    )
    current_dir = new_scratch_path(spark, "current")
    previous_dir = new_scratch_path(spark, "previous")
    write_summary_files(recent_summaries.filter("recency = 1"), current_dir)
    write_summary_files(recent_summaries.filter("recency = 2"), previous_dir)
    return reports.compare_summary_folders(
        spark, current_dir, previous_dir, new_scratch_path(spark, "reports")
    )


def run_evaluation_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build windows and backlog series from raw events and offsets, and return one summary row per run."""
    inputs = read_tables(spark, data_dir, "metric_events", "offset_snapshots", "runs")
    return reports.evaluate_runs(*inputs, new_scratch_path(spark, "reports")).drop(
        "drain_time_main_s"
    )


def freshness_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of each window's visibility delay, measured from the window end."""
    return reports.report_freshness(
        _read_current_windows(spark, data_dir), new_scratch_path(spark, "reports")
    )


def freshness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise window visibility delay per run: count, minimum, median, p95 and maximum."""
    return freshness.freshness_summary(
        freshness.window_freshness(_read_current_windows(spark, data_dir))
    )


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five dashboard panels per minute over the last 30 minutes of each run."""
    return dashboard.dashboard(_read_current_windows(spark, data_dir))


def dashboard_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the dashboard panels per scenario over the full history, at three time granularities."""
    return dashboard.history_rollup(
        _read_current_windows(spark, data_dir), read_table(spark, data_dir, "runs")
    )
