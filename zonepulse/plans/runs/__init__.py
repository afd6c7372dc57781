"""Run-level queries on the event log: statistics, request lifecycles and service levels."""

from pyspark.sql import DataFrame, SparkSession

from zonepulse.jobs.reports import report_run_stats
from zonepulse.operators import lifecycle, run_history, run_stats, service_levels
from zonepulse.sources.tables import read_table, read_tables, stream_table
from zonepulse.streaming.run_counters import RunCounters
from zonepulse.workspace import materialize, new_scratch_path


def run_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's throughput, exact latency percentiles and failure rates as a JSON report."""
    events, runs = read_tables(spark, data_dir, "metric_events", "runs")
    return report_run_stats(events, new_scratch_path(spark, "reports"), runs).select(
        "run_id", *run_stats.RUN_FIGURES
    )


def stream_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain request, dead-letter and recovery metrics per run from the event stream."""
    counters = RunCounters(spark, new_scratch_path(spark, "counters"))
    counters.start(stream_table(spark, data_dir, "metric_events")).awaitTermination()
    return counters.read()


def running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative statistics at ten-second intervals, without requiring backlog samples."""
    events = read_table(spark, data_dir, "metric_events")
    return run_history.running_stats(
        events, materialize(run_history.event_ticks(events), "ticks")
    )


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per run and outcome, including unexpected outcomes."""
    return run_stats.outcome_counts(read_table(spark, data_dir, "metric_events"))


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's event count, distinct request count, duration and answers per second."""
    return run_stats.run_throughput(read_table(spark, data_dir, "metric_events"))


def run_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and p95 latency per run."""
    return run_stats.run_latency(read_table(spark, data_dir, "metric_events"))


def failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retry and dead-letter rates per run."""
    return run_stats.failure_rates(read_table(spark, data_dir, "metric_events"))


def recovery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's retried requests that eventually succeeded."""
    return run_stats.recovery_stats(read_table(spark, data_dir, "metric_events"))


def stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome counts and exact latency percentiles per run and query type."""
    return run_stats.stats_by_type(read_table(spark, data_dir, "metric_events"))


def approx_run_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per run and query type in a single pass with bounded memory."""
    return run_stats.approx_run_latency(read_table(spark, data_dir, "metric_events"))


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 100 recorded events per run, oldest first."""
    return run_stats.latest_events(read_table(spark, data_dir, "metric_events"))


def request_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts into one row per request with its final state and end-to-end latency."""
    return lifecycle.request_lifecycle(read_table(spark, data_dir, "metric_events"))


def request_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sent requests with completion events, and dead letters with dead-letter events."""
    return lifecycle.reconcile_requests(
        *read_tables(spark, data_dir, "requests", "metric_events")
    )


def retry_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that reach each attempt and those that succeed on it, per scenario."""
    return lifecycle.retry_funnel(
        *read_tables(spark, data_dir, "metric_events", "runs")
    )


def requests_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact peak and mean number of in-flight requests per run."""
    return lifecycle.requests_in_flight(read_table(spark, data_dir, "metric_events"))


def consumer_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly each run's load and processing time are distributed across consumers."""
    return service_levels.consumer_load_balance(
        read_table(spark, data_dir, "metric_events")
    )


def queue_wait_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split end-to-end latency into queue wait and processing time."""
    return service_levels.queue_wait_breakdown(
        read_table(spark, data_dir, "metric_events")
    )


def scenario_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scenarios, traffic distributions and consumer counts across all their runs."""
    return service_levels.scenario_scorecard(
        *read_tables(spark, data_dir, "metric_events", "runs")
    )


def service_level_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, failures and latency in a cube over scenario, query type and zone."""
    return service_levels.service_level_cube(
        *read_tables(spark, data_dir, "metric_events", "runs", "zones")
    )
