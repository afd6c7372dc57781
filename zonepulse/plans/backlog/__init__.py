"""Queries on consumer lag and backlog."""

from pyspark.sql import DataFrame, SparkSession

from zonepulse.jobs.reports import sample_backlog
from zonepulse.operators import backlog, offsets, service_levels
from zonepulse.sources.tables import read_table, read_tables, stream_table
from zonepulse.streaming.alerts import BacklogAlerts
from zonepulse.workspace import new_scratch_path


def topic_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag for the main, retry and dead-letter topics at each broker poll."""
    return offsets.topic_lag(read_table(spark, data_dir, "offset_snapshots"))


def backlog_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-topic and total lag at each poll, without running statistics."""
    return offsets.backlog_series(read_table(spark, data_dir, "offset_snapshots"))


def backlog_sampling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's backlog series as CSV, with the lag and running statistics at each poll."""
    inputs = read_tables(spark, data_dir, "offset_snapshots", "metric_events")
    return sample_backlog(*inputs, new_scratch_path(spark, "reports"))


def backlog_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recovery and drain time per run, distinguishing actual recovery from the end of sampling."""
    return backlog.backlog_recovery(read_table(spark, data_dir, "backlog_samples"))


def stream_backlog_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts when a run's main-topic backlog builds up, and clear them on recovery."""
    alerts = BacklogAlerts(spark, new_scratch_path(spark, "alerts"))
    alerts.start(stream_table(spark, data_dir, "backlog_samples")).awaitTermination()
    return alerts.read()


def topic_flow_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's produce and consume rates between polls."""
    return offsets.topic_flow_rates(read_table(spark, data_dir, "offset_snapshots"))


def stalled_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lagging topic partitions whose committed offset did not advance for at least ten seconds."""
    return offsets.stalled_partitions(read_table(spark, data_dir, "offset_snapshots"))


def latency_by_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate end-to-end latency by the main-topic backlog at the time of the request."""
    inputs = read_tables(spark, data_dir, "metric_events", "offset_snapshots", "runs")
    return service_levels.latency_by_backlog(*inputs)
