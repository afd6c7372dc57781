"""Queries on outages, traffic spikes and slowdowns."""

from pyspark.sql import DataFrame, SparkSession

from zonepulse.operators import freshness, incidents
from zonepulse.operators.diagnosis import diagnose_incidents
from zonepulse.sources.tables import read_table, read_tables


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service metrics before, during and after each planned outage, and recovery of failed requests."""
    return incidents.outage_impact(
        *read_tables(spark, data_dir, "metric_events", "runs")
    )


def failure_visibility_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay before each planned outage appeared on the dashboard."""
    return freshness.failure_visibility_delay(
        *read_tables(spark, data_dir, "window_updates", "runs")
    )


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect planned and unplanned answer service outages as ten or more consecutive failed attempts."""
    return incidents.failure_episodes(read_table(spark, data_dir, "metric_events"))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in incoming requests relative to each run's recent rate."""
    return incidents.traffic_spikes(read_table(spark, data_dir, "requests"))


def incident_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each slowdown or backlog spike with supporting evidence and its likely root cause."""
    return diagnose_incidents(
        *read_tables(
            spark, data_dir, "metric_events", "requests", "offset_snapshots", "runs"
        )
    )
