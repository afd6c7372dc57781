"""Queries on client demand."""

from pyspark.sql import DataFrame, SparkSession

from zonepulse.jobs.metrics import store_request_sketches
from zonepulse.operators import demand
from zonepulse.sources.tables import read_table, read_tables, stream_table
from zonepulse.streaming.zones import LiveTopZones
from zonepulse.workspace import new_scratch_path


def zone_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return building totals, request volume and service metrics per zone."""
    inputs = read_tables(
        spark, data_dir, "zones", "buildings", "requests", "metric_events"
    )
    return demand.zone_demand_profile(*inputs)


def stream_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the five most requested zones per five-minute window from the request stream."""
    ranking = LiveTopZones(
        read_table(spark, data_dir, "zones"), new_scratch_path(spark, "ranking")
    )
    ranking.start(stream_table(spark, data_dir, "requests")).awaitTermination()
    return ranking.read()


def zone_popularity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Zipf exponent to measure the observed skew of zone demand per run."""
    return demand.zone_popularity_fit(
        *read_tables(spark, data_dir, "requests", "zones")
    )


def approx_unique_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct requests per zone from compact persisted sketches."""
    events, zones = read_tables(spark, data_dir, "metric_events", "zones")
    return demand.unique_requests_by_hour(
        store_request_sketches(events, zones, new_scratch_path(spark, "sketches"))
    )


def approx_heavy_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter request parameters (at least 0.2% of all traffic) in bounded memory."""
    return demand.heavy_hitter_requests(read_table(spark, data_dir, "requests"))
