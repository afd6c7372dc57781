"""Queries on answer caching."""

from pyspark.sql import DataFrame, SparkSession

from zonepulse.functions.requests import MAIN_TOPIC, on_topic
from zonepulse.operators import cache
from zonepulse.operators import requests as checks
from zonepulse.sources.tables import read_table, read_tables


def request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's cache key and a result key that also distinguishes histogram thresholds."""
    keyed_requests = checks.request_keys(read_table(spark, data_dir, "requests"))
    return keyed_requests.select("msg_id", "request_key", "result_key")


def lookup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest unexpired cache entry as of each main-topic message's arrival."""
    requests, events = read_tables(spark, data_dir, "requests", "metric_events")
    lookups = cache.lookup_results(
        requests.filter(on_topic(MAIN_TOPIC)),
        cache.stored_answer_writes(requests, events),
    )
    return lookups.select("msg_id", "run_id", "found", "event_seq", "written_ts")


def label_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label valid main-topic messages as computed or reused under a one-hour TTL, and link each to its source."""
    return cache.label_repeats(
        checks.valid_main_requests(*read_tables(spark, data_dir, "requests", "zones"))
    )


def hot_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested cache keys per run."""
    return cache.hot_request_keys(*read_tables(spark, data_dir, "requests", "zones"))


def cache_ttl_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each run's hit rate for TTLs from ten seconds to one hour."""
    return cache.ttl_sweep(*read_tables(spark, data_dir, "requests", "zones"))


def cache_capacity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each run's hit rate for LRU cache capacities from 8 to 512 keys."""
    return cache.capacity_curve(*read_tables(spark, data_dir, "requests", "zones"))


def cache_miss_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run's logged misses and their time cost by cause: cold, concurrent, expired or evicted."""
    return cache.miss_causes(*read_tables(spark, data_dir, "requests", "metric_events"))


def stale_histogram_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find histogram requests served a cached answer for a different threshold, and measure the error."""
    return cache.stale_histogram_hits(
        *read_tables(spark, data_dir, "requests", "buildings", "zones")
    )


def cache_warmup_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate over the course of a run, for skewed and uniform traffic."""
    return cache.warmup_curve(*read_tables(spark, data_dir, "metric_events", "runs"))
