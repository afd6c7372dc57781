"""Spark session setup with defaults tuned for the jobs. Every job also runs in a caller-provided session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark renders the plan for its listeners after every adaptive stage; simple mode is enough for that.
    "spark.sql.ui.explainMode": "simple",
    # Every stream runs in a cloned session. Separate class loaders would prevent them from sharing compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96 encoding, this one has the statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression dominates the time to build a large plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_settings_lock = threading.RLock()


def build_session(
    app_name: str = "zonepulse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(PARTITIONS_SETTING))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block. Streams started inside it retain the overrides."""
    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, str(value))
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery parallelism to avoid one listing task per directory."""
    parallelism = get_shuffle_partitions(spark)
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )
