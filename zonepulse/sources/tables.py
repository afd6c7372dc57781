"""Readers for the input tables, each stored in the data directory as ``NAME.parquet`` (a file or a directory)."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from zonepulse import schemas
from zonepulse.folders import Folder
from zonepulse.frames import with_api_names

TABLES = {
    "zones": schemas.ZONE,
    "buildings": schemas.BUILDING,
    "building_lines": schemas.BUILDING_LINE,
    "runs": schemas.RUN,
    "requests": schemas.REQUEST,
    "request_messages": schemas.MESSAGE,
    "metric_events": schemas.LOGGED_EVENT,
    "metric_messages": schemas.select_fields(
        schemas.MESSAGE, "msg_id", "run_id", "arrived_at", "msg_key", "payload"
    ),
    "offset_snapshots": schemas.OFFSET_SNAPSHOT,
    "window_updates": schemas.WINDOW_UPDATE,
    "backlog_samples": schemas.BACKLOG_SAMPLE,
}

# The default zones, five districts of Santiago: ID, name, latitude range, longitude range, declared area in km2.
DEFAULT_ZONES = (
    ("Z1", "Providencia", -33.445, -33.420, -70.640, -70.600, 5.2),
    ("Z2", "Las Condes", -33.420, -33.390, -70.600, -70.550, 7.8),
    ("Z3", "Maipu", -33.530, -33.490, -70.790, -70.740, 12.4),
    ("Z4", "Santiago Centro", -33.460, -33.430, -70.670, -70.630, 4.5),
    ("Z5", "Pudahuel", -33.470, -33.430, -70.810, -70.760, 10.1),
)


def create_zone_table(
    spark: SparkSession, zones: Iterable[tuple] = DEFAULT_ZONES
) -> DataFrame:
    """Create a zone DataFrame from tuples in ``schemas.ZONE`` field order."""
    return spark.createDataFrame(list(zones), schemas.ZONE)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, renaming its columns to the names used by the operators."""
    return with_api_names(
        spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a stream: existing files first, then new files as they arrive."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{data_dir}/{name}.parquet"
    # The streaming file source rejects a single-file path, but accepts a glob that matches one file.
    return with_api_names(
        reader.parquet(
            path if Folder(spark, path).exists() else f"{data_dir}/{{{name}.parquet}}"
        )
    )
