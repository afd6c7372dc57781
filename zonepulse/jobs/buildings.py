"""Batch jobs that load building files, write buildings by zone and incrementally update zone totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.operators.zone_stats import (
    DEFAULT_THRESHOLDS,
    complete_totals,
    partial_totals,
)
from zonepulse.operators.zones import assign_zones, filter_any_zone
from zonepulse.schemas import DOUBLE, LONG, STRING
from zonepulse.sources.batch_tables import BATCH, BatchLog
from zonepulse.sources.building_files import (
    BUILDING_FILE_ROW,
    BuildingFiles,
    read_buildings,
)
from zonepulse.sources.tables import create_zone_table
from zonepulse.sources.versioned_tables import ReplaceableTable

ASSIGNED_BUILDING = schemas.build_schema(
    schemas.build_schema(zone_id=STRING), schemas.BUILDING
)


def load_buildings(
    spark: SparkSession, input_dir: str, zones: DataFrame, target: str
) -> DataFrame:
    """Load building CSV files, keep the buildings inside any zone and overwrite the target table."""
    ReplaceableTable(spark, target, BUILDING_FILE_ROW).replace(
        filter_any_zone(read_buildings(spark, input_dir), zones)
    )
    return read_loaded_buildings(spark, target)


def read_loaded_buildings(spark: SparkSession, target: str) -> DataFrame:
    """Read the table written by ``load_buildings``."""
    return ReplaceableTable(spark, target, BUILDING_FILE_ROW).read()


def write_buildings_by_zone(
    buildings: DataFrame, target: str, zones: DataFrame | None = None
) -> DataFrame:
    """Write each building once per zone that contains it, using the default zones if ``zones`` is omitted.

    Files are sorted by zone and confidence so ``read_zone`` can use column statistics for data skipping.
    """
    spark = buildings.sparkSession
    assigned_df = assign_zones(
        buildings, create_zone_table(spark) if zones is None else zones
    )
    table = ReplaceableTable(spark, target, ASSIGNED_BUILDING)
    table.replace(assigned_df.sortWithinPartitions("zone_id", "confidence"))
    return table.read()


def read_zone(
    spark: SparkSession, target: str, zone_id: str, confidence_min: float = 0.0
) -> DataFrame:
    """Read one zone's buildings at or above ``confidence_min`` from the output of ``write_buildings_by_zone``."""
    buildings_df = ReplaceableTable(spark, target, ASSIGNED_BUILDING).read()
    return buildings_df.filter(
        (F.col("zone_id") == zone_id) & (F.col("confidence") >= confidence_min)
    )


class ZoneTotals:
    """Incrementally updated counts and areas per zone and threshold. Each input file is merged exactly once.

    A merge first logs its file names, then commits the new totals under the same batch ID. File log entries
    without matching totals are ignored, so an interrupted merge has no effect.
    """

    _SUMS = schemas.build_schema(
        n=LONG, n_added=LONG, n_measured=LONG, total_area=DOUBLE
    )

    def __init__(
        self,
        zones: DataFrame,
        path: str,
        thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
    ):
        self._spark = zones.sparkSession
        self._zones = zones
        self._thresholds = thresholds
        totals_schema = schemas.build_schema(
            schemas.build_schema(zone_id=STRING, confidence_min=DOUBLE), self._SUMS
        )
        self._totals = BatchLog(self._spark, f"{path}/totals", totals_schema)
        self._files = BatchLog(
            self._spark, f"{path}/files", schemas.build_schema(file_name=STRING)
        )

    def start_from(self, buildings: DataFrame) -> None:
        """Initialize the totals from ``buildings`` if no totals exist yet."""
        if not self._totals.batch_ids():
            self._totals.append(
                partial_totals(buildings, self._zones, self._thresholds),
                self._next_batch_id(),
            )

    def merge(self, input_dir: str) -> None:
        """Merge the building CSV files in ``input_dir`` into the totals, skipping file names already merged."""
        input_files = BuildingFiles(self._spark, input_dir)
        batch_id = self._next_batch_id()
        if not self._files.append(
            input_files.names().join(self.merged_files(), "file_name", "left_anti"),
            batch_id,
        ):
            return
        increment_df = partial_totals(
            input_files.read(only=self._files.read([batch_id])),
            self._zones,
            self._thresholds,
        )
        merged_df = (
            increment_df.withColumn("n_added", F.col("n"))
            .unionByName(self._current())
            .groupBy("zone_id", "confidence_min")
            .agg(*[F.sum(name).alias(name) for name in self._SUMS.names])
        )
        self._totals.append(merged_df, batch_id)

    def merged_files(self) -> DataFrame:
        """Return the ``file_name`` of every file included in the totals."""
        committed_batch_ids = sorted(
            set(self._files.batch_ids()) & set(self._totals.batch_ids())
        )
        return self._files.read(committed_batch_ids).drop(BATCH)

    def read(self) -> DataFrame:
        """Return the totals for every zone and threshold. ``n_added`` is the portion of ``n`` from merged files."""
        totals_df = complete_totals(self._current(), self._zones, self._thresholds)
        return totals_df.select(
            "zone_id", "confidence_min", "n", "n_added", "total_area", "density"
        )

    def _current(self) -> DataFrame:
        return self._totals.read(self._totals.batch_ids()[-1:]).drop(BATCH)

    def _next_batch_id(self) -> int:
        return max(self._totals.next_batch_id(), self._files.next_batch_id())
