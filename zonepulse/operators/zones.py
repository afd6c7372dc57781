"""Spatial joins between buildings and zones.

A zone is a bounding box with inclusive edges. Zones can touch, overlap and nest, and a building belongs to
every zone that contains it. A building with a null or NaN coordinate matches no zone.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.functions.numbers import nan_to_null, coalesce_zero
from zonepulse.parallel.joins import (
    get_broadcast_threshold,
    fits_broadcast,
    estimate_row_bytes,
)

BBOX_COLUMNS = ("lat_min", "lat_max", "lon_min", "lon_max")

_MIN_CELL_BUDGET = 10_000
_SMALLEST_CELL_DEGREES = 1e-6


def normalize_building_nans(buildings: DataFrame) -> DataFrame:
    """Replace NaN with null in the four building columns."""
    return buildings.withColumns(
        {name: nan_to_null(name) for name in schemas.BUILDING.names}
    )


def in_bounding_box(
    lat_min: Column | float,
    lat_max: Column | float,
    lon_min: Column | float,
    lon_max: Column | float,
) -> Column:
    """Return whether the building's coordinates are within the bounding box."""
    return F.col("latitude").between(lat_min, lat_max) & F.col("longitude").between(
        lon_min, lon_max
    )


def has_valid_coordinates() -> Column:
    """Return whether the building's latitude and longitude are within their valid ranges."""
    return in_bounding_box(-90.0, 90.0, -180.0, 180.0)


class ZoneGrid:
    """A spatial grid index of bounding boxes that turns a point-in-box join into an equi-join.

    A building is compared only with the boxes that intersect its cell, so the cost does not grow with the number
    of zones. The index is broadcast if it is small enough; otherwise a shuffle join is used.
    """

    def __init__(self, zones: DataFrame):
        height = F.col("lat_max") - F.col("lat_min")
        width = F.col("lon_max") - F.col("lon_min")
        aggregates = {
            "boxes": F.count("*"),
            "widest_row": F.max(estimate_row_bytes(zones)),
            "areas": F.sum(height * width),
            "sides": F.sum(height + width),
            "lat_min": F.min("lat_min"),
            "lat_max": F.max("lat_max"),
            "lon_min": F.min("lon_min"),
            "lon_max": F.max("lon_max"),
        }
        stats = zones.agg(
            *[coalesce_zero(value).alias(name) for name, value in aggregates.items()]
        ).first()
        # Use the finest grid that keeps the index size proportional to the zone table, regardless of box size.
        cell_budget = max(_MIN_CELL_BUDGET, 2 * stats.boxes)
        self._side = max(
            math.sqrt(stats.areas / cell_budget),
            stats.sides / cell_budget,
            _SMALLEST_CELL_DEGREES,
        )
        self._in_extent = in_bounding_box(*[stats[name] for name in BBOX_COLUMNS])

        def explode_cell_indices(axis: str) -> Column:
            return F.explode(
                F.sequence(
                    self._step(F.col(f"{axis}_min")), self._step(F.col(f"{axis}_max"))
                )
            )

        cells = (
            zones.withColumn("_y", explode_cell_indices("lat"))
            .withColumn("_x", explode_cell_indices("lon"))
            .withColumn("_cell", self._code(F.col("_y"), F.col("_x")))
            .drop("_y", "_x")
        )
        max_cells = (
            stats.areas / self._side**2 + 2 * stats.sides / self._side + 4 * stats.boxes
        )
        can_broadcast = max_cells * stats.widest_row <= get_broadcast_threshold(
            zones.sparkSession
        )
        self.cells = F.broadcast(cells) if can_broadcast else cells

    def _step(self, degrees: Column) -> Column:
        return F.floor(degrees / self._side)

    @staticmethod
    def _code(y: Column, x: Column) -> Column:
        return F.shiftleft(y, 32).bitwiseXOR(x.bitwiseAND(0xFFFFFFFF))

    def cell_of(self, latitude: Column, longitude: Column) -> Column:
        """Return the id of the cell containing a point, for use as a join key against ``_cell`` in ``cells``."""
        return self._code(self._step(latitude), self._step(longitude))

    def _holds(self, latitude: Column, longitude: Column) -> Column:
        return (
            (F.col("_cell") == self.cell_of(latitude, longitude))
            & latitude.between(F.col("lat_min"), F.col("lat_max"))
            & longitude.between(F.col("lon_min"), F.col("lon_max"))
        )

    def join(self, buildings: DataFrame, how: str = "inner") -> DataFrame:
        """Join buildings to the bounding boxes that contain them; ``how`` is ``inner``, ``left`` or ``left_semi``."""
        # A join condition cannot be pushed down to the scan, but a constant filter on the overall extent can.
        candidates = buildings if how == "left" else buildings.filter(self._in_extent)
        joined = candidates.join(
            self.cells, self._holds(F.col("latitude"), F.col("longitude")), how
        )
        return joined.drop("_cell", *BBOX_COLUMNS)

    def covers_building(self) -> Column:
        """Return whether any bounding box contains the building."""
        return self.cells.filter(
            self._holds(F.col("latitude").outer(), F.col("longitude").outer())
        ).exists()


def assign_zones(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per building and containing zone, with ``zone_id`` first and NaN replaced with null."""
    assigned = ZoneGrid(zones.select("zone_id", *BBOX_COLUMNS)).join(buildings)
    return normalize_building_nans(assigned).select("zone_id", *buildings.columns)


def filter_any_zone(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep the buildings that are in at least one zone, without duplicating rows."""
    return ZoneGrid(zones.select(*BBOX_COLUMNS)).join(buildings, "left_semi")


def find_zone(zones: DataFrame, zone_id: str) -> Row:
    """Return the zone with the given id, or raise ``KeyError`` if it does not exist."""
    zone = zones.filter(F.col("zone_id") == zone_id).first()
    if zone is None:
        raise KeyError(f"Unknown zone: {zone_id!r}")
    return zone


def filter_zone(
    buildings: DataFrame, zone: Row, confidence_min: float = 0.0
) -> DataFrame:
    """Keep one zone's buildings at or above a confidence threshold, using a filter that allows predicate pushdown."""
    meets_threshold = (F.col("confidence") >= confidence_min) & ~F.isnan("confidence")
    return normalize_building_nans(
        buildings.filter(
            in_bounding_box(*[zone[name] for name in BBOX_COLUMNS]) & meets_threshold
        )
    )


def get_zone_buildings(
    buildings: DataFrame, zones: DataFrame, zone_id: str, confidence_min: float = 0.0
) -> DataFrame:
    """Return the buildings matching a request, with the zone's id and name. An unknown id raises ``KeyError``."""
    zone = find_zone(zones, zone_id)
    zone_cols = [F.lit(zone[name]).alias(name) for name in ("zone_id", "zone_name")]
    return filter_zone(buildings, zone, confidence_min).select(
        *zone_cols, *schemas.BUILDING.names
    )


def with_known_zone_flags(df: DataFrame, zones: DataFrame, **flags: str) -> DataFrame:
    """Add flags for whether a column exactly matches a known zone id; each keyword maps a flag to its column."""
    zone_ids = zones.select(F.col("zone_id").alias("_known_id"))
    zone_ids = F.broadcast(zone_ids) if fits_broadcast(zone_ids) else zone_ids
    for flag, column in flags.items():
        joined = df.join(zone_ids, F.col(column) == F.col("_known_id"), "left")
        df = joined.withColumn(flag, F.col("_known_id").isNotNull()).drop("_known_id")
    return df


def filter_known_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep the rows whose ``zone_id`` exactly matches a known zone id."""
    return (
        with_known_zone_flags(df, zones, _known="zone_id")
        .filter("_known")
        .drop("_known")
    )


def nullify_unknown_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Set ``zone_id`` to null where it does not match a known zone id."""
    flagged = with_known_zone_flags(df, zones, _known="zone_id")
    return flagged.withColumn(
        "zone_id", F.when(F.col("_known"), F.col("zone_id"))
    ).drop("_known")
