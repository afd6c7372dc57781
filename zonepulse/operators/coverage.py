"""Zone coverage of the building data: overlaps, data quality and coverage gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.functions.numbers import nan_to_null, coalesce_zero, safe_divide
from zonepulse.operators.zones import (
    BBOX_COLUMNS,
    ZoneGrid,
    normalize_building_nans,
    has_valid_coordinates,
)
from zonepulse.parallel.components import label_connected_components
from zonepulse.workspace import materialize


def zone_intersections(zones: DataFrame) -> DataFrame:
    """Return the shared bounding box of each intersecting ``zone_a`` and ``zone_b``, including self-pairs."""
    grid = ZoneGrid(zones.select("zone_id", *BBOX_COLUMNS))
    a, b = (
        grid.cells.select("_cell", F.struct("zone_id", *BBOX_COLUMNS).alias(side))
        for side in "ab"
    )
    bound_fns = {
        name: F.greatest if name.endswith("min") else F.least for name in BBOX_COLUMNS
    }
    return (
        a.join(b, "_cell")
        .filter(F.col("a.zone_id") <= F.col("b.zone_id"))
        .withColumns(
            {
                name: bound_fn(f"a.{name}", f"b.{name}")
                for name, bound_fn in bound_fns.items()
            }
        )
        .filter(
            (F.col("lat_min") <= F.col("lat_max"))
            & (F.col("lon_min") <= F.col("lon_max"))
        )
        # A pair can match in many cells. Deduplicate by keeping the cell with the intersection's minimum corner.
        .filter(F.col("_cell") == grid.cell_of(F.col("lat_min"), F.col("lon_min")))
        .select(
            F.col("a.zone_id").alias("zone_a"),
            F.col("b.zone_id").alias("zone_b"),
            *BBOX_COLUMNS,
        )
    )


def zone_overlap_buildings(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """For each intersecting zone pair, count the buildings in each zone and in both, and compute the Jaccard index.

    Intersections are treated as additional zones, so one pass over the buildings gives all three counts.
    """
    intersections = materialize(zone_intersections(zones), "intersections")
    keys = ["zone_a", "zone_b"]
    matched = ZoneGrid(intersections).join(buildings).select(*keys, F.lit(1).alias("n"))
    counts = (
        matched.unionByName(intersections.select(*keys, F.lit(0).alias("n")))
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(counts, "overlaps")
    zone_counts = counts.filter(F.col("zone_a") == F.col("zone_b")).select(
        "zone_a", "n"
    )
    union_count = F.col("n_a") + F.col("n_b") - F.col("n")
    return (
        counts.filter(F.col("zone_a") != F.col("zone_b"))
        .join(zone_counts.toDF("zone_a", "n_a"), "zone_a")
        .join(zone_counts.toDF("zone_b", "n_b"), "zone_b")
        .select(
            *keys,
            "n_a",
            "n_b",
            F.col("n").alias("n_shared"),
            safe_divide("n", union_count).alias("shared_ratio"),
        )
    )


def building_quality_audit(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Count missing values, invalid values and duplicates per zone and for ``outside`` and ``unlocated`` buildings."""
    area = F.col("area_in_meters")
    confidence = F.col("confidence")
    row_count = F.col("copies")
    deduplicated = (
        normalize_building_nans(buildings)
        .groupBy(*schemas.BUILDING.names)
        .agg(F.count("*").alias("copies"))
    )
    placement = (
        F.when(F.col("zone_id").isNotNull(), "zone")
        .when(has_valid_coordinates(), "outside")
        .otherwise("unlocated")
    )
    joined = (
        ZoneGrid(zones.select("zone_id", *BBOX_COLUMNS))
        .join(deduplicated, "left")
        .withColumn("placement", placement)
    )
    zone_placeholders = zones.select("zone_id", F.lit("zone").alias("placement"))
    unmatched_placeholders = zones.sparkSession.tvf.explode(
        F.lit(["outside", "unlocated"])
    ).toDF("placement")

    def count_rows_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, row_count)))

    return (
        joined.unionByName(zone_placeholders, allowMissingColumns=True)
        .unionByName(unmatched_placeholders, allowMissingColumns=True)
        .groupBy("placement", F.coalesce("zone_id", F.lit("")).alias("zone_id"))
        .agg(
            coalesce_zero(F.sum(row_count)).alias("n"),
            count_rows_where(area.isNull()).alias("missing_area"),
            count_rows_where(confidence.isNull()).alias("missing_confidence"),
            count_rows_where(area <= 0).alias("bad_area"),
            count_rows_where(~confidence.between(0, 1)).alias("bad_confidence"),
            coalesce_zero(F.sum(row_count - 1)).alias("extra_copies"),
        )
    )


def _aggregate_grid_cells(
    buildings: DataFrame, zones: DataFrame, cells_per_degree: int, *aggregates: Column
) -> DataFrame:
    """Aggregate each non-empty grid cell: ``n`` buildings, ``n_uncovered`` outside all zones, and ``aggregates``."""
    return (
        buildings.filter(has_valid_coordinates())
        .withColumn("covered", ZoneGrid(zones.select(*BBOX_COLUMNS)).covers_building())
        .groupBy(
            F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
            F.floor(F.col("longitude") * cells_per_degree)
            .cast("int")
            .alias("cell_lon"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if(~F.col("covered")).alias("n_uncovered"),
            *aggregates,
        )
    )


def building_grid_coverage(
    buildings: DataFrame, zones: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Compute the building count, count outside all zones, total area and mean confidence per grid cell."""
    return _aggregate_grid_cells(
        buildings,
        zones,
        cells_per_degree,
        coalesce_zero(F.sum(nan_to_null("area_in_meters"))).alias("total_area"),
        F.avg(nan_to_null("confidence")).alias("avg_confidence"),
    )


def built_up_areas(
    buildings: DataFrame, zones: DataFrame, cells_per_degree: int = 200
) -> DataFrame:
    """Find connected components of dense cells, with their bounding boxes and uncovered building counts.

    A cell is dense if its building count is at least the mean over non-empty cells. Each area is identified by
    its minimum ``(cell_lat, cell_lon)``. Areas with many uncovered buildings are candidates for new zones.
    """
    bound_fns = {
        name: F.min if name.endswith("min") else F.max for name in BBOX_COLUMNS
    }
    bounds = [
        bound_fn("latitude" if "lat" in name else "longitude").alias(name)
        for name, bound_fn in bound_fns.items()
    ]
    cells = materialize(
        _aggregate_grid_cells(buildings, zones, cells_per_degree, *bounds), "cells"
    )
    cell_count, building_count = cells.agg(
        F.count("*"), coalesce_zero(F.sum("n"))
    ).first()
    mean_rounded_up = -(-building_count // max(cell_count, 1))
    dense_cells = cells.filter(F.col("n") >= mean_rounded_up).withColumns(
        {
            "y": F.col("cell_lat") + 90 * cells_per_degree,
            "x": F.col("cell_lon") + 180 * cells_per_degree,
        }
    )
    areas = (
        label_connected_components(dense_cells)
        .groupBy("component")
        .agg(
            F.min(F.struct("cell_lat", "cell_lon")).alias("name"),
            F.count("*").alias("cells"),
            F.sum("n").alias("n"),
            F.sum("n_uncovered").alias("n_uncovered"),
            *[bound_fn(name).alias(name) for name, bound_fn in bound_fns.items()],
        )
    )
    return areas.select("name.*", "cells", "n", "n_uncovered", *BBOX_COLUMNS)
