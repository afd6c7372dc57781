"""Queries on buildings and zones."""

from pyspark.sql import DataFrame, SparkSession

from zonepulse import schemas
from zonepulse.frames import create_empty_df
from zonepulse.jobs.buildings import ZoneTotals, load_buildings, write_buildings_by_zone
from zonepulse.operators import coverage, zone_stats
from zonepulse.operators import zones as matching
from zonepulse.sources.building_files import restore_files
from zonepulse.sources.tables import read_table, read_tables, stream_table
from zonepulse.streaming.zones import LiveZoneTotals
from zonepulse.workspace import new_scratch_path


def _restore_building_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the gzip CSV files archived in ``building_lines`` and return their directory."""
    landing_dir = new_scratch_path(spark, "delivery")
    restore_files(read_table(spark, data_dir, "building_lines"), landing_dir)
    return landing_dir


def building_dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source gzip CSV files into a typed table of the buildings located in any zone."""
    zones = read_table(spark, data_dir, "zones")
    return load_buildings(
        spark,
        _restore_building_files(spark, data_dir),
        zones,
        new_scratch_path(spark, "buildings"),
    )


def filter_any_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buildings in at least one zone, once each; only these can affect an answer."""
    return matching.normalize_building_nans(
        matching.filter_any_zone(*read_tables(spark, data_dir, "buildings", "zones"))
    )


def filter_zone(
    spark: SparkSession, data_dir: str, zone_id: str = "Z1", confidence_min: float = 0.7
) -> DataFrame:
    """Filter buildings by zone and confidence threshold, returning an empty DataFrame for an unknown zone."""
    try:
        return matching.get_zone_buildings(
            *read_tables(spark, data_dir, "buildings", "zones"), zone_id, confidence_min
        )
    except KeyError:
        return create_empty_df(
            spark,
            schemas.build_schema(
                schemas.select_fields(schemas.ZONE, "zone_id", "zone_name"),
                schemas.BUILDING,
            ),
        )


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each building under every zone that contains it, for reads filtered by zone and threshold."""
    buildings, zones = read_tables(spark, data_dir, "buildings", "zones")
    return write_buildings_by_zone(
        buildings, new_scratch_path(spark, "assigned"), zones
    )


def zone_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1: the number of buildings of every zone at each usual confidence threshold."""
    return zone_stats.zone_count(*read_tables(spark, data_dir, "buildings", "zones"))


def zone_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q2: Compute mean and total building area per zone at each standard threshold."""
    return zone_stats.zone_area(*read_tables(spark, data_dir, "buildings", "zones"))


def zone_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3: Rank zones by buildings per square kilometre at each standard threshold."""
    return zone_stats.zone_density(*read_tables(spark, data_dir, "buildings", "zones"))


def compare_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q4: Find the denser zone of each pair at each standard threshold."""
    return zone_stats.compare_density(
        *read_tables(spark, data_dir, "buildings", "zones")
    )


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q5: Compute confidence histograms per zone for the standard thresholds and bucket counts."""
    return zone_stats.confidence_histogram(
        *read_tables(spark, data_dir, "buildings", "zones")
    )


def approx_zone_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate building area quantiles per zone, which are more robust to outliers than the mean."""
    return zone_stats.approx_area_quantiles(
        *read_tables(spark, data_dir, "buildings", "zones")
    )


def zone_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write zone totals for the existing buildings, then merge in the incoming files."""
    buildings, zones = read_tables(spark, data_dir, "buildings", "zones")
    totals = ZoneTotals(zones, new_scratch_path(spark, "totals"))
    totals.start_from(buildings)
    totals.merge(_restore_building_files(spark, data_dir))
    return totals.read()


def stream_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain count, area and density per zone from the building stream."""
    totals = LiveZoneTotals(
        read_table(spark, data_dir, "zones"), new_scratch_path(spark, "totals")
    )
    totals.start(stream_table(spark, data_dir, "buildings")).awaitTermination()
    return totals.read()


def zone_overlap_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping zones and count the buildings they share."""
    return coverage.zone_overlap_buildings(
        *read_tables(spark, data_dir, "buildings", "zones")
    )


def building_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, invalid and duplicate building values that affect each zone's answers."""
    return coverage.building_quality_audit(
        *read_tables(spark, data_dir, "buildings", "zones")
    )


def building_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buildings on a 0.01-degree grid and report those outside all zones."""
    return coverage.building_grid_coverage(
        *read_tables(spark, data_dir, "buildings", "zones")
    )


def built_up_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected built-up areas and measure how much of each is not covered by any zone."""
    return coverage.built_up_areas(*read_tables(spark, data_dir, "buildings", "zones"))
