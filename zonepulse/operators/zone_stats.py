"""Per-zone count, area, density, comparison and histogram queries for a small set of confidence thresholds.

Each query scans the buildings once and aggregates before the shuffle. Zones without buildings get zeros.
For requests with custom parameters, see ``answers``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.numbers import bucket_edge, histogram_bucket, coalesce_zero
from zonepulse.operators.zones import assign_zones

# The thresholds and bin counts that clients typically request.
DEFAULT_THRESHOLDS = (0.0, 0.3, 0.5, 0.7, 0.9)
DEFAULT_BIN_COUNTS = (3, 5, 7, 10)


def mean_area(n: Column, n_measured: Column, total_area: Column) -> Column:
    """Return the mean of the non-null areas: 0 if there are no buildings, null if all their areas are null."""
    return F.when(n == 0, 0.0).otherwise(F.try_divide(total_area, n_measured))


def denser_zone(
    zone_a: Column, density_a: Column, zone_b: Column, density_b: Column
) -> Column:
    """Return the zone with the higher density, or ``zone_b`` on a tie."""
    return F.when(density_a > density_b, zone_a).otherwise(zone_b)


def _explode_literals(values: Sequence[float]) -> Column:
    return F.explode(F.lit(list(values)))


def _normalize_thresholds(thresholds: Sequence[float]) -> list[float]:
    return sorted({float(threshold) for threshold in thresholds})


def _aggregate_by_zone_and_threshold(
    buildings: DataFrame,
    zones: DataFrame,
    thresholds: Sequence[float],
    **agg_funcs: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate all thresholds at once before exploding them into rows, to avoid duplicating building rows.

    Each function in ``agg_funcs`` takes a threshold predicate and returns an aggregate expression.
    """
    thresholds = _normalize_thresholds(thresholds)
    conditions = [F.col("confidence") >= threshold for threshold in thresholds]
    return (
        assign_zones(buildings, zones)
        .groupBy("zone_id")
        .agg(
            *[
                F.array(*map(agg_func, conditions)).alias(name)
                for name, agg_func in agg_funcs.items()
            ]
        )
        .select("*", F.posexplode(F.lit(thresholds)).alias("place", "confidence_min"))
        .select(
            "zone_id",
            "confidence_min",
            *[F.get(name, "place").alias(name) for name in agg_funcs],
        )
    )


def _area_if(condition: Column) -> Column:
    return F.when(condition, F.col("area_in_meters"))


def partial_totals(
    buildings: DataFrame,
    zones: DataFrame,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute additive totals per non-empty zone and threshold. Uses a single aggregation to support streaming.

    ``n`` counts the matching buildings, ``n_measured`` those with a non-null area, and ``total_area`` sums the areas.
    """
    return _aggregate_by_zone_and_threshold(
        buildings,
        zones,
        thresholds,
        n=F.count_if,
        n_measured=lambda condition: F.count(_area_if(condition)),
        total_area=lambda condition: coalesce_zero(F.sum(_area_if(condition))),
    )


def complete_totals(
    totals: DataFrame,
    zones: DataFrame,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Extend ``partial_totals`` to every zone, and add ``zone_name``, ``avg_area`` and ``density``.

    Density uses the zone's declared ``area_km2``, which may differ from the area of its bounding box.
    """
    zone_thresholds = zones.withColumn(
        "confidence_min", _explode_literals(_normalize_thresholds(thresholds))
    )
    filled = zone_thresholds.join(totals, ["zone_id", "confidence_min"], "left").fillna(
        0
    )
    return filled.select(
        *totals.columns,
        "zone_name",
        mean_area(F.col("n"), F.col("n_measured"), F.col("total_area")).alias(
            "avg_area"
        ),
        (F.col("n") / F.col("area_km2")).alias("density"),
    )


def zone_totals(
    buildings: DataFrame,
    zones: DataFrame,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute count, area and density metrics for every zone and threshold."""
    return complete_totals(
        partial_totals(buildings, zones, thresholds), zones, thresholds
    )


def zone_count(
    buildings: DataFrame,
    zones: DataFrame,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Q1: Count the buildings in each zone at or above each confidence threshold."""
    return zone_totals(buildings, zones, thresholds).select(
        "zone_id", "confidence_min", "n"
    )


def zone_area(
    buildings: DataFrame,
    zones: DataFrame,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Q2: Compute mean and total building area. Buildings with a null area count only toward ``n``."""
    totals = zone_totals(buildings, zones, thresholds)
    return totals.select("zone_id", "confidence_min", "avg_area", "total_area", "n")


def zone_density(
    buildings: DataFrame,
    zones: DataFrame,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Q3: Compute buildings per square kilometer and rank the zones at each threshold; ties share a rank."""
    rank = F.rank().over(
        Window.partitionBy("confidence_min").orderBy(F.desc("density"))
    )
    totals = zone_totals(buildings, zones, thresholds)
    return totals.select(
        "zone_id", "zone_name", "confidence_min", "density", rank.alias("density_rank")
    )


def compare_density(
    buildings: DataFrame,
    zones: DataFrame,
    pairs: DataFrame | None = None,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Q4: Return both densities and the denser zone for each pair (``zone_a``, ``zone_b``) and threshold.

    Without ``pairs``, all zone pairs are compared, so the output is quadratic in the number of zones.
    """
    densities = zone_totals(buildings, zones, thresholds).select(
        "zone_id", "confidence_min", "density"
    )
    densities_a, densities_b = (
        densities.toDF(f"zone_{suffix}", "confidence_min", f"dens_{suffix}")
        for suffix in "ab"
    )
    if pairs is None:
        joined = densities_a.join(densities_b, "confidence_min")
    else:
        joined = pairs.join(densities_a, "zone_a").join(
            densities_b, ["zone_b", "confidence_min"]
        )
    winner = denser_zone(
        F.col("zone_a"), F.col("dens_a"), F.col("zone_b"), F.col("dens_b")
    )
    return joined.select(
        "zone_a", "zone_b", "confidence_min", "dens_a", "dens_b", winner.alias("winner")
    )


def confidence_histogram(
    buildings: DataFrame,
    zones: DataFrame,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
    bin_counts: Sequence[int] = DEFAULT_BIN_COUNTS,
) -> DataFrame:
    """Q5: Build equal-width confidence histograms, including empty buckets. Scores outside [0, 1] are ignored."""
    thresholds, bin_counts = _normalize_thresholds(thresholds), sorted(set(bin_counts))
    confidence = F.col("confidence")
    bins = F.col("bins")
    bucket = F.col("bucket")
    # Pre-aggregate buildings that meet the same thresholds and fall into the same buckets.
    num_passed = sum(
        (confidence >= threshold).cast("int") for threshold in thresholds
    ).alias("passed")
    buckets = [
        histogram_bucket(confidence, F.lit(n_bins)).alias(f"of_{n_bins}")
        for n_bins in bin_counts
    ]
    bucket_structs = [
        F.struct(F.lit(n_bins).alias("bins"), F.col(f"of_{n_bins}").alias("bucket"))
        for n_bins in bin_counts
    ]
    counts = (
        assign_zones(buildings.filter(confidence.between(0.0, 1.0)), zones)
        .groupBy("zone_id", num_passed, *buckets)
        .agg(F.count("*").alias("n"))
        .withColumn(
            "confidence_min", F.explode(F.slice(F.lit(thresholds), 1, F.col("passed")))
        )
        .select("zone_id", "confidence_min", F.inline(F.array(*bucket_structs)), "n")
    )
    zero_counts = (
        zones.select("zone_id", _explode_literals(thresholds).alias("confidence_min"))
        .withColumn("bins", _explode_literals(bin_counts))
        .withColumn("bucket", F.explode(F.sequence(F.lit(0), bins - 1)))
        .withColumn("n", F.lit(0))
    )
    edges = [
        bucket_edge(bucket, bins).alias("bucket_min"),
        bucket_edge(bucket + 1, bins).alias("bucket_max"),
    ]
    keys = ["zone_id", "confidence_min", "bins", "bucket"]
    return (
        counts.unionByName(zero_counts)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"))
        .select(*keys, *edges, "n")
    )


def approx_area_quantiles(
    buildings: DataFrame,
    zones: DataFrame,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate the median, p95 and p99 building area from mergeable sketches, within ``n / accuracy`` ranks."""
    area_stats = _aggregate_by_zone_and_threshold(
        buildings,
        zones,
        thresholds,
        n=lambda condition: F.count(_area_if(condition)),
        areas=lambda condition: F.percentile_approx(
            _area_if(condition), [0.5, 0.95, 0.99], accuracy
        ),
    )
    quantiles = [
        F.get("areas", i).alias(name)
        for i, name in enumerate(("area_p50", "area_p95", "area_p99"))
    ]
    return (
        zones.withColumn(
            "confidence_min", _explode_literals(_normalize_thresholds(thresholds))
        )
        .join(area_stats, ["zone_id", "confidence_min"], "left")
        .select("zone_id", "confidence_min", coalesce_zero("n").alias("n"), *quantiles)
    )
