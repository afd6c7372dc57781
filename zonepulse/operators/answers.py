"""Answer a batch of requests with mixed query types and per-request parameters.

Every answer is derived from *tail totals*: the count and area of a zone's buildings with confidence at or above
a cutoff. Count, area and density queries need one tail total, comparisons need two, and histograms use the
differences between the totals at their bucket edges. Requests are deduplicated into distinct queries, buildings
are pre-aggregated between the query cutoffs, and cumulative sums yield all tail totals at once. Requests are
never joined directly to buildings.
"""

import math

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from zonepulse.functions.numbers import bucket_edge, coalesce_zero
from zonepulse.functions.requests import (
    AREA,
    COMPARISON,
    COUNT,
    DENSITY,
    HISTOGRAM,
    effective_bins,
    effective_threshold,
    query_type_is,
)
from zonepulse.operators.requests import is_valid, validate_requests
from zonepulse.operators.zone_stats import denser_zone, mean_area
from zonepulse.operators.zones import BBOX_COLUMNS, ZoneGrid, normalize_building_nans
from zonepulse.parallel.hot_groups import HotGroups
from zonepulse.parallel.joins import (
    get_broadcast_threshold,
    join_null_safe,
    look_up,
    estimate_row_bytes,
)
from zonepulse.parallel.running import running_max, with_running_aggregates, total
from zonepulse.schemas import DOUBLE, INT, LONG, STRING, build_schema
from zonepulse.workspace import materialize

# Schema of the answer columns. Columns that do not apply to a query type are null.
ANSWER = build_schema(
    n=LONG,
    total_area=DOUBLE,
    avg_area=DOUBLE,
    density=DOUBLE,
    density_b=DOUBLE,
    winner=STRING,
    histogram=ArrayType(build_schema(bucket=INT, min=DOUBLE, max=DOUBLE, count=LONG)),
)

_QUERY_KEY = ("query_type", "_zone", "_threshold", "_zone_b", "_bins")
_TOTALS = ("n", "n_measured", "total_area")

# The last histogram bucket includes 1, so its exclusive upper cutoff is just above 1.
_ABOVE_ONE = math.nextafter(1.0, math.inf)

# Within these limits, cutoffs are broadcast and indexed by equal-width cells of the confidence range.
_MAX_CUTOFFS = 50_000
_MAX_CUTOFFS_PER_ZONE = 4096
_CELLS = 32


def confidence_profile(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Assign buildings to zones and return each building's confidence and contribution to the zone totals."""
    zoned_buildings = normalize_building_nans(
        ZoneGrid(zones.select("zone_id", "area_km2", *BBOX_COLUMNS)).join(buildings)
    )
    area = F.col("area_in_meters")
    measures = (
        F.lit(1).alias("n"),
        area.isNotNull().cast("int").alias("n_measured"),
        area.alias("total_area"),
    )
    return zoned_buildings.dropna(subset="confidence").select(
        "zone_id", "confidence", "area_km2", *measures
    )


def materialize_profile(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Materialise an aggregated snapshot of the ``confidence_profile`` for reuse across batches."""
    return materialize(
        _aggregate_profile(confidence_profile(buildings, zones)), "profile"
    )


def answer_requests(
    requests: DataFrame, buildings: DataFrame, zones: DataFrame
) -> DataFrame:
    """Validate and answer requests, adding ``verdict``, ``status``, ``error`` and the answer columns to every row."""
    return with_answers(
        validate_requests(requests, zones),
        confidence_profile(buildings, zones),
        is_valid(),
    )


def with_answers(
    requests: DataFrame, profile: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Add the answer columns from a ``confidence_profile``.

    Rows matching ``condition`` (all rows by default) must be valid requests. Other rows get null answers.
    """
    keyed_requests = requests.withColumns(
        {
            "_zone": (
                F.col("zone_id")
                if condition is None
                else F.when(condition, F.col("zone_id"))
            ),
            "_threshold": effective_threshold(),
            "_zone_b": F.when(query_type_is(COMPARISON), F.col("zone_id_b")),
            "_bins": F.when(query_type_is(HISTOGRAM), effective_bins()),
        }
    )
    cutoffs = _get_query_cutoffs(
        keyed_requests.select(*_QUERY_KEY).dropna(subset="_zone").distinct()
    )
    cutoffs_pdf = _collect_broadcast_cutoffs(cutoffs)
    if cutoffs_pdf is None:
        answers = materialize(
            _assemble_answers(
                _tail_totals(
                    cutoffs, materialize(_aggregate_profile(profile), "levels")
                )
            ),
            "answers",
        )
        joined = look_up(keyed_requests, answers, _QUERY_KEY, ["msg_id"], "left")
    else:
        tail_totals = _tail_totals(
            cutoffs,
            _aggregate_profile(_floor_to_cutoffs(profile, cutoffs_pdf)),
            HotGroups.none(["zone_id"]),
        )
        joined = join_null_safe(
            keyed_requests,
            F.broadcast(_assemble_answers(tail_totals)),
            _QUERY_KEY,
            "left",
        )
    return joined.select(*requests.columns, *ANSWER.names)


def _collect_broadcast_cutoffs(cutoffs: DataFrame) -> pd.DataFrame | None:
    """Collect the sorted distinct cutoffs per zone, or return None if they or the answers exceed broadcast limits."""
    cutoff_sizes = cutoffs.groupBy("zone_id", "confidence").agg(
        F.sum(estimate_row_bytes(cutoffs)).alias("bytes")
    )
    cutoffs_pdf = (
        cutoff_sizes.orderBy("zone_id", "confidence")
        .limit(_MAX_CUTOFFS + 1)
        .toArrow()
        .to_pandas()
    )
    within_limits = (
        len(cutoffs_pdf) <= _MAX_CUTOFFS
        and (cutoffs_pdf["zone_id"].value_counts() <= _MAX_CUTOFFS_PER_ZONE).all()
    )
    return (
        cutoffs_pdf
        if within_limits
        and cutoffs_pdf["bytes"].sum() <= get_broadcast_threshold(cutoffs.sparkSession)
        else None
    )


def _floor_to_cutoffs(profile: DataFrame, cutoffs_pdf: pd.DataFrame) -> DataFrame:
    """Round confidences down to the nearest cutoff and drop rows below all cutoffs. Tail totals are unaffected."""

    def get_cell_index(confidence: Column | str) -> Column:
        return F.floor(F.least(F.greatest(confidence, F.lit(0.0)), F.lit(1.0)) * _CELLS)

    upper_bounds = cutoffs_pdf.groupby("zone_id")["confidence"].shift(-1)
    intervals = pa.table(
        {
            "zone_id": cutoffs_pdf["zone_id"],
            "low": cutoffs_pdf["confidence"],
            "high": upper_bounds,
        }
    )
    intervals = profile.sparkSession.createDataFrame(
        intervals, build_schema(zone_id=STRING, low=DOUBLE, high=DOUBLE)
    )
    cells = F.sequence(
        get_cell_index("low"), get_cell_index(F.coalesce("high", F.lit(1.0)))
    )
    interval_index = F.broadcast(intervals.withColumn("cell", F.explode(cells)))
    confidence = F.col("confidence")
    in_interval = (confidence >= F.col("low")) & (
        F.col("high").isNull() | (confidence < F.col("high"))
    )
    binned_profile = (
        profile.withColumn("cell", get_cell_index("confidence"))
        .join(interval_index, ["zone_id", "cell"])
        .where(in_interval)
    )
    return binned_profile.withColumn("confidence", F.col("low"))


def _aggregate_profile(profile: DataFrame) -> DataFrame:
    return profile.groupBy("zone_id", "confidence", "area_km2").agg(
        *[F.sum(name).alias(name) for name in _TOTALS]
    )


def _get_query_cutoffs(queries: DataFrame) -> DataFrame:
    """Explode each query into its required (``zone_id``, ``confidence``) cutoffs, indexed by ``slot``."""
    slot, bins = F.col("slot"), F.col("_bins")
    last_slot = (
        F.when(query_type_is(HISTOGRAM), bins)
        .when(query_type_is(COMPARISON), 1)
        .otherwise(0)
    )
    edge = F.when(slot < bins, bucket_edge(slot, bins)).when(slot == bins, _ABOVE_ONE)
    return queries.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), last_slot))
    ).withColumns(
        {
            "zone_id": F.coalesce(F.when(slot == 1, F.col("_zone_b")), "_zone"),
            "confidence": F.greatest("_threshold", edge),
        }
    )


def _tail_totals(
    cutoffs: DataFrame, profile: DataFrame, hot_groups: HotGroups | None = None
) -> DataFrame:
    combined = cutoffs.unionByName(profile, allowMissingColumns=True).withColumns(
        {"_descending": -F.col("confidence"), "_is_cut": F.col("slot").isNotNull()}
    )
    running_sums = {name: total(coalesce_zero(name)) for name in _TOTALS}
    tail_totals = with_running_aggregates(
        combined,
        ["zone_id"],
        ["_descending", "_is_cut"],
        hot_groups,
        area_km2=running_max("area_km2"),
        **running_sums,
    )
    return tail_totals.where("_is_cut").withColumn(
        "density", coalesce_zero(F.col("n") / F.col("area_km2"))
    )


def _assemble_answers(tail_totals: DataFrame) -> DataFrame:
    """Build one answer row per query. Each collects at most ``bins + 1`` tail totals (two for non-histograms)."""
    sorted_totals = F.sort_array(
        F.collect_list(F.struct("slot", "n", "n_measured", "total_area", "density"))
    )
    first = F.get("tails", 0)
    second = F.get("tails", 1)
    bins = F.col("_bins")

    def build_histogram_entry(bucket: Column) -> Column:
        return F.struct(
            bucket.alias("bucket"),
            bucket_edge(bucket, bins).alias("min"),
            bucket_edge(bucket + 1, bins).alias("max"),
            (F.get("tails", bucket).n - F.get("tails", bucket + 1).n).alias("count"),
        )

    winner = denser_zone(
        F.col("_zone"), first.density, F.col("_zone_b"), second.density
    )
    answer_cols = {
        "n": F.when(query_type_is(COUNT, AREA), first.n),
        "total_area": F.when(query_type_is(AREA), first.total_area),
        "avg_area": F.when(
            query_type_is(AREA), mean_area(first.n, first.n_measured, first.total_area)
        ),
        "density": F.when(query_type_is(DENSITY, COMPARISON), first.density),
        "density_b": F.when(query_type_is(COMPARISON), second.density),
        "winner": F.when(query_type_is(COMPARISON), winner),
        "histogram": F.transform(F.sequence(F.lit(0), bins - 1), build_histogram_entry),
    }
    return (
        tail_totals.groupBy(*_QUERY_KEY)
        .agg(sorted_totals.alias("tails"))
        .withColumns(answer_cols)
        .drop("tails")
    )
