"""Test the five zone queries and the coverage reports against hand-calculated results."""

import math
import random

import numpy as np
import pytest

from tests.comparison import physical_plan
from tests.rows import (
    make_building,
    collect_by_key,
    collect_dicts,
    create_df,
    make_request,
    collect_sorted_tuples,
)
from zonepulse.operators import coverage, zone_stats
from zonepulse.operators.answers import answer_requests
from zonepulse.operators.zones import (
    assign_zones,
    filter_any_zone,
    filter_zone,
    find_zone,
)
from zonepulse.sources.tables import read_table, create_zone_table

BUILDINGS = [
    make_building(-33.425, -70.610, 100, 0.9),  # Z1
    make_building(-33.435, -70.635, 200, 0.7),  # where Z1 and Z4 overlap
    make_building(-33.420, -70.600, 50, 0.3),  # the corner that Z1 and Z2 share
    make_building(-33.445, -70.620, 150, 1.0),  # on the Z1 boundary
    make_building(-33.400, -70.560, 80, 0.0),  # Z2
    make_building(-33.450, -70.660, 120, 0.6),  # Z4
    make_building(-33.500, -70.750, None, 0.6),  # Z3
    make_building(-33.510, -70.760, 60, 0.5),  # Z3
    make_building(-33.426, -70.611, 70, math.nan),  # Z1
    make_building(-33.000, -70.000, 90, 0.9),  # outside every zone
    make_building(math.nan, -70.610, 90, 0.9),
]


@pytest.fixture(scope="module")
def city(spark):
    return create_df(spark, "buildings", BUILDINGS), create_zone_table(spark)


def test_building_is_counted_in_every_containing_zone(city):
    counts_df = zone_stats.zone_count(*city, [0.0, 0.7])
    assert [
        n
        for *_, n in collect_sorted_tuples(counts_df, "confidence_min", "zone_id", "n")
    ] == [4, 2, 2, 2, 0, 3, 0, 0, 1, 0]


def test_filter_any_zone_does_not_duplicate_buildings(city):
    assert filter_any_zone(*city).count() == 9


def test_null_areas_are_counted_but_excluded_from_mean(city):
    area_stats = {
        (zone, threshold): stats
        for zone, threshold, *stats in collect_sorted_tuples(
            zone_stats.zone_area(*city, [0.0, 0.6])
        )
    }
    assert area_stats["Z1", 0.0] == [125, 500, 4]
    assert area_stats["Z3", 0.0] == [60, 60, 2]
    assert area_stats["Z3", 0.6] == [None, 0, 1]
    assert area_stats["Z5", 0.0] == [0, 0, 0]


def test_density_uses_declared_area_and_ties_share_rank(city):
    assert collect_sorted_tuples(
        zone_stats.zone_density(*city, [0.7]), "zone_id", "density", "density_rank"
    ) == [
        ("Z1", 3 / 5.2, 1),
        ("Z2", 0, 3),
        ("Z3", 0, 3),
        ("Z4", 1 / 4.5, 2),
        ("Z5", 0, 3),
    ]


def test_density_comparison_picks_second_zone_on_tie(spark, city):
    pairs_df = spark.sql("VALUES ('Z1', 'Z4'), ('Z3', 'Z5'), ('Z5', 'Z3')").toDF(
        "zone_a", "zone_b"
    )
    winners = collect_by_key(
        zone_stats.compare_density(*city, pairs_df, [0.7]), "zone_a", "winner"
    )
    assert winners == {"Z1": "Z1", "Z3": "Z5", "Z5": "Z3"}


def test_histogram_matches_numpy_at_bin_edges(spark):
    bin_counts = [1, 3, 7, 10, 49, 100]
    scores = (
        [n / 200 for n in range(-2, 203)]
        + [n / 49 for n in range(50)]
        + [0.1 * 3, 1 / 3, 2 / 3, 3 / 7]
    )
    buildings_df = create_df(
        spark,
        "buildings",
        [make_building(-33.425, -70.610, 1, score) for score in scores],
    )
    expected = {
        bins: np.histogram([s for s in scores if s >= 0.3], bins, (0, 1))[0].tolist()
        for bins in bin_counts
    }

    histogram_df = zone_stats.confidence_histogram(
        buildings_df, create_zone_table(spark), [0.3], bin_counts
    ).filter("zone_id = 'Z1'")
    buckets = collect_sorted_tuples(histogram_df, "bins", "bucket", "n")
    assert {
        num_bins: [n for bins, _, n in buckets if bins == num_bins]
        for num_bins in bin_counts
    } == expected

    requests = [
        make_request(bins, query_type="Q5", confidence_min=0.3, bins=bins)
        for bins in bin_counts
    ]
    responses_df = answer_requests(
        create_df(spark, "requests", requests), buildings_df, create_zone_table(spark)
    )
    assert (
        dict(collect_sorted_tuples(responses_df, "bins", "histogram.count")) == expected
    )


def test_mixed_requests_return_results_or_error_messages(either_spark):
    requests = [
        make_request(1, confidence_min=None),
        make_request(2, query_type="Q2", confidence_min=0.7),
        make_request(3, query_type="Q4", zone_id="Z5", zone_id_b="Z4"),
        make_request(4, query_type="Q5", bins=0),
        make_request(5, zone_id="Z9", query_type="Q9"),
        make_request(6, query_type="Q4"),
        make_request(7, query_type="Q5", bins=-1),
        make_request(8, query_type="q1"),
    ]
    inputs = create_df(either_spark, "requests", requests), create_df(
        either_spark, "buildings", BUILDINGS
    )
    responses = collect_by_key(
        answer_requests(*inputs, create_zone_table(either_spark)), "msg_id"
    )
    assert (responses[1]["n"], responses[1]["total_area"], responses[1]["error"]) == (
        4,
        None,
        None,
    )
    assert (
        responses[2]["n"],
        responses[2]["total_area"],
        responses[2]["avg_area"],
    ) == (3, 450, 150)
    assert (
        responses[3]["density"],
        responses[3]["density_b"],
        responses[3]["winner"],
    ) == (0, 2 / 4.5, "Z4")
    assert responses[4]["histogram"][-1] == {
        "bucket": 4,
        "min": 0.8,
        "max": 1.0,
        "count": 2,
    }
    assert [
        (responses[n]["status"], responses[n]["error"], responses[n]["n"])
        for n in range(5, 9)
    ] == [
        (400, "unknown zone: Z9", None),
        (400, "unknown second zone: null", None),
        (400, "bins must be positive: -1", None),
        (400, "unsupported query type: q1", None),
    ]


def test_grid_join_matches_brute_force_bounding_box_check(either_spark):
    rng = random.Random(1)

    def make_random_interval() -> list[float]:
        start = rng.randrange(-40, 40)
        return [start / 4, (start + rng.choice((1, 2, 30))) / 4]

    zones = [
        (f"Z{n}", "", *make_random_interval(), *make_random_interval(), 1.0)
        for n in range(60)
    ]
    zones.append(("world", "", -90.0, 90.0, -180.0, 180.0, 1.0))
    points = [
        (rng.randrange(-45, 45) / 4, rng.randrange(-45, 45) / 4) for _ in range(500)
    ]
    buildings_df = create_df(
        either_spark, "buildings", [make_building(*point, 1, 1) for point in points]
    )
    expected = [
        (zone_id, lat, lon)
        for zone_id, _, south, north, west, east, _ in zones
        for lat, lon in points
        if south <= lat <= north and west <= lon <= east
    ]
    assigned_df = assign_zones(buildings_df, create_zone_table(either_spark, zones))
    assert collect_sorted_tuples(
        assigned_df, "zone_id", "latitude", "longitude"
    ) == sorted(expected)


def test_filter_zone_applies_bounding_box_and_confidence_threshold(city):
    buildings_df, zones_df = city
    assert collect_sorted_tuples(
        filter_zone(buildings_df, find_zone(zones_df, "Z1"), 0.7), "confidence"
    ) == [(0.7,), (0.9,), (1.0,)]
    with pytest.raises(KeyError):
        find_zone(zones_df, "z1")


def test_zone_count_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = physical_plan(
        zone_stats.zone_count(
            read_table(spark, sample_dir, "buildings"), create_zone_table(spark)
        )
    )
    assert "GreaterThanOrEqual(latitude,-33.53)" in plan
    assert (
        "ReadSchema: struct<latitude:double,longitude:double,confidence:double>" in plan
    )


def test_shared_corner_counts_as_overlap(city):
    assert collect_sorted_tuples(coverage.zone_overlap_buildings(*city)) == [
        ("Z1", "Z2", 5, 2, 1, 1 / 6),
        ("Z1", "Z4", 5, 2, 1, 1 / 6),
    ]


def test_built_up_area_connects_diagonal_cells_across_tiles(spark):
    diagonal_buildings = [
        make_building((n + 0.5) / 200, (n + 0.5) / 200, 1, 1) for n in range(-400, 400)
    ] * 2
    isolated_building = make_building(10.0, -10.0, 1, 1)
    (area,) = collect_dicts(
        coverage.built_up_areas(
            create_df(spark, "buildings", [*diagonal_buildings, isolated_building]),
            create_zone_table(spark),
        )
    )
    assert (area["cell_lat"], area["cell_lon"], area["cells"], area["n_uncovered"]) == (
        -400,
        -400,
        800,
        1600,
    )
