"""Tests for grouped operations against Python reference implementations, with and without hot group splitting."""

import dataclasses
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import physical_plan
from tests.rows import (
    T0,
    at,
    collect_by_key,
    collect_dicts,
    create_df,
    collect_sorted_tuples,
)
from zonepulse.parallel import running as folds
from zonepulse.parallel.components import label_connected_components
from zonepulse.parallel.expiry import count_cache_writes, with_cache_source
from zonepulse.parallel.hot_groups import SLICE, HotGroups
from zonepulse.parallel.joins import join_as_of, look_up
from zonepulse.parallel.percentiles import (
    aggregate_with_percentiles,
    interpolated,
    nearest_rank,
    next_rank,
)
from zonepulse.parallel.recency import compute_reuse_distances
from zonepulse.parallel.running_percentiles import (
    running_percentiles,
    select_in_prefixes,
)
from zonepulse.schemas import DOUBLE, TIMESTAMP, INT, LONG, STRING, build_schema

SCHEMA = build_schema(
    group=STRING, time=LONG, n=LONG, instant=TIMESTAMP, value=DOUBLE, key=INT
)


def _generate_rows() -> list[dict]:
    """Generate rows sorted by (time, n), with many duplicate times and one large group with a null key."""
    rng = random.Random(2)
    groups = ["hot"] * 300 + [None] * 100 + ["a", "a", "a", "b"]
    rows = [
        {
            "group": group,
            "time": rng.choice((rng.randrange(200), rng.randrange(900), 77)),
            "n": n,
            "value": (
                None
                if group == "b"
                else rng.choice((None, 5.0, float(rng.randrange(-20, 200))))
            ),
            "key": rng.choice((None, rng.randrange(3), rng.randrange(30))),
        }
        for n, group in enumerate(rng.sample(groups, len(groups)))
    ]
    return sorted(
        (row | {"instant": at(row["time"])} for row in rows),
        key=lambda row: (row["time"], row["n"]),
    )


ROWS = _generate_rows()
GROUPS = {
    group: [row for row in ROWS if row["group"] == group]
    for group in ("hot", None, "a", "b")
}


def non_null_values(rows: list[dict]) -> list[float]:
    return [row["value"] for row in rows if row["value"] is not None]


@pytest.fixture
def rows(either_spark):
    return create_df(either_spark, SCHEMA, sorted(ROWS, key=lambda row: row["n"]))


def test_hot_group_is_split_into_balanced_ordered_slices(spark):
    df = spark.range(900_000).withColumn(
        "group", F.when(F.col("id") % 3 > 0, F.col("id") % 1000)
    )
    hot_groups = HotGroups.find(df, ["group"])
    assert len(hot_groups.fingerprints) == 1
    slices = (
        hot_groups.slice(df, ["id"])
        .filter(hot_groups.holds_row())
        .groupBy(SLICE)
        .agg(F.min("id"), F.max("id"), F.count("*"))
    )
    _, min_ids, max_ids, sizes = zip(*collect_sorted_tuples(slices))
    assert sum(sizes) == 300_000 and max(sizes) < 80_000
    assert all(
        max_id < next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )


def test_filter_on_one_of_thousands_of_slices_keeps_plan_small(spark):
    df = spark.range(200_000)
    hot_groups = dataclasses.replace(HotGroups.find(df, []), pieces=4000)
    slice_df = hot_groups.slice(df, ["id"]).filter(F.col(SLICE) == 2500)
    plan = physical_plan(slice_df)
    assert plan.count("CASE WHEN") < 20 and "from_json" not in plan
    assert 10 < slice_df.count() < 150


def test_running_aggregates(rows):
    actual_df = folds.with_running_aggregates(
        rows,
        ["group"],
        ["time", "n"],
        number=folds.count(),
        total=folds.total("value"),
        low=folds.running_min("value"),
        high_before=folds.running_max("value", include_current=False),
        last=folds.running_last("value"),
        last_before=folds.previous("value"),
    )
    expected = {}
    for group_rows in GROUPS.values():
        for index, row in enumerate(group_rows):
            preceding = non_null_values(group_rows[:index])
            cumulative = non_null_values(group_rows[: index + 1])
            expected[row["n"]] = row | {
                "number": index + 1,
                "total": sum(cumulative) if cumulative else None,
                "low": min(cumulative, default=None),
                "high_before": max(preceding, default=None),
                "last": cumulative[-1] if cumulative else None,
                "last_before": preceding[-1] if preceding else None,
            }
    assert collect_by_key(actual_df, "n") == expected


def test_lag_and_lead_cross_block_boundaries(rows):
    def add_lag_and_lead(df, window):
        return df.withColumn(
            "near",
            F.array(F.lag("n", 3, -1).over(window), F.lead("n", 3, -1).over(window)),
        )

    expected = {}
    for group_rows in GROUPS.values():
        padded = [-1] * 3 + [row["n"] for row in group_rows] + [-1] * 3
        expected |= {
            n: [lag, lead] for lag, n, lead in zip(padded, padded[3:], padded[6:])
        }
    assert (
        collect_by_key(
            folds.apply_bounded_window(
                rows, ["group"], ["time", "n"], 3, add_lag_and_lead
            ),
            "n",
            "near",
        )
        == expected
    )


def test_interpolated_nearest_rank_and_next_rank_percentiles(rows):
    percentile_specs = {
        "between": interpolated(0.95),
        "nearest": nearest_rank(0.5),
        "next": next_rank(0.95),
    }
    actual_df = aggregate_with_percentiles(
        rows, ["group"], F.col("value"), percentile_specs, F.count("*").alias("rows")
    )
    for group, size, *percentiles in collect_sorted_tuples(actual_df):
        values = sorted(non_null_values(GROUPS[group]))
        assert size == len(GROUPS[group])
        if values:
            rank_percentiles = [
                values[math.ceil(len(values) / 2) - 1],
                values[len(values) * 95 // 100],
            ]
            assert percentiles == pytest.approx(
                [np.percentile(values, 95), *rank_percentiles]
            )
        else:
            assert percentiles == [None] * 3


def test_running_percentiles(either_spark, rows):
    values_by_cutoff = {
        (group, time): non_null_values(
            [row for row in group_rows if row["time"] <= time]
        )
        for group, group_rows in GROUPS.items()
        for time in (-1, 3, 76, 77, 150, 999)
    }
    cutoffs = [
        {"group": group, "time": time, "seen": len(values)}
        for (group, time), values in values_by_cutoff.items()
    ]
    cutoffs_df = create_df(
        either_spark, build_schema(group=STRING, time=LONG, seen=LONG), cutoffs
    )
    value_counts_df = (
        rows.dropna(subset="value")
        .groupBy("group", "time", "value")
        .agg(F.count("*").alias("copies"))
    )
    actual_df = running_percentiles(
        value_counts_df, cutoffs_df, ["group"], {"p": interpolated(0.7)}
    )
    expected = {
        cutoff: np.percentile(values, 70)
        for cutoff, values in values_by_cutoff.items()
        if values
    }
    assert {
        (group, time): p for group, time, p in collect_sorted_tuples(actual_df)
    } == pytest.approx(expected)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(-5, 20), st.integers(1, 3)), min_size=1, max_size=20)
)
def test_select_in_prefixes_matches_sorted_prefixes(value_counts):
    values, counts = np.array(value_counts).T
    prefixes = {
        length: sorted(np.repeat(values[:length], counts[:length]))
        for length in range(len(values) + 1)
    }
    cases = [
        (length, rank, value)
        for length, prefix in prefixes.items()
        for rank, value in enumerate(prefix)
    ]
    lengths, ranks, expected = np.array(cases).T
    assert np.array_equal(select_in_prefixes(values, counts, lengths, ranks), expected)


def reference_cache_sources(group_rows: list[dict], ttl_s: int) -> dict[int, dict]:
    sources, expiry = {}, -math.inf
    for row in group_rows:
        if row["time"] >= expiry:
            source_id, expiry = row["n"], row["time"] + ttl_s
        sources[row["n"]] = {"n": source_id, "expires_us": (T0 + expiry) * 10**6}
    return sources


@pytest.mark.parametrize("ttl_s", [1, 7, 60, 5000])
def test_cache_sources_respect_ttl(rows, ttl_s):
    expected = {
        n: source
        for group_rows in GROUPS.values()
        for n, source in reference_cache_sources(group_rows, ttl_s).items()
    }
    assert (
        collect_by_key(
            with_cache_source(rows, ["group"], "instant", "n", ttl_s * 10**6, ["n"]),
            "n",
            "source",
        )
        == expected
    )


def test_counts_cache_writes_for_multiple_ttls(rows):
    actual = collect_sorted_tuples(
        count_cache_writes(
            rows, ["group"], "instant", [3 * 10**6, 41 * 10**6], ["group"]
        )
    )
    assert len(actual) == 2 * len(GROUPS)
    for group, ttl_us, access_count, key_count, write_count in actual:
        source_ids = {
            source["n"]
            for source in reference_cache_sources(
                GROUPS[group], ttl_us // 10**6
            ).values()
        }
        assert (access_count, key_count, write_count) == (
            len(GROUPS[group]),
            1,
            len(source_ids),
        )


def test_reuse_distance_counts_distinct_keys_between_accesses(rows):
    expected = {}
    for group, group_rows in GROUPS.items():
        keys = [row["key"] for row in group_rows]
        for index, key in enumerate(keys):
            prior_keys = keys[:index][::-1]
            expected[group, index + 1] = (
                len(set(prior_keys[: prior_keys.index(key)]))
                if key in prior_keys
                else None
            )
    actual = collect_sorted_tuples(
        compute_reuse_distances(rows, ["group"], ["key"], ["time", "n"])
    )
    assert len(actual) == len(ROWS)
    assert {
        (group, position): distance for group, position, distance in actual
    } == expected


def test_as_of_join_matches_latest_row_at_or_before_time(rows):
    order_by = (F.col("time"), F.col("n"))
    right_df = rows.filter("n % 5 = 0").select("group", "time", "n")
    joined_df = join_as_of(rows, right_df, ["group"], order_by, order_by).select(
        "n", F.col("match.n").alias("offer")
    )

    def find_latest_match(row: dict) -> int | None:
        candidates = [
            other["n"]
            for other in GROUPS[row["group"]]
            if other["n"] % 5 == 0 and other["time"] <= row["time"]
        ]
        return candidates[-1] if candidates else None

    assert collect_by_key(joined_df, "n", "offer") == {
        row["n"]: find_latest_match(row) for row in ROWS
    }


def test_lookup_join_is_null_safe(either_spark, rows):
    labels = {"hot": 1, None: 2, "absent": 3}
    lookup_df = create_df(
        either_spark,
        build_schema(group=STRING, label=INT),
        [{"group": g, "label": n} for g, n in labels.items()],
    )
    actual = collect_by_key(
        look_up(rows, lookup_df, ["group"], ["n"], "left"), "n", "label"
    )
    assert actual == {row["n"]: labels.get(row["group"]) for row in ROWS}


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (1_000_000, False)])
def test_small_lookup_table_is_broadcast_only_if_rows_are_narrow(
    spark, width, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = session.range(50).withColumn(
        "text", F.repeat(F.col("id").cast("string"), width)
    )
    plan = physical_plan(look_up(session.range(1000), lookup_df, ["id"], ["id"]))
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_connected_components_match_flood_fill(spark):
    rng = random.Random(3)
    cells = {
        (y, x) for y in range(1000, 1050) for x in range(40, 80) if rng.random() < 0.4
    }
    expected, unvisited = set(), set(cells)
    while unvisited:
        component = [unvisited.pop()]
        for y, x in component:
            neighbors = unvisited & {
                (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            }
            unvisited -= neighbors
            component.extend(neighbors)
        expected.add(frozenset(component))

    actual = defaultdict(set)
    grid = create_df(
        spark, build_schema(y=INT, x=INT), [{"y": y, "x": x} for y, x in cells]
    )
    for cell in collect_dicts(label_connected_components(grid, tile_bits=2)):
        actual[cell["component"]].add((cell["y"], cell["x"]))
    assert set(map(frozenset, actual.values())) == expected
