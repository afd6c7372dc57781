"""Test source mixing by checking sampling rates and copy counts against hand-computed targets."""

import random

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.rows import collect_by_key, collect_dicts, create_df, collect_sorted_tuples
from zonepulse.llm.mixing import plan_mix, repeat_rows
from zonepulse.llm.queries import default_source_weights
from zonepulse.schemas import DOUBLE, LONG, STRING, build_schema

pytestmark = pytest.mark.side_by_side

SIZED_DOCUMENT_SCHEMA = build_schema(doc_id=LONG, source=STRING, size=LONG)
WEIGHT_SCHEMA = build_schema(source=STRING, weight=DOUBLE)


def table(spark, schema, rows):
    return create_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def generate_sizes_with_total(total: int, count: int) -> list[int]:
    return np.diff(
        [0, *sorted(random.Random(total).sample(range(1, total), count - 1)), total]
    ).tolist()


def test_exponentially_tilted_rates_and_copy_counts_meet_targets(either_spark):
    sizes = {
        "big": generate_sizes_with_total(60_000, 400),
        "small": generate_sizes_with_total(10_000, 50),
        None: [100] * 300,
    }
    rows = list(
        enumerate(
            (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
        )
    )
    docs = table(
        either_spark, SIZED_DOCUMENT_SCHEMA, [(doc_id, *rest) for doc_id, rest in rows]
    )
    weights = table(either_spark, WEIGHT_SCHEMA, [("big", 1), ("small", 5), (None, 2)])
    plan = collect_dicts(plan_mix(docs, weights, share=1.0, max_copies=2))

    # "small" is capped at 20,000 of the 100,000 tokens; the other two sources split the remainder 1:2.
    for source, target in {
        "small": 20_000,
        "big": 80_000 / 3,
        None: 160_000 / 3,
    }.items():
        source_rows = [row for row in plan if row["source"] == source]
        size, rate, copies = (
            np.array([row[name] for row in source_rows])
            for name in ("size", "rate", "copies")
        )
        assert all(
            row["target"] == pytest.approx(target) and row["source_size"] == size.sum()
            for row in source_rows
        )
        assert size @ rate == pytest.approx(target, rel=1e-5)
        assert abs(size @ copies - target) <= 50
        assert (
            (np.floor(rate) <= copies).all()
            and (copies <= np.ceil(rate)).all()
            and copies.max() <= 2
        )
        tilts = np.log(rate[rate < 2]) / size[rate < 2]
        assert np.allclose(tilts, tilts[:1])


def test_plan_is_independent_of_row_order_and_partitioning(spark):
    rows = [
        (n, "ab"[n % 2], size)
        for n, size in enumerate(generate_sizes_with_total(3000, 300))
    ]
    weights = table(spark, WEIGHT_SCHEMA, [("a", 3), ("b", 1)])
    first, second = (
        plan_mix(
            table(spark, SIZED_DOCUMENT_SCHEMA, rows[::step]).repartition(3 + step),
            weights,
        )
        for step in (1, -1)
    )
    assert collect_sorted_tuples(first) == collect_sorted_tuples(second)


def test_copy_counts_for_edge_case_rows(spark):
    rows = [
        (1, "a", 10**9),
        (1, "a", 10**9),
        (2, "a", None),
        (3, "a", -4),
        (None, "a", 7),
        (4, "unlisted", 5),
    ]
    docs = with_conflicting_columns(
        table(spark, SIZED_DOCUMENT_SCHEMA, [*rows, (5, "empty", 0)]).selectExpr(
            "*", "'theirs' AS Copies"
        )
    )
    plan = plan_mix(
        docs,
        table(spark, WEIGHT_SCHEMA, [("a", 1), ("empty", 1), ("absent", 9)]),
        share=9,
        max_copies=3,
    )
    assert collect_sorted_tuples(plan, "doc_id", "copies") == [
        (None, 3),
        (1, 3),
        (1, 3),
        (2, 1),
        (3, 1),
        (4, 0),
        (5, 0),
    ]
    assert collect_sorted_tuples(repeat_rows(plan).groupBy("draw", "row").count()) == [
        ("theirs", "theirs", 11)
    ]


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(
        table(spark, SIZED_DOCUMENT_SCHEMA, []), table(spark, WEIGHT_SCHEMA, [])
    ).isEmpty()


def test_default_weights_follow_code_point_order_with_nulls_last(either_spark):
    sources = ["", "B", "a", "a10", "a2", "é", "￿", "😀", None]
    docs = create_documents_df(
        either_spark, [(n, "", source) for n, source in enumerate(sources[::-1] * 2)]
    )
    assert collect_by_key(default_source_weights(docs), "source", "weight") == dict(
        zip(sources, [5, 2, 1] * 3)
    )
