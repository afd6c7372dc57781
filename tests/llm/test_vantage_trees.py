"""Tests comparing vantage-point tree search with brute-force k-NN."""

import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from tests.llm.corpus import with_conflicting_columns
from tests.rows import create_df, collect_sorted_tuples
from zonepulse.llm import queries
from zonepulse.llm.vantage_trees import build_index, search
from zonepulse.schemas import DOUBLE, LONG, build_schema

pytestmark = pytest.mark.side_by_side

EMBEDDING_SCHEMA = build_schema(vec_id=LONG, embedding=ArrayType(DOUBLE))


def embeddings(spark, rows):
    return create_df(
        spark,
        EMBEDDING_SCHEMA,
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows],
    )


def brute_force_knn(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    return [
        (query_id, rank, neighbor_id, distance)
        for query_id in query_ids
        for rank, (distance, neighbor_id) in enumerate(
            sorted(
                (math.dist(vectors[query_id], vector), vec_id)
                for vec_id, vector in vectors.items()
                if vec_id != query_id
            )[:k],
            start=1,
        )
    ]


def test_search_is_exact_at_factor_one_and_within_bound_at_larger_factor(either_spark):
    # A small grid produces many distance ties, and a third of the points are duplicates of one point.
    points = np.random.default_rng(0).integers(1, 12, (900, 3)).astype(float)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = embeddings(either_spark, vectors.items())
    index = build_index(embeddings_df, shard_rows=500, leaf_rows=4)
    query_df = embeddings_df.filter("vec_id % 20 = 0")
    expected = brute_force_knn(vectors, list(range(0, 900, 20)), 10)

    assert np.allclose(
        collect_sorted_tuples(search(index, query_df, block_rows=20)),
        expected,
        rtol=1e-12,
    )
    approx_rows = collect_sorted_tuples(search(index, query_df, factor=4))
    assert all(
        exact[3] <= approx[3] + 1e-9 <= 4 * exact[3] + 2e-9
        for approx, exact in zip(approx_rows, expected, strict=True)
    )
    assert not np.allclose(approx_rows, expected)


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(
        collect_sorted_tuples(
            queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    actual = collect_sorted_tuples(queries.nearest_embeddings(spark, data_dir))
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.99 * len(expected)
    assert all(
        score == pytest.approx(math.dist(vectors[a], vectors[b]), rel=1e-12)
        for a, _, b, score in actual
    )


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [9.0, 9.0]),
        (3, [1.0] * 5000),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    )
    assert collect_sorted_tuples(search(build_index(embeddings_df), embeddings_df)) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]


def test_empty_index_returns_no_rows_and_factor_below_one_is_rejected(spark):
    index = build_index(embeddings(spark, []))
    query_df = embeddings(spark, [(1, [1.0])])
    assert search(index, query_df).isEmpty()
    with pytest.raises(ValueError):
        search(index, query_df, factor=0.5)
