"""Euclidean nearest-neighbour search using one vantage-point tree per shard of vectors.

Each tree is stored as its vectors in preorder. The first row of a node's range is the vantage point, followed by
the inner subtree (within ``radius``) and the outer subtree (at or beyond it). Each query block is searched
against every shard, and the per-shard top-k results are merged.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.parallel.joins import look_up
from zonepulse.workspace import materialize

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 4096
LEAF_ROWS = 128

_INDEX_SCHEMA = (
    "width int, shard long, id long, vector array<double>, position long, radius double"
)
# Relative tolerance on the bounds, so that floating-point error never prunes a tied candidate.
_ROUNDING_TOLERANCE = 1e-9


def build_index(
    vectors_df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Index all valid vectors in trees of about ``shard_rows`` rows. The result can be saved like any table.

    Rows are dropped if the id is null or the vector is null, empty, all zeros, or has a null or non-finite
    component. The rest are deduplicated by id, keeping the lexicographically smallest vector. Other columns are
    ignored.
    """
    sharded_df = _assign_groups(
        _filter_valid_vectors(vectors_df, id_column, vector_column), "shard", shard_rows
    )

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        return _build_tree(shard, leaf_rows)

    return materialize(
        sharded_df.groupBy("width", "shard").applyInArrow(
            build_shard_tree, _INDEX_SCHEMA
        ),
        "trees",
    )


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    factor: float = 1.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id``, ``score`` (distance).

    A branch is pruned if ``factor`` times the triangle inequality's lower bound exceeds the k-th best distance.
    A factor of 1 is exact; otherwise each distance is at most ``factor`` times the true distance at that rank.

    Ties are broken by the smaller id. A query only matches vectors of the same dimension, excluding its own id.
    Queries are filtered and deduplicated as in ``build_index``; those dropped or without candidates yield no rows.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and the factor must be at least 1.")
    blocks_df = materialize(
        _assign_groups(
            _filter_valid_vectors(queries_df, id_column, vector_column),
            "block",
            block_rows,
        ),
        "queries",
    )
    group_keys = ["width", "shard", "block"]
    grouped_trees = _replicate_across_groups(index_df, blocks_df, "block").groupBy(
        *group_keys
    )
    grouped_queries = _replicate_across_groups(blocks_df, index_df, "shard").groupBy(
        *group_keys
    )

    def search_shard(tree: pa.Table, query_block: pa.Table) -> pa.Table:
        return _BatchTreeSearch(tree.sort_by("position"), query_block, k, factor).run()

    candidates_df = grouped_trees.cogroup(grouped_queries).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return component.isNotNull() & (F.abs(component) < math.inf)

    columns = F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast(
        "array<double>"
    ).alias("vector")
    is_valid = (
        F.col("id").isNotNull()
        & F.forall("vector", is_finite)
        & F.exists("vector", lambda x: x != 0)
    )
    deduplicated_df = (
        df.select(*columns)
        .where(is_valid)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    return materialize(deduplicated_df.withColumn("width", F.size("vector")), "vectors")


def _assign_groups(
    vectors_df: DataFrame, group_column: str, rows_per_group: int
) -> DataFrame:
    """Bucket vectors of the same dimension by id hash, so that duplicate vectors do not cause skew."""
    group_counts_df = vectors_df.groupBy("width").agg(
        F.ceil(F.count("*") / rows_per_group).alias("groups")
    )
    joined_df = look_up(vectors_df, group_counts_df, ["width"], ["id"])
    return joined_df.select(
        "width",
        F.pmod(F.xxhash64("id"), F.col("groups")).alias(group_column),
        "id",
        "vector",
    )


def _replicate_across_groups(
    df: DataFrame, other_df: DataFrame, group_column: str
) -> DataFrame:
    """Replicate each row once per group in ``other_df`` with the same vector dimension."""
    return look_up(
        df,
        materialize(other_df.select("width", group_column).distinct(), "groups"),
        ["width"],
        ["id"],
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _euclidean_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - other_points).sum(axis=1))


def _split_index(start: int, end: int) -> int:
    """Return the start index of a node's outer subtree."""
    return (start + end + 1) // 2


def _build_tree(shard: pa.Table, leaf_rows: int) -> pa.Table:
    """Return the shard's rows in tree preorder. ``radius`` is set for vantage points and null for leaf rows."""
    shard = shard.sort_by("id")
    points = _to_matrix(shard)
    order = np.arange(len(shard))
    radii = np.full(len(shard), np.nan)
    stack = [(0, len(shard))]
    while stack:
        start, end = stack.pop()
        if end - start > leaf_rows:
            # The last row is the farthest from the parent vantage point, which makes it a good pivot.
            vantage = order[end - 1]
            remaining = order[start : end - 1]
            distances = _euclidean_distances(points[remaining], points[vantage])
            distance_order = np.argsort(distances, kind="stable")
            middle = _split_index(start, end)
            order[start:end] = vantage, *remaining[distance_order]
            radii[start] = distances[distance_order[middle - start - 1]]
            stack += [(start + 1, middle), (middle, end)]
    tree = shard.take(order).append_column("position", pa.array(np.arange(len(shard))))
    return tree.append_column("radius", pa.array(radii, from_pandas=True))


class _BatchTreeSearch:
    """Vectorized search of one tree for a block of queries. Each query visits its nearer subtree first."""

    def __init__(self, tree: pa.Table, queries: pa.Table, k: int, factor: float):
        self._ids = tree["id"].to_numpy()
        self._points = _to_matrix(tree)
        self._radii = tree["radius"].to_numpy()
        self._query_ids = queries["id"].to_numpy()
        self._queries = _to_matrix(queries)
        self._factor = factor
        # Running top-k distances per query, in ascending order. NaN marks an empty slot and sorts last.
        self._scores = np.full((len(queries), min(k, len(tree))), np.nan)
        self._found = np.zeros(self._scores.shape, np.int64)

    def run(self) -> pa.Table:
        self._visit(0, len(self._ids), np.arange(len(self._query_ids)))
        filled = np.nonzero(~np.isnan(self._scores))
        columns = {
            "query_id": self._query_ids[filled[0]],
            "vec_id": self._found[filled],
            "score": self._scores[filled],
        }
        return pa.table(columns)

    def _visit(self, start: int, end: int, active_idx: np.ndarray) -> None:
        if start == end or not len(active_idx):
            return
        radius = self._radii[start]
        if np.isnan(radius):
            self._offer(slice(start, end), active_idx)
            return
        distances = _euclidean_distances(self._queries[active_idx], self._points[start])
        is_inside = distances < radius
        middle = _split_index(start, end)
        far_bounds = self._factor * (
            np.abs(distances - radius) - _ROUNDING_TOLERANCE * (distances + radius)
        )
        should_visit_far = partial(self._may_improve, far_bounds, active_idx)
        self._visit(start + 1, middle, active_idx[is_inside])
        self._visit(middle, end, active_idx[~is_inside | should_visit_far()])
        self._visit(start + 1, middle, active_idx[~is_inside & should_visit_far()])
        self._offer(
            slice(start, start + 1),
            active_idx[self._may_improve(distances, active_idx)],
        )

    def _may_improve(
        self, lower_bounds: np.ndarray, active_idx: np.ndarray
    ) -> np.ndarray:
        return ~(lower_bounds > self._scores[active_idx, -1])

    def _offer(self, rows: slice, active_idx: np.ndarray) -> None:
        """Prefilter candidate pairs with one matrix product, then update each query's top-k using exact distances."""
        points = self._points[rows]
        queries = self._queries[active_idx]
        sq_norm_sums = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
            axis=1
        )
        lower_bounds = np.sqrt(
            np.maximum(
                (1 - _ROUNDING_TOLERANCE) * sq_norm_sums - 2 * queries @ points.T, 0
            )
        )
        not_self = self._query_ids[active_idx, None] != self._ids[rows]
        query_idx, point_idx = np.nonzero(
            self._may_improve(lower_bounds, active_idx[:, None]) & not_self
        )
        if not len(query_idx):
            return
        update_idx, query_idx = np.unique(active_idx[query_idx], return_inverse=True)
        distances = np.full((len(update_idx), len(points)), np.nan)
        for offset in range(0, len(query_idx), QUERY_BLOCK_ROWS):
            pairs = (
                query_idx[offset : offset + QUERY_BLOCK_ROWS],
                point_idx[offset : offset + QUERY_BLOCK_ROWS],
            )
            distances[pairs] = _euclidean_distances(
                self._queries[update_idx[pairs[0]]], points[pairs[1]]
            )
        scores = np.hstack([self._scores[update_idx], distances])
        candidate_ids = np.hstack(
            [self._found[update_idx], np.broadcast_to(self._ids[rows], distances.shape)]
        )
        top_k = np.lexsort((candidate_ids, scores))[:, : self._scores.shape[1]]
        self._scores[update_idx] = np.take_along_axis(scores, top_k, axis=1)
        self._found[update_idx] = np.take_along_axis(candidate_ids, top_k, axis=1)
