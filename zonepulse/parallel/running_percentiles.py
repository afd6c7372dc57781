"""Exact cumulative percentiles per group at many cutoff times, without a range join of values to cutoffs.

Each cutoff produces one or two rank queries (``questions``) per percentile, each selecting the value at a given
rank among those up to the cutoff. A task resolves all queries for a bounded range of values in one batch. For
larger groups, the ranges form the leaves of a tree, and each query is routed to the leaf containing its result.
Each level is one cumulative sum over time, so the work is linear in the row count and per-task memory does not
grow with the table.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.functions.numbers import coalesce_zero, integer_divide
from zonepulse.parallel.hot_groups import get_hot_group_threshold
from zonepulse.parallel.joins import look_up
from zonepulse.parallel.percentiles import Position, bounding_ranks, value_at
from zonepulse.parallel.running import (
    FAN_OUT,
    count,
    with_running_aggregates,
    with_child_prefix_sums,
    tree_position,
    tree_spans,
)
from zonepulse.parallel.shipping import register_pickle_by_value
from zonepulse.workspace import materialize

register_pickle_by_value(__name__)


def running_percentiles(
    values: DataFrame,
    cutoffs: DataFrame,
    group_cols: Sequence[str],
    percentiles: Mapping[str, Position],
) -> DataFrame:
    """Return one row per group and cutoff with the percentiles of the values at or before that time.

    ``values`` has a numeric ``time``, a ``value`` and its frequency ``copies``, all non-null. ``cutoffs`` has
    distinct ``time`` values and ``seen``, the cumulative frequency at each. Cutoffs where ``seen`` is 0 are omitted.
    """
    positions = {
        name: position(F.col("seen")) for name, position in percentiles.items()
    }
    values = values.select(*group_cols, "time", "value", F.col("copies").cast("long"))
    questions = (
        cutoffs.filter(F.col("seen") > 0)
        .select(
            *group_cols,
            "time",
            "seen",
            F.explode(F.array_distinct(bounding_ranks(positions.values()))).alias(
                "asked"
            )
        )
        .withColumn("rank", F.col("asked"))
    )
    group_sizes = cutoffs.groupBy(*group_cols).agg(
        F.greatest(F.max("seen"), F.count("*")).alias("load")
    )
    max_group_size = group_sizes.agg(F.max("load")).first()[0] or 0
    if max_group_size <= get_hot_group_threshold(values.sparkSession):
        results = _resolve_rank_queries(values, questions, group_cols)
    else:
        results = _resolve_leaf_queries(values, questions, group_cols, max_group_size)
    matches_rank = F.col("asked").eqNullSafe
    percentile_cols = [
        value_at(position, "value", matches_rank).alias(name)
        for name, position in positions.items()
    ]
    return results.groupBy(*group_cols, "time").agg(*percentile_cols)


def _resolve_rank_queries(
    values: DataFrame, questions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the ``value`` at the requested rank to each query."""
    output_schema = schemas.build_schema(
        questions.schema, schemas.select_fields(values.schema, "value")
    )
    # Spark prunes columns incorrectly on the right side of a cogroup if both sides share column lineage.
    questions = questions.toDF(*questions.columns)
    return (
        values.groupBy(*group_cols)
        .cogroup(questions.groupBy(*group_cols))
        .applyInArrow(_resolve_group_queries, output_schema)
    )


def _resolve_leaf_queries(
    values: DataFrame,
    questions: DataFrame,
    group_cols: Sequence[str],
    max_group_size: int,
) -> DataFrame:
    leaf_size = get_hot_group_threshold(values.sparkSession)
    leaf_key = [*group_cols, "node"]
    numbered = with_running_aggregates(
        values, group_cols, ["value", "time"], place=count()
    )
    values = materialize(numbered.withColumn("place", F.col("place") - 1), "values")
    questions = questions.withColumn("node", F.lit(0).cast("long"))
    for span in reversed(tree_spans(leaf_size, max_group_size)):
        questions = materialize(
            _route_queries_to_children(
                values.withColumns(tree_position("place", span)), questions, group_cols
            ),
            "questions",
        )
    # Queries are skewed toward the few leaves around the percentiles. Salt the queries and replicate each
    # leaf's values once per salt.
    salted_queries = with_running_aggregates(
        questions, leaf_key, ["time", "asked"], share=count()
    )
    salted_queries = materialize(
        salted_queries.withColumn("share", integer_divide("share", leaf_size)),
        "questions",
    )
    leaf_values = values.withColumn("node", integer_divide("place", leaf_size))
    replicated_values = look_up(
        leaf_values,
        salted_queries.select(*leaf_key, "share").distinct(),
        leaf_key,
        ["place"],
    )
    return _resolve_rank_queries(
        replicated_values, salted_queries, [*leaf_key, "share"]
    )


def _route_queries_to_children(
    values: DataFrame, questions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Route each query to the child node containing its result, and make its rank relative to that child."""
    # Value rows have a null rank, so they sort before queries with the same time.
    timeline = values.unionByName(questions, allowMissingColumns=True)
    queries_with_sums = with_child_prefix_sums(
        timeline, group_cols, ["time", "rank", "place"], F.col("copies")
    ).dropna(subset="rank")
    preceding_sums = F.filter(
        "up_to_child", lambda prefix_sum: prefix_sum <= F.col("rank")
    )
    child_cols = {
        "node": F.col("node") * FAN_OUT + F.size(preceding_sums),
        "rank": F.col("rank") - coalesce_zero(F.array_max(preceding_sums)),
    }
    return queries_with_sums.withColumns(child_cols).select(questions.columns)


def _resolve_group_queries(values: pa.Table, questions: pa.Table) -> pa.Table:
    values = values.sort_by("time")
    prefix_lengths = np.searchsorted(
        values["time"].to_numpy(), questions["time"].to_numpy(), side="right"
    )
    results = select_in_prefixes(
        values["value"].to_numpy(),
        values["copies"].to_numpy(),
        prefix_lengths,
        questions["rank"].to_numpy(),
    )
    return questions.append_column("value", [results])


def select_in_prefixes(
    values: np.ndarray,
    weights: np.ndarray,
    prefix_lengths: np.ndarray,
    ranks: np.ndarray,
) -> np.ndarray:
    """Return the value at the given rank in ``values[:length]`` for each pair of prefix length and rank.

    ``weights`` holds each value's frequency. All queries traverse a wavelet matrix in one vectorized pass. Each
    level determines one bit of the result's index among the distinct values, for O(n log n) total time.
    """
    distinct_values, codes = np.unique(values, return_inverse=True)
    start, end, result_codes = (
        np.zeros_like(prefix_lengths),
        prefix_lengths,
        np.zeros_like(prefix_lengths),
    )
    for bit in reversed(range(len(distinct_values).bit_length())):
        is_left = (codes >> bit) & 1 == 0
        left_prefix_counts, left_prefix_weights = (
            np.append(0, np.cumsum(counts)) for counts in (is_left, is_left * weights)
        )
        left_weight = left_prefix_weights[end] - left_prefix_weights[start]
        go_right = ranks >= left_weight
        start, end = (
            np.where(
                go_right,
                left_prefix_counts[-1] + bound - left_prefix_counts[bound],
                left_prefix_counts[bound],
            )
            for bound in (start, end)
        )
        ranks = ranks - left_weight * go_right
        result_codes = 2 * result_codes + go_right
        partition_order = np.argsort(~is_left, kind="stable")
        codes, weights = codes[partition_order], weights[partition_order]
    return distinct_values[result_codes]
