"""Reuse distances: the number of distinct other keys accessed between consecutive accesses to a key.

Each row in a group is numbered and paired with the previous access to its key, forming a reuse interval. The
distance is the number of rows inside the interval minus the number of intervals nested in it. Nested intervals
belong to earlier rows with a later previous access, and are counted level by level in a tree over those accesses.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.numbers import integer_divide
from zonepulse.parallel.hot_groups import HotGroups, get_hot_group_threshold
from zonepulse.parallel.running import (
    count,
    previous,
    with_running_aggregates,
    with_child_prefix_sums,
    tree_position,
    tree_spans,
)
from zonepulse.parallel.shipping import register_pickle_by_value
from zonepulse.workspace import materialize

register_pickle_by_value(__name__)


def compute_reuse_distances(
    df: DataFrame, by: Sequence[str], key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each row's group, one-based position in ``order`` (``place``) and ``distance`` (null on first access)."""
    full_key = [*by, *key]
    numbered = with_running_aggregates(
        df.select(*full_key, *order), by, order, place=count()
    )
    with_previous = with_running_aggregates(
        numbered,
        full_key,
        ["place"],
        HotGroups.find(df, full_key),
        before=previous("place"),
    )
    rows_between = (F.col("place") - F.col("before") - 1).alias("distance")
    accesses = materialize(
        with_previous.select(*by, "place", "before", rows_between), "uses"
    )

    leaf_size = get_hot_group_threshold(df.sparkSession)
    reuses = accesses.dropna(subset="before")
    for span in tree_spans(leaf_size, accesses.agg(F.max("place")).first()[0] or 0):
        counted = with_child_prefix_sums(
            reuses.withColumns(tree_position("before", span)), by, ["place"], F.lit(1)
        )
        nested_count = F.array_max("up_to_child") - F.get("up_to_child", "child")
        reuses = materialize(
            counted.withColumn("distance", F.col("distance") - nested_count).select(
                accesses.columns
            ),
            "uses",
        )
    leaves = reuses.withColumn("leaf", integer_divide("before", leaf_size))
    reuses = (
        leaves.groupBy(*by, "leaf")
        .applyInArrow(_subtract_nested_reuses, leaves.schema)
        .drop("leaf")
    )
    return reuses.unionByName(accesses.filter(F.col("before").isNull())).drop("before")


def _subtract_nested_reuses(leaf: pa.Table) -> pa.Table:
    leaf = leaf.sort_by("place")
    distances = leaf["distance"].to_numpy() - count_preceding_larger(
        leaf["before"].to_numpy()
    )
    return leaf.drop_columns("distance").append_column("distance", [distances])


def count_preceding_larger(values: np.ndarray) -> np.ndarray:
    """Count the larger values preceding each integer. Each inversion is counted at its highest differing bit."""
    values, counts = values - values.min(), np.zeros(len(values), np.int64)
    for bit in range(int(values.max()).bit_length()):
        order = np.argsort(values >> (bit + 1), kind="stable")
        prefixes = values[order] >> (bit + 1)
        is_set = values[order] >> bit & 1
        preceding_ones = np.cumsum(is_set) - is_set
        counts[order] += (1 - is_set) * (
            preceding_ones - preceding_ones[np.searchsorted(prefixes, prefixes)]
        )
    return counts
