"""Skew-aware joins that neither broadcast a table of unknown size nor send a hot key to a single task."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from zonepulse.parallel.hot_groups import HotGroups
from zonepulse.parallel.running import running_last, with_running_aggregates

BROADCAST_BYTES_SETTING = "spark.zonepulse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_FIXED_WIDTH_TYPES = (BooleanType, NumericType, TimestampType)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in memory: 8 bytes per column, plus the length of its variable-width values."""
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    length_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)" for name in variable_width_cols
    ]
    return F.expr(" + ".join([f"{8 * (len(df.schema) + 1)}L", *length_exprs]))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return ``spark.zonepulse.broadcastBytes``, the maximum size in bytes of a broadcast table."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` against the broadcast threshold. Spark's estimate uses compressed sizes and can be far off."""
    return (
        df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    ) <= get_broadcast_threshold(df.sparkSession)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match each other, as they do in ``groupBy``."""
    right_aliases = {name: f"_right_{name}" for name in on}
    key_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    condition = reduce(operator.and_, key_conditions, F.lit(True))
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    hot: HotGroups,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted shuffle join on ``hot.by``, spreading each hot key of ``df`` over many tasks.

    Hot rows are salted with a hash of ``spread_by``, and their lookup rows are replicated for every salt.
    """
    if not hot:
        return join_null_safe(df, lookup_df, hot.by, how)
    num_salts = F.when(hot.holds_row(), hot.pieces).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
    # Align the join key types, since equal keys only hash equally if their types match.
    aligned = lookup_df.withColumns(
        {name: F.col(name).cast(df.schema[name].dataType) for name in hot.by}
    )
    replicated = aligned.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_null_safe(salted, replicated, [*hot.by, "_salt"], how).drop("_salt")


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key. Null keys match each other.

    The lookup table is measured and broadcast if it is small; otherwise this falls back to ``join_salted``.
    """
    if fits_broadcast(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), on, how)
    return join_salted(df, lookup_df, HotGroups.find(df, on), spread_by, how)


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_order: tuple[Column, Column],
    right_order: tuple[Column, Column],
    hot: HotGroups | None = None,
) -> DataFrame:
    """Add ``match`` to each left row: the latest right row of its group at or before its time, or null.

    Each order is a (time, tiebreaker) pair. Negate them to get the first right row at or after the time.
    Both sides are unioned and sorted into one timeline, which avoids a join explosion when many rows share a key.
    """

    def with_sort_columns(
        df: DataFrame, order: tuple[Column, Column], is_left: bool
    ) -> DataFrame:
        return df.withColumns(
            {"_time": order[0], "_is_left": F.lit(is_left), "_tie": order[1]}
        )

    sort_cols = ["_time", "_is_left", "_tie"]
    match_struct = F.struct(*[name for name in right.columns if name not in by]).alias(
        "match"
    )
    candidates = (
        with_sort_columns(right, right_order, False)
        .select(*by, *sort_cols, match_struct)
        .dropna(subset="_time")
    )
    timeline = with_sort_columns(left, left_order, True).unionByName(
        candidates, allowMissingColumns=True
    )
    return (
        with_running_aggregates(
            timeline, by, sort_cols, hot, match=running_last("match")
        )
        .filter("_is_left")
        .drop(*sort_cols)
    )
