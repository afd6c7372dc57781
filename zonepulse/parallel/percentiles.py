"""Exact percentiles per group, for groups of any size."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zonepulse.parallel.hot_groups import SLICE, HotGroups
from zonepulse.parallel.joins import join_null_safe

# Maps n to a percentile's zero-based position among n ascending values. Fractional positions are interpolated.
Position = Callable[[Column], Column]


def interpolated(p: float) -> Position:
    """Interpolate linearly at ``p * (n - 1)``: the median of 1, 2, 3, 4 is 2.5."""
    return lambda n: (n - 1) * p


def nearest_rank(p: float) -> Position:
    """Select the value at one-based rank ``ceil(p * n)``: the median of 1, 2, 3, 4 is 2."""
    return lambda n: F.greatest(F.ceil(n * Decimal(str(p))).cast("long") - 1, F.lit(0))


def next_rank(p: float) -> Position:
    """Select the value at one-based rank ``floor(p * n) + 1``, capped at ``n``: the median of 1, 2, 3, 4 is 3."""
    return lambda n: F.least(F.floor(n * Decimal(str(p))).cast("long"), n - 1)


def bounding_ranks(positions: Iterable[Column]) -> Column:
    """Return an array of the required integer ranks: the floor and ceiling of each position."""
    return F.array(
        *[
            round_fn(position)
            for position in positions
            for round_fn in (F.floor, F.ceil)
        ]
    )


def value_at(
    position: Column, value_col: str, covers_rank: Callable[[Column], Column]
) -> Column:
    """Build an aggregate for the value at ``position``. ``covers_rank`` tests whether a row covers an integer rank."""
    lower, upper = (
        F.max(F.when(covers_rank(round_fn(position)), F.col(value_col)))
        for round_fn in (F.floor, F.ceil)
    )
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position - F.floor(position))
    )


def aggregate_with_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    percentiles: Mapping[str, Position],
    *aggregates: Column,
    hot: HotGroups | None = None,
    copies: Column | int = 1,
) -> DataFrame:
    """Compute ``df.groupBy(by).agg(*aggregates)`` plus exact percentiles of ``value``, weighted by ``copies``.

    Nulls are ignored, and an all-null group has null percentiles. No group is collected in memory: regular
    groups are ranked by a sort, which can spill, and hot groups use ``_percentiles_by_selection``.
    """
    hot = HotGroups.find(df, by) if hot is None else hot
    df = df.withColumns({"_value": value, "_copies": F.when(value.isNotNull(), copies)})
    value_window = Window.partitionBy(*by).orderBy("_value")
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "_n": F.sum("_copies").over(group_window),
        "_below": _preceding_weight(value_window),
    }
    ranked = df.filter(~hot.holds_row()).withColumns(rank_cols)
    if not hot:
        return ranked.groupBy(*by).agg(
            *aggregates, *_percentile_aggregates(percentiles)
        )

    all_rows = ranked.unionByName(df.filter(hot.holds_row()), allowMissingColumns=True)
    aggregated = all_rows.groupBy(*by).agg(
        *aggregates, *_percentile_aggregates(percentiles)
    )
    # Safe to broadcast: one row per hot group, and the number of hot groups is bounded.
    hot_percentiles = F.broadcast(_percentiles_by_selection(df, by, percentiles, hot))
    merged_cols = {
        name: F.coalesce(name, F.col("_selected")[name]) for name in percentiles
    }
    return (
        join_null_safe(aggregated, hot_percentiles, by, "left")
        .withColumns(merged_cols)
        .drop("_selected")
    )


def _preceding_weight(window: WindowSpec) -> Column:
    return F.sum("_copies").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("_copies")


def _holds(rank: Column) -> Column:
    return (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_copies"))


def _percentile_aggregates(percentiles: Mapping[str, Position]) -> list[Column]:
    return [
        value_at(position(F.col("_n")), "_value", _holds).alias(name)
        for name, position in percentiles.items()
    ]


def _percentiles_by_selection(
    df: DataFrame,
    by: Sequence[str],
    percentiles: Mapping[str, Position],
    hot: HotGroups,
) -> DataFrame:
    """Count the values per slice of the value range, then rank only the slices that contain a target position."""
    sliced = hot.slice(
        df.filter(hot.holds_row())
        .select(*by, "_value", "_copies")
        .dropna(subset="_value"),
        ["_value"],
    )
    weight_sum = F.sum("_copies").alias("_copies")
    group_window = Window.partitionBy(*by)
    target_slices = (
        sliced.groupBy(*by, SLICE)
        .agg(weight_sum)
        .withColumns(
            {
                "_n": F.sum("_copies").over(group_window),
                "_below": _preceding_weight(group_window.orderBy(SLICE)),
            }
        )
        .filter(
            F.exists(
                bounding_ranks(
                    position(F.col("_n")) for position in percentiles.values()
                ),
                _holds,
            )
        )
        .drop("_copies")
    )
    # Safe to broadcast: each hot group needs at most two slices per percentile.
    ranked = (
        join_null_safe(sliced, F.broadcast(target_slices), [*by, SLICE])
        .groupBy(*by, SLICE, "_n", "_below", "_value")
        .agg(weight_sum)
        .withColumn(
            "_below",
            F.col("_below")
            + _preceding_weight(Window.partitionBy(*by, SLICE).orderBy("_value")),
        )
    )
    return ranked.groupBy(*by).agg(
        F.struct(*_percentile_aggregates(percentiles)).alias("_selected")
    )
