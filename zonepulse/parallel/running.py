"""Running aggregates over ordered groups that avoid putting an entire hot group in one window partition."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zonepulse.functions.numbers import as_column, coalesce_zero, integer_divide
from zonepulse.parallel.hot_groups import SLICE, HotGroups
from zonepulse.parallel.ordering import window_by_key
from zonepulse.workspace import materialize

FAN_OUT = 16

_IS_ROW = "_is_row"


def _last_non_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)


@dataclass(frozen=True)
class RunningAggregate:
    """An associative, cumulative aggregate of ``value`` within a group. Nulls are ignored."""

    value: Column
    combine: Callable[[Column | str], Column]
    include_current: bool = True

    def so_far(self, column: str, window: WindowSpec) -> Column:
        frame_end = Window.currentRow if self.include_current else -1
        return self.combine(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def of_slice(self, column: str, order: Sequence[str]) -> Column:
        if self.combine is _last_non_null:
            return F.max_by(column, F.when(F.col(column).isNotNull(), F.struct(*order)))
        return self.combine(column)


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum."""
    return RunningAggregate(as_column(value), F.sum)


def count(condition: Column | None = None) -> RunningAggregate:
    """Return a running count of the rows matching ``condition``, or the one-based row number if it is omitted."""
    return total(
        (F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)).cast(
            "long"
        )
    )


def running_max(value: Column | str, include_current: bool = True) -> RunningAggregate:
    """Return a running maximum."""
    return RunningAggregate(as_column(value), F.max, include_current)


def running_min(value: Column | str) -> RunningAggregate:
    """Return a running minimum."""
    return RunningAggregate(as_column(value), F.min)


def running_last(value: Column | str) -> RunningAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return RunningAggregate(as_column(value), _last_non_null)


def previous(value: Column | str) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(as_column(value), _last_non_null, include_current=False)


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    hot: HotGroups | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, computed within each ``by`` group in ascending ``order``.

    Ties in ``order`` are broken arbitrarily. Hot groups are split into slices, and each slice is reduced to a
    one-row partial aggregate. A window over those few rows gives each slice's initial state, which is
    prepended to the slice as a seed row. The input rows are shuffled only once.
    """
    hot = HotGroups.find(rows, by) if hot is None else hot
    input_cols = {name: f"_fold_{name}" for name in aggregates}
    with_inputs = rows.withColumns(
        {input_cols[name]: agg.value for name, agg in aggregates.items()}
    )

    def apply_aggregates(df: DataFrame, window: WindowSpec) -> DataFrame:
        result_cols = {
            name: agg.so_far(input_cols[name], window)
            for name, agg in aggregates.items()
        }
        return df.withColumns(result_cols).drop(*input_cols.values())

    if not hot:
        return apply_aggregates(with_inputs, window_by_key(by).orderBy(*order))

    sliced = hot.slice(with_inputs, order)
    slice_window = Window.partitionBy(*by).orderBy(SLICE)
    cumulative_cols = {
        input_cols[name]: agg.combine(input_cols[name]).over(slice_window)
        for name, agg in aggregates.items()
    }
    has_value = reduce(
        operator.or_, [F.col(name).isNotNull() for name in input_cols.values()]
    )
    slice_summaries = (
        sliced.filter(hot.holds_row() & has_value)
        .groupBy(*by, SLICE)
        .agg(
            *[
                agg.of_slice(input_cols[name], order).alias(input_cols[name])
                for name, agg in aggregates.items()
            ]
        )
        .withColumns(cumulative_cols)
    )
    seed_rows = hot.hand_on(slice_summaries, slice_window).withColumn(
        _IS_ROW, F.lit(False)
    )
    seeded = sliced.withColumn(_IS_ROW, F.lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    row_window = Window.partitionBy(*by, SLICE).orderBy(_IS_ROW, *order)
    return apply_aggregates(seeded, row_window).filter(_IS_ROW).drop(_IS_ROW, SLICE)


def tree_spans(leaf_size: int, size: int) -> list[int]:
    """Return the number of positions per child at each level of a tree over ``size`` positions, leaves first."""
    return [
        span
        for level in range(size.bit_length())
        if (span := leaf_size * FAN_OUT**level) < size
    ]


def tree_position(index_col: str, span: int) -> dict[str, Column]:
    """Return the ``node`` and its ``child`` that contain a zero-based position, at the level with the given span."""
    return {
        "node": integer_divide(index_col, span * FAN_OUT),
        "child": (integer_divide(index_col, span) % FAN_OUT).cast("int"),
    }


def with_child_prefix_sums(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], amount: Column
) -> DataFrame:
    """Add the array ``up_to_child``, whose element n is the running sum of ``amount`` over the node's children 0..n."""
    prefix_sums = {
        f"_up_to_{n}": total(coalesce_zero(F.when(F.col("child") <= n, amount)))
        for n in range(FAN_OUT)
    }
    return (
        with_running_aggregates(rows, [*by, "node"], order, **prefix_sums)
        .withColumn("up_to_child", F.array(*prefix_sums))
        .drop(*prefix_sums)
    )


def assign_streak_ids(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], state: Column
) -> DataFrame:
    """Add ``streak``, an ID that increments whenever ``state`` differs from the previous row's."""
    hot = HotGroups.find(rows, by)
    with_state = rows.withColumn("_state", F.struct(state))
    with_previous = with_running_aggregates(
        with_state, by, order, hot, _before=previous("_state")
    )
    changes = with_previous.select(
        *rows.columns, (~F.col("_state").eqNullSafe(F.col("_before"))).alias("_changed")
    )
    if hot:
        changes = materialize(changes, "changes")
    return with_running_aggregates(
        changes, by, order, hot, streak=count(F.col("_changed"))
    ).drop("_changed")


def apply_bounded_window(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    max_offset: int,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply window functions, such as ``lag`` and ``lead``, that read at most ``max_offset`` rows in either direction.

    Hot groups are numbered and split into blocks, each padded with ``max_offset`` rows from the adjacent blocks.
    """
    hot = HotGroups.find(rows, by)
    if not hot:
        return window_fn(rows, Window.partitionBy(*by).orderBy(*order))
    block_size = max(max_offset, hot.rows // hot.pieces)
    first_block, own_block, last_block = (
        F.floor((F.col("_number") + offset) / block_size)
        for offset in (-max_offset, 0, max_offset)
    )
    blocks = with_running_aggregates(rows, by, order, hot, _number=count()).withColumn(
        "_block", F.explode(F.sequence(F.greatest(first_block, F.lit(0)), last_block))
    )
    windowed = window_fn(blocks, Window.partitionBy(*by, "_block").orderBy("_number"))
    return windowed.filter(F.col("_block") == own_block).drop("_number", "_block")
