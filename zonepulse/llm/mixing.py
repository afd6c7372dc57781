"""Source mixing to target weights using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate, its expected number of copies. The rates minimise relative entropy from a
baseline of 1, subject to a token target per source and a maximum rate. The solution has the form
``min(maximum, exp(tilt * size))`` with one exponential tilt per source, and the tilts minimise a convex dual whose
gradient is expected tokens minus target tokens. Long documents are therefore affected most when a source is
downsampled or upsampled. Newton's method solves for the tilts, and the rates are then rounded to copy counts.

The solver operates on document counts per (source, size) stratum. Document contents are not shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.steps import pack_row_struct, stored
from zonepulse.parallel.joins import join_null_safe, look_up
from zonepulse.parallel.running import count, with_running_aggregates
from zonepulse.workspace import materialize

MIX_COLUMNS = ("source_size", "target", "rate", "copies")

_STRATUM_COLUMNS = ["source", "size"]
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 4,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, the source's token ``target``, the sampling ``rate`` and integer ``copies`` to each row.

    The token budget is ``share`` times the corpus size, allocated by each ``source``'s ``weight`` in ``weights``.
    Targets are capped at ``max_copies`` times the source size, and the excess is redistributed. ``copies`` is the
    rate rounded up or down so that each source misses its target by less than its largest document. The result
    is deterministic.

    Null is treated as its own source, and sources without a positive weight get no copies. A null or negative
    size counts as 0; such a document gets one copy if its source has a positive target. Rows with the same id,
    source and size are rounded identically. Existing columns with the four output names are overwritten, and
    empty input returns no rows.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "The share must not be negative, and documents need room for at least one copy."
        )
    rows = pack_row_struct(
        docs,
        source=F.col(source_column).cast("string"),
        size=F.greatest(F.col(size_column).cast("long"), F.lit(0)),
        draw=F.xxhash64(F.lit(seed), id_column),
    )
    strata = _plan_classes(rows.drop("row"), weights, share, max_copies)
    is_rounded_up = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False))
    plan_df = look_up(rows, strata, _STRATUM_COLUMNS, ["draw"]).withColumn(
        "copies", F.floor("rate") + is_rounded_up.cast("long")
    )
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in MIX_COLUMNS
    ]
    return plan_df.select(*passthrough_columns, *MIX_COLUMNS)


def repeat_rows(rows: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row by the count in its ``copies`` column, dropping rows where it is null or 0."""
    repeats = F.array_repeat(F.lit(0), F.col(copies).cast("int"))
    return pack_row_struct(rows, repeat=F.explode(repeats)).select("row.*")


@stored
def _plan_classes(
    rows: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Build the sampling plan per (source, size) stratum. Documents with ``draw <= last_draw`` are rounded up."""
    rows = materialize(rows, "sizes")
    strata = materialize(
        rows.groupBy(_STRATUM_COLUMNS).agg(F.count("*").alias("documents")), "classes"
    )
    tilts = _solve_tilts(
        strata, _compute_source_targets(strata, weights, share, max_copies), max_copies
    )
    rates_df = look_up(strata, tilts, ["source"], ["size"]).select(
        *_STRATUM_COLUMNS,
        "documents",
        "source_size",
        "target",
        _rate(max_copies).alias("rate"),
    )

    def round_source_rates(source_strata: pa.Table) -> pa.Table:
        return _round_rates(source_strata.sort_by([("size", "descending")]), max_copies)

    # Each group has one row per distinct size, so it is bounded by the longest document, not the document count.
    schema = rates_df.withColumn(
        "rounded_up", F.lit(0).cast("long")
    ).schema.toNullable()
    rounded_df = materialize(
        rates_df.groupBy("source").applyInArrow(round_source_rates, schema), "rounded"
    )
    ranked_df = with_running_aggregates(
        rows, _STRATUM_COLUMNS, ["draw"], rounded_up=count()
    ).withColumnRenamed("draw", "last_draw")
    cutoffs = look_up(
        ranked_df,
        rounded_df.select(*_STRATUM_COLUMNS, "rounded_up"),
        [*_STRATUM_COLUMNS, "rounded_up"],
        ["last_draw"],
    )
    return join_null_safe(
        rounded_df, cutoffs, [*_STRATUM_COLUMNS, "rounded_up"], "left"
    ).drop("documents", "rounded_up")


def _compute_source_targets(
    strata: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: raise tokens per unit weight until the budget is allocated."""
    source_sizes = strata.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    source_weights = weights.groupBy(
        F.col("source").cast("string").alias("source")
    ).agg(F.max("weight").alias("weight"))
    weighted_df = join_null_safe(source_sizes, source_weights, ["source"], "left")
    sources = materialize(
        weighted_df.withColumn("weight", F.greatest("weight", F.lit(0.0))), "sources"
    )

    weight = F.col("weight")
    max_tokens = F.col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = max_tokens <= weight * level
        aggregates = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_tokens).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_tokens, capped_tokens, uncapped_weight = sources.agg(*aggregates).first()
        if (
            not uncapped_weight
            or (next_level := (share * total_tokens - capped_tokens) / uncapped_weight)
            <= level
        ):
            return sources.select(
                "source",
                "source_size",
                F.least(weight * level, max_tokens).alias("target"),
            )
        level = next_level


def _rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("target") == 0, 0.0).otherwise(capped_rate)


def _solve_tilts(strata: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's ``tilt``. Each iteration is one aggregation because the dual's Hessian is diagonal.

    The tilt is bracketed by ``low``, which undershoots the target, and ``high``, which meets or exceeds it. If a
    Newton step would leave the bracket, the solver falls back to bisection.
    """
    size, target, tilt, residual = map(F.col, ("size", "target", "tilt", "gap"))
    # Even a one-token document has the maximum rate at the upper bound, and a rate below target / source_size at the lower.
    upper_bound = F.lit(math.log(max_copies) + 1)
    lower_bound = (
        F.least(F.log(F.try_divide(target, F.col("source_size"))), F.lit(0.0)) - 1
    )
    initial_tilt = F.when(
        target >= F.col("source_size") * max_copies, upper_bound
    ).otherwise(0.0)
    state = targets.withColumns(
        {"tilt": initial_tilt, "low": lower_bound, "high": upper_bound}
    )

    expected_tokens = F.col("documents") * size * _rate(max_copies)
    curvature = F.sum(
        F.when(_rate(max_copies) < max_copies, expected_tokens * size)
    ).alias("curvature")
    converged = F.abs(residual) <= _TOLERANCE * target
    low = F.when(residual < 0, tilt).otherwise(F.col("low"))
    high = F.when(residual > 0, tilt).otherwise(F.col("high"))
    # Round to single precision to mask differences in summation order and keep results reproducible.
    newton_tilt = tilt - F.try_divide(residual, F.col("curvature")).cast("float")
    next_tilt = (
        F.when(converged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_ITERATIONS):
        per_source = look_up(strata, state, ["source"], ["size"]).groupBy(state.columns)
        derivatives = per_source.agg(
            (F.sum(expected_tokens).cast("float") - target).alias("gap"), curvature
        )
        next_state = derivatives.withColumns(
            {"solved": converged, "tilt": next_tilt, "low": low, "high": high}
        )
        next_state = materialize(next_state, "tilts")
        state = next_state.select(state.columns)
        if next_state.filter("NOT solved").isEmpty():
            return state
    raise ArithmeticError(
        f"The tilts did not converge in {_MAX_ITERATIONS} iterations."
    )


def _round_rates(strata: pa.Table, max_copies: int) -> pa.Table:
    """Add the ``rounded_up`` document count per size, largest first, so smaller sizes absorb the rounding error."""
    sizes, doc_counts, rates = (
        strata[name].to_numpy() for name in ("size", "documents", "rate")
    )
    eligible_counts = np.where((rates < max_copies) & (sizes > 0), doc_counts, 0)
    deficit = strata["target"][0].as_py() - (np.floor(rates) * sizes * doc_counts).sum()

    def exclusive_suffix_sums(tokens: np.ndarray) -> list[float]:
        return (tokens.sum() - np.cumsum(tokens)).tolist()

    round_up_counts = []
    suffix_totals = zip(
        exclusive_suffix_sums(rates % 1 * sizes * eligible_counts),
        exclusive_suffix_sums(sizes * eligible_counts),
    )
    for size, num_eligible, (expected_remaining, max_remaining) in zip(
        sizes.tolist(), eligible_counts.tolist(), suffix_totals
    ):
        floor_count = min(
            max(math.floor((deficit - expected_remaining) / max(size, 1)), 0),
            num_eligible,
        )
        residuals = {
            n: deficit - n * size
            for n in (floor_count, min(floor_count + 1, num_eligible))
        }
        errors = {
            n: (
                max(-residual, residual - max_remaining, 0),
                abs(residual - expected_remaining),
            )
            for n, residual in residuals.items()
        }
        round_up_counts.append(min(errors, key=errors.get))
        deficit = residuals[round_up_counts[-1]]
    return strata.append_column("rounded_up", pa.array(round_up_counts, pa.int64()))
