"""Detect hot (skewed) groups that are too large for one task and range-partition them into ordered slices."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from zonepulse.functions.barriers import with_optimizer_barrier
from zonepulse.session import get_shuffle_partitions

HOT_ROWS_SETTING = "spark.zonepulse.hotGroupRows"
DEFAULT_HOT_ROWS = 50_000

SLICE = "_slice"

_SLICES_PER_PARTITION = 8
_SAMPLES_AT_THRESHOLD = 500
_SAMPLES_PER_SLICE = 32


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return ``spark.zonepulse.hotGroupRows``, the number of rows per group that one task can comfortably handle."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def _group_hash(by: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *by)


@dataclass(frozen=True)
class HotGroups:
    """The largest groups of a DataFrame, identified by key hash. Falsy if there are none.

    The selection only affects how work is distributed: every row is processed, and results are the same,
    whichever groups are treated as hot. It can therefore be estimated from any DataFrame with a similar key
    distribution, such as the input of an expensive step.
    """

    by: tuple[str, ...]
    fingerprints: tuple[int, ...]
    rows: int
    pieces: int

    @classmethod
    def find(
        cls, df: DataFrame, by: Sequence[str], max_rows: float = math.inf
    ) -> "HotGroups":
        """Estimate group sizes by sampling the key columns, and return the groups that would cause straggler tasks.

        A hot group has more rows than the session's ``spark.zonepulse.hotGroupRows``, and more than an eighth
        of an average shuffle partition. There are thus at most eight per partition, regardless of input size.
        The scan is skipped if ``max_rows``, a known upper bound on the row count, rules out any hot group.
        """
        spark = df.sparkSession
        threshold = get_hot_group_threshold(spark)
        if max_rows <= threshold:
            return cls.none(by)
        max_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
        # Sample enough rows to estimate the size of a group at the threshold to within a few per cent.
        fraction = min(1.0, _SAMPLES_AT_THRESHOLD / threshold)
        sampled = df.select(_group_hash(by).alias("key")).sample(fraction, seed=0)
        group_sizes = sampled.rollup("key").agg((F.count("*") / fraction).alias("size"))
        large_groups = dict(
            group_sizes.filter(F.col("size") > threshold)
            .orderBy(F.desc("size"))
            .take(max_slices + 1)
        )
        total_rows = large_groups.pop(None, 0)
        hot_sizes = {
            key: size
            for key, size in large_groups.items()
            if size > total_rows / max_slices
        }
        hot_row_count = math.ceil(sum(hot_sizes.values()))
        return cls(
            tuple(by),
            tuple(hot_sizes),
            hot_row_count,
            min(max_slices, math.ceil(hot_row_count / threshold)),
        )

    @classmethod
    def none(cls, by: Sequence[str]) -> "HotGroups":
        """Return an empty instance, for a DataFrame already known to be small enough."""
        return cls(tuple(by), (), 0, 0)

    def __bool__(self) -> bool:
        return bool(self.fingerprints)

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows in a hot group."""
        return _group_hash(self.by).isin(*self.fingerprints) if self else F.lit(False)

    def slice(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add ``_slice``, an index below ``pieces`` that is non-decreasing in ``order`` and 0 outside hot groups.

        As in range partitioning, the boundaries come from a sample of bounded size, so slices are roughly
        balanced for any value distribution. The boundaries are literals in the plan, so a retried task
        assigns every row to the same slice.
        """
        if not self:
            return df.withColumn(SLICE, F.lit(0))
        sliced = df.withColumns(
            {"_place": F.when(self.holds_row(), F.struct(*order)), SLICE: F.lit(0)}
        )
        boundaries = self._cut_points(sliced.select("_place"))
        # Binary search over the boundaries, with one projection per bit of the slice index.
        for bit in reversed(range((self.pieces - 1).bit_length())):
            candidate_slice = F.col(SLICE) + (1 << bit)
            reaches_boundary = F.col("_place") >= F.get(boundaries, candidate_slice - 1)
            sliced = sliced.withColumn(
                SLICE, F.when(reaches_boundary, candidate_slice).otherwise(F.col(SLICE))
            )
        return sliced.withColumn(SLICE, with_optimizer_barrier(SLICE)).drop("_place")

    def hand_on(self, summaries: DataFrame, slice_window: WindowSpec) -> DataFrame:
        """Propagate each slice's summary to the following slices, up to and including the next one with a summary."""
        with_next_slice = summaries.withColumn(
            "_next", F.lead(SLICE, 1, self.pieces).over(slice_window)
        )
        return with_next_slice.withColumn(
            SLICE, F.explode(F.sequence(F.col(SLICE) + 1, "_next"))
        ).drop("_next")

    def _cut_points(self, sort_keys: DataFrame) -> Column:
        fraction = min(1.0, _SAMPLES_PER_SLICE * self.pieces / self.rows)
        sampled = sort_keys.sample(fraction, seed=1).agg(
            F.sort_array(F.collect_list("_place")).alias("drawn")
        )
        slice_numbers = F.sequence(F.lit(1), F.lit(self.pieces))
        quantiles = F.transform(
            slice_numbers,
            lambda n: F.get("drawn", (n / self.pieces * F.size("drawn")).cast("int")),
        )
        boundaries_json = sampled.select(F.to_json(F.array_compact(quantiles))).first()[
            0
        ]
        return F.from_json(
            F.lit(boundaries_json), ArrayType(sort_keys.schema["_place"].dataType)
        )
