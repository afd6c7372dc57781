"""Per-key windows and deduplication to the latest row of each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def window_by_key(key: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``key``.

    Spark's sort is only fast when the leading column has high cardinality. Composite keys start with the run,
    which many rows share, so a hash of the full key is prepended.
    """
    return (
        Window.partitionBy(F.xxhash64(*key), *key)
        if len(key) > 1
        else Window.partitionBy(*key)
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``version`` for each key; null versions rank lowest.

    Spark also applies the one-row limit before the shuffle, so a key with many versions does not cause skew.
    """
    latest_first = window_by_key(key).orderBy(*map(F.desc, version))
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )
