"""DataFrame steps that several corpus operators share."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.parallel.hot_groups import HotGroups
from zonepulse.parallel.joins import join_salted
from zonepulse.workspace import new_scratch_path, scratch_scope


def salted_shuffle_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``table`` that grows with the corpus: by shuffle, with the rows' hot keys salted."""
    return join_salted(rows, table, HotGroups.find(rows, on), spread_by, how)


def repartition_for_parallelism(table: DataFrame) -> DataFrame:
    """Deal a stored table's rows to all cores, if its splits would leave at least half of them idle.

    This pays before costly work per row. A table with more splits is not moved, so the shuffle stays small.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(cores) if 2 * table.rdd.getNumPartitions() <= cores else table
    )


def pack_row_struct(rows: DataFrame, **columns: Column) -> DataFrame:
    """The caller's columns in one struct ``row``, where no working column can clash with them, and ``columns``."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()]
    )


def stored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator write its result to the shared workspace, and remove the tables it needed on the way."""

    @wraps(operator)
    def run(rows: DataFrame, *arguments: object, **options: object) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, operator.__name__.strip("_"))
        with scratch_scope(spark):
            result = operator(rows, *arguments, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run
