"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_optimizer_barrier(value: Column | str) -> Column:
    """Wrap a ``withColumn`` expression so it is evaluated once per row, regardless of downstream use.

    Spark inlines a projected expression into every filter on its column and pushes those filters down. Neither
    optimization applies to generator output.
    """
    return F.explode(F.array(value))
