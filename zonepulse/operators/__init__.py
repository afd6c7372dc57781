"""Analytics operators: DataFrame transformations that take clocks, zones and thresholds as arguments.

Calling an operator may eagerly trigger Spark jobs to size a lookup table, detect skewed keys, or materialise
a reused result in the application's scratch space. Operators do not write anywhere else.
"""
