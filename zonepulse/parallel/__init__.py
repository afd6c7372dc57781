"""Exact per-group computations that stay parallel under data skew.

A window function over a run, an exact percentile or a sequential scan of a cache key's requests would put the
whole group into one task. These utilities detect hot groups that are too large for a single task and split them
into chunks whose partial results merge to the same result. All other groups use the standard Spark plan.
"""
