"""Zone analytics and request observability on PySpark.

A service handles five query types over buildings in rectangular zones. Consumers serve cached results,
retry failures, send requests that exhaust their retries to a dead-letter queue and emit one metric event per
attempt. This package computes the query results, runs that request flow, and builds reports from its events,
offsets and window aggregates.
"""

__version__ = "0.1.0"
