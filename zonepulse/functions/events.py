"""Column expressions for metric events. Each event represents one attempt, so a request can have several."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attempt outcomes: cache hit, cache miss with a computed answer, queued for retry, dead-lettered.
HIT = "hit"
MISS_OK = "miss_ok"
RETRY = "retry"
DLQ = "dlq"

UNKNOWN = "unknown"

BY_RUN = ("run_id",)


def outcome_is(*outcomes: str) -> Column:
    """Return whether the outcome exactly matches one of ``outcomes``. A null outcome yields false."""
    return F.col("outcome").isNotNull() & F.col("outcome").isin(*outcomes)


def is_success() -> Column:
    """Return whether the attempt succeeded."""
    return outcome_is(HIT, MISS_OK)


def is_failure() -> Column:
    """Return whether the attempt failed, resulting in either a retry or a dead letter."""
    return outcome_is(RETRY, DLQ)


def is_final() -> Column:
    """Return whether the outcome is terminal, meaning no retry follows."""
    return outcome_is(HIT, MISS_OK, DLQ)


def is_recovery() -> Column:
    """Return whether the request succeeded on a retry."""
    return is_success() & F.col("retried").eqNullSafe(True)


def has_id() -> Column:
    """Return whether the request ID is non-null and non-empty."""
    return F.col("id").isNotNull() & (F.col("id") != "")


def has_timestamp() -> Column:
    """Return whether the event timestamp is positive. Consumers report 0 for a missing timestamp."""
    return F.col("ts") > 0


def has_turnaround() -> Column:
    """Return whether the request creation time and attempt end time are both set and in chronological order."""
    return (F.col("created_at") > 0) & (F.col("created_at") <= F.col("ts"))


def measured_latency() -> Column:
    """Return the latency if positive, otherwise null. Only positive values are real measurements."""
    return F.when(F.col("latency_ms") > 0, F.col("latency_ms"))


def success_latency() -> Column:
    """Return the measured latency for successful attempts, otherwise null."""
    return F.when(is_success(), measured_latency())


def count_outcome(*outcomes: str) -> Column:
    """Return an aggregate expression that counts events with any of the given outcomes."""
    return F.count_if(outcome_is(*outcomes))


def coalesce_unknown(label: Column | str) -> Column:
    """Replace a null label with ``unknown``."""
    return F.coalesce(label, F.lit(UNKNOWN))
