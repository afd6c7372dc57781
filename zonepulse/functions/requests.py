"""Constants and column expressions for requests: topics, query types, defaults and cache keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topic names.
MAIN_TOPIC = "queries.main"
RETRY_TOPIC = "queries.retry"
DLQ_TOPIC = "queries.dlq"
METRICS_TOPIC = "metrics-topic"
REQUEST_TOPICS = (MAIN_TOPIC, RETRY_TOPIC, DLQ_TOPIC)

# Query type codes used in requests.
COUNT = "Q1"
AREA = "Q2"
DENSITY = "Q3"
COMPARISON = "Q4"
HISTOGRAM = "Q5"
QUERY_TYPES = (COUNT, AREA, DENSITY, COMPARISON, HISTOGRAM)

# Service and consumer defaults.
DEFAULT_BINS = 5
DEFAULT_TTL_S = 3600
DEFAULT_MAX_ATTEMPTS = 3
DEFAULT_BACKOFF_MS = 500

# Cache key template and placeholder columns for each query type.
KEY_FORMATS = {
    COUNT: ("count:%s:conf=%s", "zone_id", "confidence_min"),
    AREA: ("area:%s:conf=%s", "zone_id", "confidence_min"),
    DENSITY: ("density:%s:conf=%s", "zone_id", "confidence_min"),
    COMPARISON: (
        "compare:density:%s:%s:conf=%s",
        "zone_id",
        "zone_id_b",
        "confidence_min",
    ),
    HISTOGRAM: ("confidence_dist:%s:bins=%s", "zone_id", "bins"),
}
OTHER_KEY_FORMAT = ("unknown:%s:%s", "zone_id", "query_type")

QUERY_PARAMETERS = ("query_type", "zone_id", "confidence_min", "zone_id_b", "bins")


def on_topic(*topics: str) -> Column:
    """Return whether the message belongs to one of the given topics."""
    return F.col("topic").isin(*topics)


def query_type_is(*query_types: str) -> Column:
    """Return whether the query type exactly matches one of ``query_types``. A null query type yields false."""
    return F.col("query_type").isNotNull() & F.col("query_type").isin(*query_types)


def supported_query_type() -> Column:
    """Return the query type if the service supports it, otherwise null."""
    return F.when(query_type_is(*QUERY_TYPES), F.col("query_type"))


def effective_threshold() -> Column:
    """Return the request's confidence threshold, defaulting to 0 if null."""
    return F.coalesce("confidence_min", F.lit(0.0))


def effective_bins() -> Column:
    """Return the number of histogram buckets, defaulting to ``DEFAULT_BINS`` if null or 0."""
    return F.when(F.col("bins") != 0, F.col("bins")).otherwise(DEFAULT_BINS)


def message_key() -> Column:
    """Return the request ID as the message key, or null if the ID is null or empty."""
    return F.when(F.col("id") != "", F.col("id"))


def _format_template(template: str, *columns: str) -> Column:
    # Use concat because format_string would re-parse the template for every row.
    parts = []
    for literal, column in zip(template.split("%s"), columns):
        parts += [
            F.lit(literal),
            F.coalesce(F.col(column).cast("string"), F.lit("None")),
        ]
    return F.concat(*parts)


def request_key() -> Column:
    """Build the cache key, such as ``count:Z1:conf=0.5``. Null components are rendered as ``None``."""
    key_exprs = [
        F.when(query_type_is(query_type), _format_template(*key_format))
        for query_type, key_format in KEY_FORMATS.items()
    ]
    return F.coalesce(*key_exprs, _format_template(*OTHER_KEY_FORMAT))


def result_key() -> Column:
    """Return ``request_key`` with the threshold appended for histograms, so equal keys imply equal answers."""
    suffix = F.when(
        query_type_is(HISTOGRAM), _format_template(":conf=%s", "confidence_min")
    ).otherwise("")
    return F.concat(request_key(), suffix)
