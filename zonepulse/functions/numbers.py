"""Column expressions for safe arithmetic, number parsing and histogram bucketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 if either is null or ``denominator`` is 0."""
    return coalesce_zero(F.try_divide(numerator, denominator))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Return the ratio of two counts rounded half up, or 0 if ``denominator`` is 0.

    Uses integer division so floating-point error cannot change how exact ties are rounded.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    scale = 10**decimals
    scaled_ratio = F.call_function(
        "div", numerator * (2 * scale) + denominator, denominator * 2
    )
    return F.when(denominator > 0, scaled_ratio / float(scale)).otherwise(0.0)


def integer_divide(value: Column | str, divisor: int) -> Column:
    """Return the integer part of ``value / divisor`` without floating-point rounding error."""
    return F.call_function("div", as_column(value), F.lit(divisor))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass any lower-bound check."""
    return F.when(~F.isnan(value), as_column(value))


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. ``NaN``, ``Infinity``, ``1d`` and other text yield null."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def bucket_edge(bucket: Column, num_bins: Column) -> Column:
    """Return a bucket's lower edge in an equal-width histogram on [0, 1], or 1 past the last bucket."""
    return F.when(bucket < num_bins, bucket * (1.0 / num_bins)).otherwise(1.0)


def histogram_bucket(value: Column, num_bins: Column) -> Column:
    """Return the zero-based bucket index for a value in [0, 1]. The last bucket includes 1.

    ``value * num_bins`` can be off by one bucket because edges are doubles (3 * 0.1 > 0.3), so the estimate
    is checked against its lower and upper edges.
    """
    estimated_bucket = F.floor(value * num_bins).cast("int")
    too_high = (value < bucket_edge(estimated_bucket, num_bins)).cast("int")
    too_low = (value >= bucket_edge(estimated_bucket + 1, num_bins)).cast("int")
    return F.least(estimated_bucket - too_high + too_low, num_bins - 1)
