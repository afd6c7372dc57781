"""Conversions between timestamps, epoch seconds and strings, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonepulse.functions.numbers import as_column

MICROS_PER_SECOND = 1_000_000

_TO_SECONDS = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_OFFSET = r"(Z|[+-]\d\d(?::?\d\d)?)"

# ISO-8601 extended and basic formats. Capture groups: year, month, day, hour, minute, second, fraction and offset.
_ISO_FORMATS = (
    rf"^(\d{{4}})-(\d\d)-(\d\d)T(\d\d):(\d\d)(?::(\d\d)(?:[.,](\d+))?)?{_OFFSET}?\z",
    rf"^(\d{{4}})(\d\d)(\d\d)T(\d\d)(\d\d)(?:(\d\d)(?:[.,](\d+))?)?{_OFFSET}?\z",
)


def to_micros(seconds: float) -> int:
    """Convert seconds to microseconds, rounded to the nearest integer."""
    return round(seconds * MICROS_PER_SECOND)


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return F.unix_micros(timestamp) / MICROS_PER_SECOND


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def _nearest_micros(seconds: Column) -> Column:
    # Scale the fractional part separately; multiplying the full epoch value as a double would lose precision.
    whole_seconds = F.floor(seconds)
    return whole_seconds * MICROS_PER_SECOND + F.rint(
        (seconds - whole_seconds) * MICROS_PER_SECOND
    ).cast("long")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the nearest microsecond."""
    return F.timestamp_micros(_nearest_micros(as_column(seconds)))


def add_seconds(timestamp: Column | str, seconds: Column | float) -> Column:
    """Add the given number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + _nearest_micros(F.lit(seconds))
    )


def bucket_start(timestamp: Column | str, seconds: Column | int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket, given the bucket width in whole seconds."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds).cast("long") * MICROS_PER_SECOND)
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, with fractional seconds if nonzero."""
    since_epoch = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(timestamp)
    return (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, such as ``2025-03-03T18:00:12.36+00:00``."""
    return F.concat(
        F.replace(format_utc_timestamp(timestamp), F.lit(" "), F.lit("T")),
        F.lit("+00:00"),
    )


def parse_iso(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Invalid input yields null.

    Supports calendar dates in extended and basic (``20250303T180000Z``) format. Seconds are optional, and
    fractional seconds may use a period or a comma as the separator.
    """
    text = as_column(text)
    normalized = F.when(text.rlike(rf"{_TO_SECONDS}(\.\d+)?{_OFFSET}\z"), text)
    for pattern in _ISO_FORMATS:
        extended = F.regexp_replace(text, pattern, "$1-$2-$3T$4:$5:$6.$7$8")
        with_seconds = F.replace(extended, F.lit(":."), F.lit(":00."))
        normalized = normalized.when(
            text.rlike(pattern), F.regexp_replace(with_seconds, r"\.\d*\z", "$0Z")
        )
    return normalized.try_cast("timestamp")


def parse_iso_leniently(text: Column | str) -> Column:
    """Parse with ``parse_iso``, falling back to the ``yyyy-MM-ddTHH:mm:ss`` prefix interpreted as UTC."""
    return F.coalesce(
        parse_iso(text), parse_iso(F.regexp_extract(text, _TO_SECONDS, 0))
    )
