"""Timestamp conversions and the four time-of-day buckets, all independent of the session time zone."""

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOURS_PER_BUCKET = 6

# Time buckets in chronological order from midnight (CLOCK_BUCKETS) and in comparison and reporting order (BUCKETS).
CLOCK_BUCKETS = ("night", "morning", "afternoon", "evening")
BUCKETS = ("morning", "afternoon", "evening", "night")
BUCKET_PAIRS = tuple(combinations(BUCKETS, 2))

# Fallback bucket for posts whose timestamp cannot be parsed.
DEFAULT_BUCKET = "evening"

MILLIS_PER_MINUTE = 60_000
MILLIS_PER_HOUR = 3_600_000


def epoch_millis(timestamp_ms: Column | str = "timestamp_ms") -> Column:
    """Parse an epoch-milliseconds string as a long, returning null unless it is 1 to 13 ASCII digits."""
    return F.regexp_extract(timestamp_ms, r"\A[0-9]{1,13}\z", 0).try_cast("long")


def millis_to_timestamp_ntz(millis: Column) -> Column:
    """Convert epoch milliseconds to TIMESTAMP_NTZ."""
    return _epoch() + millis * F.expr("INTERVAL '0.001' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from one TIMESTAMP_NTZ to another, rounded down."""
    return F.floor(_exact_seconds(start, end)).cast("long")


def epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole epoch seconds."""
    return seconds_between(_epoch(), timestamp_ntz)


def ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to TIMESTAMP, the type that watermarks require."""
    return F.timestamp_seconds(_exact_seconds(_epoch(), timestamp_ntz))


def bucket_label(hour: Column) -> Column:
    """Return the time bucket label for an hour."""
    return F.coalesce(
        F.get(F.lit(list(CLOCK_BUCKETS)), _bucket_number(hour)), F.lit(DEFAULT_BUCKET)
    )


def bucket_bit(hour: Column) -> Column:
    """Encode an hour's time bucket as one of four bits for aggregation with `bit_or`; null for a null hour."""
    return F.call_function("shiftleft", F.lit(1), _bucket_number(hour))


def bucket_flags(bitmask: Column) -> dict[str, Column]:
    """Decode a bitmask built with `bucket_bit` into one boolean column per time bucket."""
    return {
        name: F.bit_get(bitmask, F.lit(index)) == 1
        for index, name in enumerate(CLOCK_BUCKETS)
    }


def _bucket_number(hour: Column) -> Column:
    return F.floor(hour / HOURS_PER_BUCKET).cast("int")


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
