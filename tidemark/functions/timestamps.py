"""Time conversions used when projecting change records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 date-time: date, 'T', time, optional 1-9 digit fraction, then 'Z' or a
# numeric offset.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})\z"

# The zero instant that a parser without a null value writes for "no time".
ZERO_INSTANT = "0001-01-01T00:00:00Z"


def start_of(time: Column, seconds: int) -> Column:
    """The start of the period of so many seconds that a time lies in, counted from the epoch in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / seconds) * seconds)


def utc_day(seconds: Column) -> Column:
    """The UTC date of an epoch second, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))


def rfc3339_to_timestamp(text: Column) -> Column:
    """Parse RFC 3339 text to a UTC timestamp, leniently: anything else is NULL.

    Calendar dates are checked (February 30 is NULL), fraction digits beyond
    microseconds are truncated, and the offset is applied. Text denoting
    0001-01-01T00:00:00Z is NULL too, as that instant means "unset". The local time is
    cast as if it were UTC and the offset taken off after that, as a cast knows no offsets
    beyond 18 hours.
    """
    in_utc = text.endswith("Z")
    local = F.when(in_utc, text).otherwise(F.concat(F.substring(text, F.lit(1), F.length(text) - 6), F.lit("Z"))).try_cast("timestamp")
    off_h, off_m = F.substring(text, -5, 2).try_cast("long"), F.substring(text, -2, 2).try_cast("long")
    sign = F.when(F.substring(text, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_micros = sign * (off_h * 3600 + off_m * 60) * F.lit(1_000_000).cast("long")
    utc = F.when(in_utc, local).when((off_h < 24) & (off_m < 60), F.timestamp_micros(F.unix_micros(local) - offset_micros))
    return F.when(text.rlike(RFC3339_PATTERN), F.nullif(utc, F.lit(ZERO_INSTANT).cast("timestamp")))


def rfc3339_text(time: Column) -> Column:
    """A time as RFC 3339 text in UTC, whatever the session's zone; the fraction has no trailing zeros."""
    seconds, micros = F.unix_seconds(time), F.pmod(F.unix_micros(time), F.lit(1_000_000))
    of_day = F.pmod(seconds, F.lit(86_400))
    clock = F.format_string("%02d:%02d:%02d", F.floor(of_day / 3600), F.floor(of_day / 60) % 60, of_day % 60)
    fraction = F.when(micros == 0, "").otherwise(F.concat(F.lit("."), F.rtrim(F.lpad(micros.cast("string"), 6, "0"), F.lit("0"))))
    return F.concat(utc_day(seconds).cast("string"), F.lit("T"), clock, fraction, F.lit("Z"))


def cluster_time_to_timestamp(seconds: Column) -> Column:
    """Change timestamp from cluster time seconds; a missing time is the epoch."""
    return F.timestamp_seconds(F.coalesce(seconds, F.lit(0)).try_cast("long"))
