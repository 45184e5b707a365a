"""Time expressions. All work in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    rpad,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    upper,
    when,
)

from moodmill.functions.columns import floor_to_multiple

MICROS = 1_000_000
HOUR_S = 3600
DAY_S = 86400

RFC3339_PATTERN = r"\A\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(?:\.\d+)?(?:[Zz]|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


def parse_rfc3339(text: Column) -> Column:
    """The instant that an RFC 3339 string names; null for any other text and for impossible dates.

    A cast knows neither leap seconds nor offsets beyond 18 hours. Where it fails, a leap second becomes the last
    microsecond of its minute, and the offset is subtracted by hand.
    """
    usual = upper(text).try_cast("timestamp")
    spelled = regexp_replace(
        regexp_replace(upper(text), "Z", "+00:00"), r":60(\.\d+)?(?=[+-])", ":59.999999"
    )
    wall_clock = concat(left(spelled, length(spelled) - 6), lit("Z")).try_cast(
        "timestamp"
    )
    sign = when(substring(spelled, -6, 1) == "-", -1).otherwise(1)
    hours, minutes = (
        substring(spelled, place, 2).try_cast("long") for place in (-5, -2)
    )
    rare = timestamp_micros(
        unix_micros(wall_clock) - sign * (hours * HOUR_S + minutes * 60) * MICROS
    )
    return when(text.rlike(RFC3339_PATTERN), coalesce(usual, rare))


def format_rfc3339(ts: Column) -> Column:
    """Write an instant as ``2025-03-29T04:05:06.000700+00:00``, leaving a zero fraction off."""
    wall_clock = timestamp_add(
        "MICROSECOND", unix_micros(ts), lit("1970-01-01").cast("timestamp_ntz")
    )
    # A cast keeps clear of the session's zone, which date_format does not, but it trims the fraction's zeros.
    text = replace(wall_clock.cast("string"), lit(" "), lit("T"))
    return concat(
        when(text.contains("."), rpad(text, 26, "0")).otherwise(text), lit("+00:00")
    )


def utc_date(ts: Column) -> Column:
    return date_from_unix_date(floor(unix_seconds(ts) / DAY_S).cast("int"))


def floor_time(ts: Column, seconds: int) -> Column:
    """The latest multiple of ``seconds`` since the epoch that is not after ``ts``."""
    return timestamp_micros(floor_to_multiple(unix_micros(ts), seconds * MICROS))


def seconds_between(start: Column, end: Column) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS
