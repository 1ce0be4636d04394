"""Date and time parsing for feeds and statement headers, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    timestamp_add,
    timestamp_diff,
    trim,
    try_to_date,
    try_to_timestamp,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1)

# Matches a feed timestamp such as "Tue, 03 Mar 2026 23:30:00 -0500", up to the time zone. The weekday is optional.
_FEED_DATETIME_PATTERN = (
    r"(?i)^ *(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), )?\d\d? [a-z]{3} \d{4} \d\d:\d\d:\d\d "
)
_FEED_TIME_FORMAT = "d MMM yyyy HH:mm:ss Z"

# Matches a statement header that starts with a date, such as "Dec 27, 2025 (Q4)".
_HEADER_DATE_PATTERN = r"^\s*([A-Za-z]{3} \d\d?, \d{4})\s*(?:\(|\z)"
_HEADER_DATE_FORMAT = "MMM d, yyyy"


def time_literal(value: datetime | date | int) -> Column:
    """Create a literal, using ``timestamp_ntz`` for a ``datetime``; ``F.lit`` would apply the system time zone."""
    if isinstance(value, datetime):
        return lit(value.isoformat()).cast("timestamp_ntz")
    return lit(value)


def to_utc(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), time_literal(EPOCH))


def parse_feed_timestamp(text: Column) -> Column:
    """Parse an RFC 822 feed timestamp to UTC, returning null for other formats and invalid timestamps."""
    without_weekday = trim(substring_index(text, ",", -1))
    with_offset = when(
        text.rlike(_FEED_DATETIME_PATTERN + r"[+-]\d{4} *\z"), without_weekday
    ).when(
        text.rlike(_FEED_DATETIME_PATTERN + r"GMT *\z"),
        regexp_replace(without_weekday, "(?i)GMT", "+0000"),
    )
    return to_utc(try_to_timestamp(with_offset, lit(_FEED_TIME_FORMAT)))


def extract_period_year(header: Column | str) -> Column:
    """Extract the first four consecutive digits of a statement header as a year, or null if there is no match."""
    return regexp_extract(header, r"\d{4}", 0).try_cast("int")


def fiscal_year(header: Column, fallback_year: Column) -> Column:
    """Return the header's trailing year, or ``fallback_year`` if it has none: "FY 2024-2025" maps to 2025."""
    suffix = substring(header, -4, 4)
    return when(suffix.rlike(r"\d{4}"), suffix.cast("int")).otherwise(fallback_year)


def period_end(header: Column, year: Column) -> Column:
    """Parse the header's leading date, falling back to December 31 of the fiscal ``year``."""
    parsed_date = try_to_date(
        regexp_extract(header, _HEADER_DATE_PATTERN, 1), _HEADER_DATE_FORMAT
    )
    # The cheap comma check skips parsing annual headers, since a failed parse costs far more than a successful one.
    return coalesce(
        when(header.contains(","), parsed_date), make_date(year, lit(12), lit(31))
    )


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day partition columns, returning null if it is invalid."""
    return concat(year, lit("-"), month, lit("-"), day).try_cast("date")


def fetch_date() -> Column:
    """Return the UTC date of a raw row's ``fetched_at``."""
    return col("fetched_at").cast("date")


def window_start(timestamp: Column, hours: int) -> Column:
    """Floor a ``timestamp_ntz`` to the start of its tumbling window of ``hours``. Windows restart at midnight."""
    hour = F.hour(timestamp)
    return timestamp_add(
        "HOUR", hour - hour % hours, timestamp.cast("date").cast("timestamp_ntz")
    )


def to_epoch_minutes(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole minutes since the Unix epoch."""
    return timestamp_diff("MINUTE", time_literal(EPOCH), timestamp)
