"""Event time parsing and date/time helpers, always in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numbers import floor_to_multiple

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Accepted ISO 8601 components. Spark's built-in cast also accepts year-only and time-only strings and zone names.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_SECOND_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_event_time(text: Column | str) -> Column:
    """Parse an ISO 8601 string to a timestamp, or null if invalid. The zone defaults to UTC, the time to midnight."""
    text = F.trim(text)

    def matches_format(*patterns: str) -> Column:
        return text.rlike(r"\A" + "".join(patterns) + r"\z")

    normalized = (
        F.when(
            matches_format(_DATE_PATTERN, _HOUR_MINUTE_PATTERN, _SECOND_PATTERN),
            F.concat(text, F.lit("Z")),
        )
        .when(
            matches_format(
                _DATE_PATTERN, _HOUR_MINUTE_PATTERN, _SECOND_PATTERN, _TIMEZONE_PATTERN
            ),
            text,
        )
        .when(
            matches_format(_DATE_PATTERN, _HOUR_MINUTE_PATTERN),
            F.concat(text, F.lit(":00Z")),
        )
        .when(
            matches_format(_DATE_PATTERN, _HOUR_MINUTE_PATTERN, _TIMEZONE_PATTERN),
            F.regexp_replace(text, _HOUR_MINUTE_PATTERN, "$0:00"),
        )
        .when(matches_format(_DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the timestamp's hour of day in UTC (0-23)."""
    return (
        F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its epoch-aligned window of ``period_seconds``."""
    return F.timestamp_seconds(
        floor_to_multiple(F.unix_seconds(timestamp), period_seconds)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact, signed number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)
