"""Helpers for `TIMESTAMP_NTZ` values.

Several Spark functions (`date_trunc`, `timestampdiff`, `unix_micros`) and Python datetimes convert
through the session time zone, which shifts timestamps that fall in a daylight-saving gap. These
helpers are independent of the session time zone, except when reading the current time.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, hour, lit, trim, trunc, when

from chronoshelf.functions.keys import as_column

# Sentinel end timestamp that marks a version as open.
OPEN_END_TIMESTAMP = "2999-12-31 23:59:59"

MICROS_PER_DAY = 86_400_000_000

_EPOCH = "1970-01-01 00:00:00"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def timestamp_lit(text: str | None) -> Column:
    return lit(text).cast("timestamp_ntz")


def seconds_interval(num_seconds: int) -> Column:
    return expr(f"INTERVAL {num_seconds:d} SECONDS")


def days(num_days: int) -> Column:
    return seconds_interval(num_days * 24 * 3600)


def get_current_timestamp(spark: SparkSession) -> str:
    """Return the current time as a string for jobs to reuse, as Spark re-evaluates it per action."""
    return spark.sql("SELECT CAST(localtimestamp() AS STRING)").first()[0]


def format_timestamp(value: Column | str) -> Column:
    """Format as `YYYY-MM-DD HH:MM:SS`, plus any fractional seconds without trailing zeros."""
    return as_column(value).cast("string")


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO date with an optional time, returning null for any other input.

    A plain cast would also accept year-only values, single-digit months and time zone suffixes.
    """
    trimmed = trim(text)
    return when(
        trimmed.rlike(rf"\A{_DATE_PATTERN}([ T]{_TIME_PATTERN})?\z"),
        trimmed.try_cast("timestamp_ntz"),
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return ((as_column(end) - as_column(start)).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )


def to_micros(value: Column | str) -> Column:
    return micros_between(timestamp_lit(_EPOCH), value)


def from_micros(micros: Column) -> Column:
    return timestamp_lit(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * micros


def truncate_to_day(value: Column | str) -> Column:
    return as_column(value).cast("date")


def truncate_to_month(value: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(truncate_to_day(value), "month")


def truncate_to_hour(value: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(value).cast("timestamp_ntz") + seconds_interval(3600) * hour(
        value
    )
