"""Date and week expressions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7
_SECONDS_PER_DAY = 86_400


def parse_day(text: Column) -> Column:
    """Parse exactly eight digits as a ``yyyyMMdd`` date, returning null for invalid input."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"^(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def week_start(day: Column | str) -> Column:
    """Return the Thursday on or before a date. Weeks are aligned to 1970-01-01, like Spark's time windows."""
    return F.date_sub(day, F.pmod(F.unix_date(day), F.lit(DAYS_PER_WEEK)))


def week_label(start: Column | str) -> Column:
    """A week's first day and exclusive end, such as ``2024_1_4/2024_1_11``."""
    bounds = (start, F.date_add(start, DAYS_PER_WEEK))
    return F.concat_ws(
        "/",
        *(F.concat_ws("_", F.year(day), F.month(day), F.day(day)) for day in bounds),
    )


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC, for use in windows and watermarks."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * _SECONDS_PER_DAY)


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
