"""Extract UTC date parts from timestamps, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    day,
    floor,
    month,
    substring_index,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the UTC month as ``yyyy-MM``."""
    return substring_index(utc_date(instant).cast("string"), "-", 2)


def utc_month_no(instant: Column | str) -> Column:
    """Return the UTC month as a sequential index (``year * 12 + month``)."""
    date = utc_date(instant)
    return year(date) * 12 + month(date)


def date_key(date: Column | str) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return year(date) * 10_000 + month(date) * 100 + day(date)
