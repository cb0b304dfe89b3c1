"""Casts for dirty string data. Unparseable values become null, regardless of the session's ANSI mode or time zone.

Spark's built-in casts are lenient: ``'2024-1-5 9:3'`` parses as a timestamp and ``'2024'`` as January 1.
:func:`plain_cast` is equally lenient. :func:`tolerant_cast` accepts only ISO timestamps and plain numbers, for sources
that guarantee those formats.
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    trim,
    try_to_date,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)

from cupel.errors import ConfigError
from cupel.functions.columns import column, quote

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*|\.\d+)"
_LOCAL_TIME_PATTERN = DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_EXPONENT_PATTERN = r"(?:[eE][+-]?\d{1,3})?"


def read_time(name: str) -> Column:
    """Parse an ISO 8601 date or datetime column as a timestamp. Values without an offset are treated as UTC."""
    quoted_name = quote(name)
    # Parsing a time zone per value is slow. In a UTC session, the optimizer removes it through constant folding.
    utc_expr = f"if(current_timezone() IN ('UTC', 'Etc/UTC'), {quoted_name}, concat({quoted_name}, 'Z'))"
    return expr(rf"""CASE
        WHEN {quoted_name} RLIKE r'^\s*{_LOCAL_TIME_PATTERN}\s*\z'
            THEN try_cast({utc_expr} AS timestamp_ltz)
        WHEN {quoted_name} RLIKE r'^\s*{_LOCAL_TIME_PATTERN}{_OFFSET_PATTERN}\s*\z'
            THEN try_cast({quoted_name} AS timestamp_ltz)
        WHEN {quoted_name} RLIKE r'^\s*{DATE_PATTERN}\s*\z'
            THEN timestamp_seconds(86400L * unix_date(try_cast({quoted_name} AS date)))
    END""")


def read_decimal(
    name: str, target: str = MONEY, allow_exponent: bool = False
) -> Column:
    """Parse digits with an optional sign and decimal point as a decimal, rounding half away from zero."""
    quoted_name = quote(name)
    pattern = NUMBER_PATTERN + (_EXPONENT_PATTERN if allow_exponent else "")
    return expr(
        rf"CASE WHEN {quoted_name} RLIKE r'^\s*{pattern}\s*\z' THEN try_cast({quoted_name} AS {target}) END"
    )


def read_integer(name: str, target: str = "int") -> Column:
    """Parse a column as an integer, truncating any fraction: ``'2.9'`` becomes 2 and ``'-.5'`` becomes 0."""
    quoted_name = quote(name)
    return expr(rf"""CASE
        WHEN {quoted_name} RLIKE r'^\s*[+-]?\d++\.?\d*\s*\z' THEN try_cast(substring_index({quoted_name}, '.', 1) AS {target})
        WHEN {quoted_name} RLIKE r'^\s*[+-]?\.\d+\s*\z' THEN cast(0 AS {target})
    END""")


def tolerant_cast(name: str, source: DataType, target: DataType) -> Column:
    """Cast a column between any two compatible types, returning null for values that cannot be converted."""
    if source == target:
        return column(name)
    if isinstance(source, StringType):
        if isinstance(target, TimestampType):
            return read_time(name)
        if isinstance(target, DecimalType):
            return read_decimal(name, target.simpleString())
        if isinstance(target, IntegralType):
            return read_integer(name, target.simpleString())
    return column(name).try_cast(target)


def plain_cast(name: str, source: DataType, target: DataType) -> Column:
    """Cast like Spark's ``try_cast``, but default timestamps to UTC and truncate fractions when parsing integers.

    A time without a date becomes null instead of defaulting to the current date.
    """
    if not isinstance(source, StringType) or isinstance(target, IntegralType):
        return tolerant_cast(name, source, target)
    if not isinstance(target, TimestampType):
        return column(name).try_cast(target)
    local_ts = column(name).try_cast("timestamp_ntz")
    has_timezone = column(name).rlike(r":[\d.]+\s*[A-Za-z+-]")
    utc_text = concat(local_ts.cast("string"), lit("Z"))
    return (
        when(has_timezone & local_ts.isNotNull(), column(name))
        .otherwise(utc_text)
        .try_cast(target)
    )


def parse_formatted_time(name: str, pattern: str, target: DataType) -> Column:
    """Parse a date or timestamp using a Spark datetime pattern. Timestamps are UTC unless the pattern has a zone."""
    text = trim(column(name))
    if isinstance(target, DateType):
        return try_to_date(text, pattern)
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        text = concat(text, lit(" Z"))
        pattern = f"{pattern} X"
    return try_to_timestamp(text, lit(pattern))


@cache
def parse_type(name: str) -> DataType:
    """The Spark type that a config spells as ``integer``, ``decimal(12,2)`` and so on."""
    try:
        return DataType.fromDDL(name)
    except PySparkException as error:
        raise ConfigError(f"'{name}' is not a Spark SQL type") from error
