"""Shared column expressions for the operators: tolerant casts, blank checks, keys and UTC date parts."""

from cupel.functions.calendar import date_key, utc_date, utc_month, utc_month_no
from cupel.functions.casts import (
    MONEY,
    MONEY_TOTAL,
    parse_type,
    read_decimal,
    read_integer,
    read_time,
    tolerant_cast,
)
from cupel.functions.columns import any_of, column, constant, has_null, quote, quoted
from cupel.functions.keys import checksum, surrogate_key
from cupel.functions.sorting import SortKey, asc, desc, hashed_first, window_over
from cupel.functions.text import is_blank, non_blank

__all__ = [
    "MONEY",
    "MONEY_TOTAL",
    "SortKey",
    "any_of",
    "asc",
    "checksum",
    "column",
    "constant",
    "date_key",
    "desc",
    "has_null",
    "hashed_first",
    "is_blank",
    "non_blank",
    "parse_type",
    "quote",
    "quoted",
    "read_decimal",
    "read_integer",
    "read_time",
    "surrogate_key",
    "tolerant_cast",
    "utc_date",
    "utc_month",
    "utc_month_no",
    "window_over",
]
