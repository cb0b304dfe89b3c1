"""Null and blank string handling. Only spaces are trimmed; tabs and non-breaking spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cupel.functions.columns import quote


def is_blank(name: str) -> Column:
    """Check whether a column is null, empty or contains only spaces. The result is never null."""
    return expr(f"coalesce(trim(string({quote(name)})), '') = ''")


def non_blank(name: str) -> Column:
    """Return a column as a trimmed string, with blank values converted to null."""
    return expr(f"nullif(trim(string({quote(name)})), '')")
