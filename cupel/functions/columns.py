"""Helpers for referencing columns whose names come from user configs or source files."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, isnull, lit


def quote(name: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def quoted(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote(name) for name in names]


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quote(name))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def has_null(names: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(isnull(quote(name)) for name in names)


def constant(values: list, data_type: str) -> Column:
    """Build a typed array literal from JSON, avoiding the JVM call that ``F.lit`` makes per element."""
    return from_json(lit(json.dumps(values)), data_type, {"mode": "FAILFAST"})
