"""Helpers to build document row keys, avoid column name collisions and join results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from cupel.functions import quoted
from cupel.operators.skew import is_broadcastable

# Ids may be null or duplicated, so rows use a composite key of the id and a hash of the text.
ROW_KEY = ("doc_id", "text_hash")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key_columns() -> list[Column]:
    """Return the column expressions for ``ROW_KEY``."""
    return [doc_id(), xxhash64(text_or_empty()).alias("text_hash")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def allows_repeated_names[**Arguments, Result](
    operator: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate an operator to accept DataFrames with duplicate column names, such as the output of a join.

    The operator reads or overwrites the first occurrence. The others are temporarily renamed and pass through.
    """

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        original_names: dict[str, str] = {}

        def rename_duplicates(arg: Any) -> Any:
            if not isinstance(arg, DataFrame):
                return arg
            names, seen = list(arg.columns), set()
            for position, name in enumerate(arg.columns):
                if name.lower() in seen:
                    names[position] = unique_column_name(arg, f"repeated_{position}")
                    original_names[names[position]] = name
                seen.add(name.lower())
            return arg if names == arg.columns else arg.toDF(*names)

        result = operator(
            *map(rename_duplicates, args),
            **{name: rename_duplicates(value) for name, value in kwargs.items()},
        )
        if original_names and isinstance(result, DataFrame):
            return result.toDF(
                *(original_names.get(name, name) for name in result.columns)
            )
        return result

    return wrapper


def apply_with_temp_columns(
    docs: DataFrame,
    temp_names: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transform that adds the columns in ``temp_names``, and return only the original columns of ``docs``.

    Input columns that collide with ``temp_names`` are temporarily renamed to preserve their values.
    """
    aliases = [
        (
            unique_column_name(docs, f"own_{name.lower()}")
            if name.lower() in temp_names
            else name
        )
        for name in docs.columns
    ]
    return transform(docs.toDF(*aliases)).select(quoted(aliases)).toDF(*docs.columns)


def join_aggregated_findings(
    docs: DataFrame, findings: DataFrame, agg_expr: Column, output_column: str
) -> DataFrame:
    """Aggregate ``findings`` by ``ROW_KEY`` and left join the result as ``output_column``, null for unmatched rows.

    If ``findings`` is small enough to broadcast, the documents are not shuffled. Otherwise they are shuffled once.
    """
    join_keys = [unique_column_name(docs, f"found_{key}") for key in ROW_KEY]
    aggregated = (
        findings.groupBy(*ROW_KEY).agg(agg_expr).toDF(*join_keys, output_column)
    )
    join_condition = [
        doc_key.eqNullSafe(col(key))
        for doc_key, key in zip(row_key_columns(), join_keys, strict=True)
    ]
    return docs.join(
        broadcast(aggregated) if is_broadcastable(findings) else aggregated,
        join_condition,
        "left",
    ).drop(*join_keys)
