"""Trim, cast and lowercase a dataset's columns according to its config."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, lower, trim, when
from pyspark.sql.types import DataType, StringType

from cupel.config import DatasetConfig
from cupel.errors import ConfigError, summarize_error
from cupel.functions import parse_type, quote, tolerant_cast
from cupel.functions.casts import plain_cast, parse_formatted_time
from cupel.operators.lineage import RAW_LINE


def trim_text(df: DataFrame, leave: Collection[str] = ()) -> DataFrame:
    """Trim surrounding spaces from every string column not in ``leave``. Nulls and empty strings are preserved."""
    string_cols = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in leave
    ]
    return df.withColumns({name: trim(quote(name)) for name in string_cols})


def clean(
    df: DataFrame, config: DatasetConfig, leave: Collection[str] = ()
) -> DataFrame:
    """Trim all string columns, then apply the configured casts and lowercasing to the columns that exist.

    Columns in ``leave`` and the raw text of malformed records are left unchanged.
    """
    source_types = {
        field.name: field.dataType for field in df.schema if field.name not in leave
    }
    target_types = {
        name: parse_type(target)
        for name, target in config.type_casts.items()
        if name in source_types
    }
    lowercase_cols = [name for name in config.lowercase_columns if name in source_types]
    for name in lowercase_cols:
        if not isinstance(target_types.get(name, source_types[name]), StringType):
            raise ConfigError(
                f"Dataset '{config.name}' lower-cases '{name}', which is not text"
            )

    casts = {
        name: cast_with_config(config, name, source_types[name], target)
        for name, target in target_types.items()
    }
    try:
        typed_df = trim_text(df, [*leave, RAW_LINE]).withColumns(casts)
    except AnalysisException as error:
        raise ConfigError(
            f"Dataset '{config.name}' has an impossible cast: {summarize_error(error)}"
        ) from None
    return (
        typed_df.withColumns({name: lower(quote(name)) for name in lowercase_cols})
        if lowercase_cols
        else typed_df
    )


def cast_with_config(
    config: DatasetConfig, name: str, source_type: DataType, target_type: DataType
) -> Column:
    """Parse a string column with its configured time format, if any; otherwise cast according to ``strict_casts``."""
    if name in config.time_formats and isinstance(source_type, StringType):
        return parse_formatted_time(name, config.time_formats[name], target_type)
    return (tolerant_cast if config.strict_casts else plain_cast)(
        name, source_type, target_type
    )


def filter_parsed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns parsed from strings, blocking predicate pushdown.

    Catalyst would push a plain filter below the parsing step and parse every value twice. A generator is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )
