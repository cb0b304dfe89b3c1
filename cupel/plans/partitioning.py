"""Partition a Silver table by month so that plain Parquet readers can load a single period."""

from __future__ import annotations

from collections.abc import Sequence

from cupel.config import DatasetConfig
from cupel.errors import ConfigError
from cupel.storage.lakehouse import Lakehouse
from cupel.storage.monthly import MonthlyTable


def monthly_table(
    lake: Lakehouse, config: DatasetConfig, month_column: str | None = None
) -> MonthlyTable:
    """Return the Silver table ``<name>_by_month``, partitioned by the month of the first partition column.

    That column is a timestamp, so partitioning on it directly would create one directory per row.
    """
    if not config.partition_columns:
        raise ConfigError(f"Dataset '{config.name}' has no partition_columns")
    time_column = config.partition_columns[0]
    location = lake.zone("silver") / f"{config.name}_by_month"
    return MonthlyTable(location, time_column, month_column or f"{time_column}_month")


def partition_by_month(
    lake: Lakehouse, config: DatasetConfig, months: Sequence[str] = ()
) -> MonthlyTable:
    """Copy a dataset's Silver rows into its monthly table, optionally limited to the given ``months``."""
    table = monthly_table(lake, config)
    silver_df = lake.require("silver", [config.name])[config.name]
    if dict(silver_df.dtypes).get(table.time_column) != "timestamp":
        raise ConfigError(
            f"Dataset '{config.name}' must cast its partition column '{table.time_column}' to timestamp"
        )
    table.replace(silver_df, months)
    return table
