"""Lineage columns that record the source and ingestion time of each stored row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, isnotnull, lit, when

from cupel.functions import column

INGESTED_AT = "ingestion_timestamp"
SOURCE_FILE = "source_file"
RUN_ID = "pipeline_run_id"
ARRIVAL_NO = "arrival_no"
VALIDATED_AT = "validation_timestamp"
# Raw text of a CSV or JSON record that failed to parse. Null for all other records.
RAW_LINE = "raw_line"
FAILED_RULE = "failed_rule"
RESERVED_COLUMNS = (
    INGESTED_AT,
    SOURCE_FILE,
    RUN_ID,
    ARRIVAL_NO,
    VALIDATED_AT,
    RAW_LINE,
    FAILED_RULE,
)


def with_source_file(df: DataFrame) -> DataFrame:
    """Add each row's source file path. ``df`` must come directly from a file reader."""
    return df.withColumn(SOURCE_FILE, col("_metadata.file_path"))


def with_ingestion_metadata(df: DataFrame, run_id: str) -> DataFrame:
    """Add the ingestion timestamp and pipeline run ID."""
    return df.withColumns({INGESTED_AT: current_timestamp(), RUN_ID: lit(run_id)})


def is_malformed(columns: Iterable[str]) -> Column:
    """Return a predicate for records that failed to parse, given the DataFrame's ``columns``."""
    return isnotnull(RAW_LINE) if RAW_LINE in columns else lit(False)


def nullify_malformed(df: DataFrame, columns: Iterable[str | None]) -> DataFrame:
    """Set ``columns`` to null in malformed records, so corrupt values cannot match a key or advance a watermark."""
    is_well_formed = ~is_malformed(df.columns)
    return df.withColumns(
        {
            name: when(is_well_formed, column(name))
            for name in columns
            if name in df.columns
        }
    )
