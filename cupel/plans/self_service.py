"""Refresh any number of self-service datasets from their uploads, in one set of Spark jobs.

The datasets share three tables and are identified by ``dataset_name``. With thousands of small datasets,
the overhead of a job or directory per dataset would exceed the cost of processing the data.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    isnull,
    pmod,
    transform,
    trim,
    when,
    zeroifnull,
)

from cupel.config import DatasetConfig
from cupel.functions import any_of, desc
from cupel.operators.cleaning import clean
from cupel.operators.dedupe import keep_first_per_key
from cupel.operators.joins import lookup_join
from cupel.operators.lineage import FAILED_RULE, SOURCE_FILE, with_ingestion_metadata
from cupel.operators.skew import materialize_for_size_estimate
from cupel.operators.validation import QUALITY_COUNTS, validate_rows, quality_counts
from cupel.plans.silver import stage_outcome
from cupel.sources.uploads import cell, split_records, with_format
from cupel.storage.lakehouse import Lakehouse
from cupel.storage.parts import Part
from cupel.storage.run_log import FAILED, SUCCESS
from cupel.storage.table import Table

_RECORD_ID = ("file_id", "record_no")

# A refresh rewrites only the buckets containing its datasets. Changing the bucket count requires new tables.
DATASET_BUCKETS = 16


def refresh_from_uploads(
    lake: Lakehouse, uploads_df: DataFrame, config: DatasetConfig, run_id: str
) -> DataFrame:
    """Load and validate each dataset's latest CSV or JSON upload using a shared ``config``.

    Returns each dataset's ``file_id``, ``status`` and quality counts. If a file is missing a configured
    column, only that dataset fails: its counts are null and its existing Silver rows are preserved.
    """
    has_passed = col("status") == SUCCESS
    with lake.runs.attempt(run_id, "bronze", [config.name]):
        records_df, outcomes_df = _load(lake, uploads_df, config, run_id)
    with lake.runs.attempt(run_id, "silver", [config.name]):
        counts_df = _validate(
            lake,
            records_df,
            outcomes_df.filter(has_passed).select("dataset_name"),
            config,
            run_id,
        )
    report_df = outcomes_df.join(counts_df, "dataset_name", "left")
    return report_df.withColumns(
        {name: when(has_passed, zeroifnull(name)) for name in QUALITY_COUNTS}
    )


def _load(
    lake: Lakehouse, uploads_df: DataFrame, config: DatasetConfig, run_id: str
) -> tuple[DataFrame, DataFrame]:
    """Load each dataset's latest file into Bronze and record whether it has the configured columns."""
    supported_df = with_format(uploads_df).filter("file_format IS NOT NULL")
    latest_ids_df = keep_first_per_key(
        supported_df.drop("file_text"), ["dataset_name"], desc("uploaded_at", "file_id")
    )
    latest_df = supported_df.join(
        materialize_for_size_estimate(latest_ids_df.select("file_id")),
        "file_id",
        "left_semi",
    )
    parsed_df = split_records(
        latest_df.withColumnRenamed("file_name", SOURCE_FILE), keep_empty_files=True
    )
    bronze = lake.table("bronze", config.name)
    empty_files = lake.table("metadata", f"{config.name}_empty_files")
    records_part, empty_part = bronze.stage_split(
        with_ingestion_metadata(parsed_df, run_id), isnull("record_no"), empty_files
    )
    empty_files.replace(empty_part)

    lacks_column = any_of(
        count_if(array_contains("column_names", name)) == 0
        for name in config.checked_columns
    )
    status = when(lacks_column, FAILED).otherwise(SUCCESS).alias("status")
    file_status_df = (
        records_part.read()
        .unionByName(empty_part.read())
        .groupBy("dataset_name", "file_id")
        .agg(status)
    )
    outcomes_df = lake.store("metadata", f"{config.name}_outcomes", file_status_df)
    _replace_datasets(bronze, records_part, outcomes_df.select("dataset_name"), run_id)
    return records_part.read(), outcomes_df


def _validate(
    lake: Lakehouse,
    records_df: DataFrame,
    datasets_df: DataFrame,
    config: DatasetConfig,
    run_id: str,
) -> DataFrame:
    """Split the given datasets' records into Silver and quarantine, and return quality counts for the stored rows."""
    extracted_df = (
        lookup_join(
            records_df,
            datasets_df,
            ["dataset_name"],
            spread_by=_RECORD_ID,
            how="left_semi",
        )
        .withColumns({name: cell(name) for name in config.checked_columns})
        .withColumn("cell_values", transform("cell_values", lambda value: trim(value)))
    )
    config = replace(config, sequence_columns=_RECORD_ID)
    validated_df = validate_rows(
        clean(extracted_df, config, leave=records_df.columns),
        config,
        within=["file_id"],
    )
    valid_part, rejected_part = stage_outcome(lake, config.name, validated_df, run_id)
    _replace_datasets(
        lake.table("quarantine", config.name), rejected_part, datasets_df, run_id
    )
    _replace_datasets(
        lake.table("silver", config.name), valid_part, datasets_df, run_id
    )

    results_df = valid_part.read().selectExpr("dataset_name", f"'' AS {FAILED_RULE}")
    results_df = results_df.unionByName(
        rejected_part.read().select("dataset_name", FAILED_RULE)
    )
    return results_df.groupBy("dataset_name").agg(*quality_counts())


def _replace_datasets(
    table: Table, staged_part: Part, datasets_df: DataFrame, run_id: str
) -> None:
    """Overwrite the given datasets' rows with ``staged_part``, leaving other datasets unchanged."""

    def replace_rows(existing_df: DataFrame) -> DataFrame:
        unchanged_df = lookup_join(
            existing_df,
            datasets_df,
            ["dataset_name"],
            spread_by=_RECORD_ID,
            how="left_anti",
        )
        return staged_part.read().unionByName(unchanged_df, allowMissingColumns=True)

    table.create(staged_part.schema)
    table.rewrite_partitions(
        pmod(F.hash("dataset_name"), DATASET_BUCKETS),
        datasets_df,
        replace_rows,
        run_id=run_id,
    )
