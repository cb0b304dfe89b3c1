"""Onboard a new source by previewing its records and generating a runnable dataset config."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from cupel.config import Source, load_configs
from cupel.errors import MissingDataError
from cupel.operators.inference import draft_configs
from cupel.operators.lineage import ARRIVAL_NO, RAW_LINE, SOURCE_FILE
from cupel.operators.profiling import to_cell_arrays, preview
from cupel.sources.files import with_arrival_no, read_records, read_source


def preview_source(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first records of a source in ingestion order."""
    records_df = with_arrival_no(read_records(spark, source), [source]).drop(
        SOURCE_FILE, RAW_LINE
    )
    return preview({"source": records_df}, ARRIVAL_NO).drop(ARRIVAL_NO)


def draft_source_config(
    spark: SparkSession,
    name: str,
    source: Source,
    primary_key: Sequence[str] | None = None,
    required_columns: Sequence[str] | None = None,
) -> dict[str, Any]:
    """Infer a draft config document for the dataset ``name`` from all of its source records.

    If provided, ``primary_key`` and ``required_columns`` override the inferred values.
    """
    source_df = read_source(spark, source)
    upload_metadata = {
        "dataset_name": name,
        "file_name": source.path,
        "file_format": source.format,
        "file_id": 0,
    }
    records_df = source_df.select(
        *to_cell_arrays(source_df.columns),
        *(lit(value).alias(field) for field, value in upload_metadata.items()),
        current_timestamp().alias("uploaded_at"),
        lit(False).alias("is_bad"),
    )
    draft = draft_configs(records_df).first()
    if draft is None:
        raise MissingDataError(f"{source.path} holds no records to draft a config from")

    document = json.loads(draft.config)
    if primary_key is not None:
        document["primary_key"], document["deduplication"]["columns"] = list(
            primary_key
        ), list(primary_key)
    if required_columns is not None:
        document["required_columns"] = list(required_columns)
    config = load_configs(document)[name]
    config.check_columns(source_df.columns, config.checked_columns)
    return document
