"""Streaming loads for any dataset: upsert, validation and deduplication.

Streaming and batch runs assign the same lineage and row identity, so either can continue loading the other's tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from cupel.config import DatasetConfig
from cupel.errors import ConfigError
from cupel.functions import desc, has_null, quoted
from cupel.operators.cleaning import clean, trim_text
from cupel.operators.joins import lookup_join, prefilter_by_batch_keys
from cupel.operators.lineage import (
    ARRIVAL_NO,
    SOURCE_FILE,
    nullify_malformed,
    with_ingestion_metadata,
)
from cupel.operators.merge import UpsertByPriority
from cupel.operators.schemas import union_all
from cupel.operators.validation import is_dedup_candidate, validate_rows
from cupel.plans.bronze import NEXT_ARRIVAL_NO, OTHER_CHANGE
from cupel.plans.maintained import CurrentStateTable
from cupel.plans.silver import stage_outcome
from cupel.storage.lakehouse import Lakehouse
from cupel.storage.scratch import materialize
from cupel.storage.table import Table
from cupel.streaming.inbox import (
    FileStreamSource,
    first_arrivals,
    split_off_known_keys,
    parse_stream_id,
    with_known_keys,
)


def latest_arrivals(lake: Lakehouse, config: DatasetConfig) -> CurrentStateTable:
    """Return the Bronze table holding the latest streamed row per key, according to ``config.sequence_columns``.

    Malformed records and rows with a null in their key go to the quarantine table ``<name>_without_key``.
    """
    _check_sequence(config)
    return CurrentStateTable(
        table=lake.table("bronze", config.name),
        rejects=lake.table("quarantine", f"{config.name}_without_key"),
        rule=UpsertByPriority(config.primary_key, desc(*config.sequence_columns)),
        is_rejected=has_null(config.primary_key),
    )


def start_upsert(
    lake: Lakehouse, inbox: FileStreamSource, config: DatasetConfig, run_id: str
) -> StreamingQuery:
    """Upsert raw rows with lineage columns into :func:`latest_arrivals`. Rows may arrive out of order."""
    target = latest_arrivals(lake, config)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        df, notes = _materialize_with_ingest_metadata(
            nullify_malformed(batch_df, config.primary_key),
            run_id,
            after=[target.table],
        )
        target.apply(df, label, **notes, **{OTHER_CHANGE: label})

    return inbox.start(
        lake, f"upsert_{config.name}", upsert_batch, with_source_file=True
    )


def start_validation(
    lake: Lakehouse, inbox: FileStreamSource, config: DatasetConfig, run_id: str
) -> StreamingQuery:
    """Validate incoming rows and append them to Silver or quarantine. A key seen in any earlier batch is a duplicate.

    Keys from this stream are looked up in its state store. Rows from other writers also count as previously seen,
    and their source files are skipped.
    """
    _check_sequence(config)
    if config.deduplication.keep != "first" or config.dedupes_values:
        raise ConfigError(
            f"A stream can only keep the first row of each key of '{config.name}'; it takes none back"
        )
    bronze, silver, quarantine = (
        lake.table(zone, config.name) for zone in ("bronze", "silver", "quarantine")
    )
    key = config.primary_key

    def prepare(stream: DataFrame) -> DataFrame:
        cleaned_df = clean(stream, config)
        config.check_columns(cleaned_df.columns, config.checked_columns)
        return (
            with_known_keys(
                cleaned_df, key, is_dedup_candidate(cleaned_df.schema, config)
            )
            if key
            else cleaned_df
        )

    def validate_and_append(batch_df: DataFrame, label: str) -> None:
        df, notes = _materialize_with_ingest_metadata(
            batch_df, run_id, after=[bronze, silver]
        )
        df, known_keys = split_off_known_keys(df, key) if key else (df, None)
        if existing_dfs := [
            rows
            for table in (silver, quarantine)
            if (rows := _read_rows_from_other_writers(table, label))
        ]:
            source_files = union_all(rows.select(SOURCE_FILE) for rows in existing_dfs)
            loaded_files = prefilter_by_batch_keys(
                source_files, df, [SOURCE_FILE]
            ).distinct()
            df = materialize(
                lookup_join(
                    df,
                    loaded_files,
                    [SOURCE_FILE],
                    spread_by=[ARRIVAL_NO],
                    how="left_anti",
                )
            )
        if existing_dfs and key:
            key_dfs = (
                rows.filter(is_dedup_candidate(rows.schema, config)).select(quoted(key))
                for rows in existing_dfs
            )
            known_keys = known_keys.union(
                prefilter_by_batch_keys(union_all(key_dfs), df, key)
            ).distinct()
        valid, rejected = stage_outcome(
            lake, config.name, validate_rows(df, config, earlier=known_keys), run_id
        )
        quarantine.append(rejected, label, **notes)
        silver.append(valid, label, **notes)

    return inbox.start(
        lake,
        f"validate_{config.name}",
        validate_and_append,
        prepare,
        with_source_file=True,
    )


def start_deduplication(
    lake: Lakehouse, inbox: FileStreamSource, name: str, columns: Sequence[str]
) -> StreamingQuery:
    """Select and trim ``columns``, then append each distinct record to the Silver table ``name`` exactly once."""
    return inbox.start(
        lake,
        f"deduplicate_{name}",
        lake.table("silver", name).append,
        prepare=lambda stream: first_arrivals(
            trim_text(stream.select(quoted(columns)))
        ),
    )


def _materialize_with_ingest_metadata(
    batch_df: DataFrame, run_id: str, after: Sequence[Table]
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize a batch with ingestion metadata and arrival numbers higher than any in the ``after`` tables.

    Also return the table notes that record the next arrival number.
    """
    offset = max(table.notes().get(NEXT_ARRIVAL_NO, 0) for table in after)
    observation = Observation()
    df = with_ingestion_metadata(batch_df, run_id).withColumn(
        ARRIVAL_NO, monotonically_increasing_id() + offset
    )
    materialized_df = materialize(
        df.observe(observation, F.max(ARRIVAL_NO).alias("last"))
    )
    return materialized_df, {NEXT_ARRIVAL_NO: (observation.get["last"] or offset) + 1}


def _read_rows_from_other_writers(table: Table, batch_label: str) -> DataFrame | None:
    """Read the rows that were not appended by this batch's stream, or return ``None`` if there were no other writes."""
    other_labels = {
        label
        for label in table.labels()
        if parse_stream_id(label) != parse_stream_id(batch_label)
    }
    if not other_labels:
        return None
    df = table.read(other_labels.__contains__)
    return (
        df
        if SOURCE_FILE in df.columns
        else df.withColumn(SOURCE_FILE, lit(None).cast("string"))
    )


def _check_sequence(config: DatasetConfig) -> None:
    if not config.sequence_columns:
        raise ConfigError(
            f"Streaming '{config.name}' needs sequence_columns that order its rows"
        )
