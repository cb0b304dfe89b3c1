"""Silver: clean and validate Bronze, keep the valid rows and quarantine the rest."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, current_timestamp, expr, lit, struct, when

from cupel.concurrency import map_concurrently
from cupel.config import DatasetConfig
from cupel.functions import quoted
from cupel.operators.cleaning import clean
from cupel.operators.joins import lookup_join
from cupel.operators.lineage import (
    ARRIVAL_NO,
    FAILED_RULE,
    INGESTED_AT,
    RAW_LINE,
    RUN_ID,
    VALIDATED_AT,
)
from cupel.operators.merge import DELIVERY_NO, ReplaceGroups, merge
from cupel.operators.skew import materialize_for_size_estimate
from cupel.operators.validation import (
    IS_INVALID,
    QUALITY_COUNTS,
    validate_rows,
    quality_counts,
)
from cupel.plans.bronze import NEXT_DELIVERY_NO, OTHER_CHANGE
from cupel.sources.literals import literal_table
from cupel.storage.lakehouse import Lakehouse
from cupel.storage.parts import Part
from cupel.storage.scratch import materialize
from cupel.storage.table import Table

logger = logging.getLogger(__name__)

# Arrival numbers are stable across updates. A change row containing only an arrival number acts as a delete.
_REPLACE_BY_ARRIVAL_NO = ReplaceGroups(
    [ARRIVAL_NO], spread_by=[ARRIVAL_NO], never_null=INGESTED_AT
)

Counts = dict[str, int]
# A Silver table's inputs: the Bronze folders, the delivery count, and a hash of everything else that affects it.
Lineage = dict[str, Any]


def run_silver(
    lake: Lakehouse, configs: Sequence[DatasetConfig], run_id: str
) -> DataFrame:
    """Clean and validate the Bronze tables concurrently and return the six quality counts for each dataset."""
    names = [config.name for config in configs]
    lake.check_finished("bronze", names)
    with lake.rewriting("silver", names):
        results = map_concurrently(
            lake.spark, lambda config: _refresh_dataset(lake, config, run_id), configs
        )
    return literal_table(
        lake.spark,
        {"dataset": "string", **dict.fromkeys(QUALITY_COUNTS, "bigint")},
        [
            (name, *(counts[metric] for metric in QUALITY_COUNTS))
            for name, counts in zip(names, results, strict=True)
        ],
    )


def refine(
    lake: Lakehouse, config: DatasetConfig, raw: DataFrame, run_id: str, **notes: Any
) -> Counts:
    """Rebuild a dataset's Silver and quarantine tables from its stored raw rows, and return the quality counts.

    Both tables and all counts come from a single evaluation of the rows.
    """
    observation = Observation()
    validated_df = validate_rows(clean(raw, config), config, stored=True).observe(
        observation, *quality_counts()
    )
    valid_part, rejected_part = stage_outcome(lake, config.name, validated_df, run_id)
    counts = observation.get
    lake.quarantine_history(config.name).append(rejected_part, run_id)
    for zone, part in (("quarantine", rejected_part), ("silver", valid_part)):
        lake.table(zone, config.name).replace(
            part, run_id=run_id, quality=counts, **notes
        )
    logger.info("Run %s refined %s: %s", run_id, config.name, counts)
    return counts


def revalidate(
    lake: Lakehouse, config: DatasetConfig, keys: DataFrame, run_id: str, **notes: Any
) -> Counts:
    """Revalidate only rows matching the distinct ``keys``, producing the same rows and counts as :func:`refine`.

    All other rows are carried over without a shuffle and keep their existing run ID.
    """
    results_df = materialize(
        _with_audit_columns(
            validate_rows(_read_affected_rows(lake, config, keys), config), run_id
        )
    )
    status_columns = [ARRIVAL_NO, INGESTED_AT, FAILED_RULE]
    status_df = merge(
        read_outcomes(lake, config.name).select(status_columns),
        results_df.select(status_columns),
        _REPLACE_BY_ARRIVAL_NO,
    )
    counts = status_df.agg(*quality_counts()).first().asDict()

    lake.quarantine_history(config.name).append(results_df.filter(IS_INVALID), run_id)
    for zone, in_zone in (
        ("quarantine", expr(IS_INVALID)),
        ("silver", ~expr(IS_INVALID)),
    ):
        table = lake.table(zone, config.name)
        upserts_df = results_df.filter(in_zone).select(quoted(table.schema().names))
        changes_df = upserts_df.unionByName(
            results_df.filter(~in_zone).select(ARRIVAL_NO), allowMissingColumns=True
        )
        table.merge(
            changes_df, _REPLACE_BY_ARRIVAL_NO, run_id=run_id, quality=counts, **notes
        )
    logger.info(
        "Run %s revalidated the touched keys of %s: %s", run_id, config.name, counts
    )
    return counts


def stage_outcome(
    lake: Lakehouse, name: str, validated_df: DataFrame, run_id: str
) -> tuple[Part, Part]:
    """Stage validated rows for the Silver and quarantine tables without committing to either."""
    silver = lake.table("silver", name)
    quarantine = lake.table("quarantine", name)
    valid_part, rejected_part = silver.stage_split(
        _with_audit_columns(validated_df, run_id), expr(IS_INVALID), quarantine
    )
    return (
        valid_part.only(validated_df.columns).without(FAILED_RULE, RAW_LINE),
        rejected_part,
    )


def read_outcomes(lake: Lakehouse, name: str) -> DataFrame:
    """Return the union of a dataset's Silver and quarantine rows, with ``zone`` and ``failed_rule`` columns."""
    valid_df = (
        lake.table("silver", name)
        .read()
        .withColumns({"zone": lit("silver"), FAILED_RULE: lit("")})
    )
    rejected_df = (
        lake.table("quarantine", name).read().withColumn("zone", lit("quarantine"))
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True)


def keys_delivered_between(
    lake: Lakehouse,
    config: DatasetConfig,
    earlier: Lineage | None,
    later: Lineage | None,
) -> DataFrame | None:
    """Return the distinct cleaned keys delivered between two lineage states, or None if a full refresh is needed."""
    if not (earlier and later and config.incremental.enabled) or config.dedupes_values:
        return None
    deliveries = lake.deliveries(config.name)
    if earlier["setting"] != later["setting"] or not deliveries.exists():
        return None
    delivered_df = deliveries.read().filter(
        col(DELIVERY_NO).between(earlier["deliveries"], later["deliveries"] - 1)
    )
    return materialize(
        clean(delivered_df, config).select(quoted(config.primary_key)).distinct()
    )


def _refresh_dataset(lake: Lakehouse, config: DatasetConfig, run_id: str) -> Counts:
    """Sync a dataset's Silver and quarantine tables with Bronze and its config, incrementally where possible.

    Both tables record their lineage, so a retry reprocesses only the datasets that failed.
    """
    bronze = lake.table("bronze", config.name)
    silver_metadata = lake.table("silver", config.name).notes()
    lineage = _build_lineage(bronze, config)
    if (
        "basis" in silver_metadata
        and silver_metadata == lake.table("quarantine", config.name).notes()
    ):
        if (silver_metadata["run_id"], silver_metadata["basis"]) == (run_id, lineage):
            return silver_metadata["quality"]
        if config.incremental.revalidate == "touched":
            keys = keys_delivered_between(
                lake, config, silver_metadata["basis"], lineage
            )
            if keys is not None:
                return revalidate(lake, config, keys, run_id, basis=lineage)
    return refine(lake, config, bronze.read(), run_id, basis=lineage)


def _build_lineage(bronze: Table, config: DatasetConfig) -> Lineage:
    metadata = bronze.notes()
    hash_input = repr(
        [
            {**asdict(config), "source": None},
            bronze.schema().simpleString(),
            metadata.get(OTHER_CHANGE),
        ]
    )
    return {
        "setting": hashlib.sha256(hash_input.encode()).hexdigest(),
        "deliveries": metadata.get(NEXT_DELIVERY_NO, 0),
        "folders": bronze.folders(),
    }


def _read_affected_rows(
    lake: Lakehouse, config: DatasetConfig, keys: DataFrame
) -> DataFrame:
    """Return the cleaned Bronze rows matching ``keys``, using null-safe equality."""
    join_key = struct(quoted(config.primary_key)).alias("_key")
    cleaned_df = clean(lake.table("bronze", config.name).read(), config).select(
        "*", join_key
    )
    return materialize_for_size_estimate(
        lookup_join(
            cleaned_df,
            keys.select(join_key),
            ["_key"],
            spread_by=[ARRIVAL_NO],
            how="left_semi",
        ).drop("_key")
    )


def _with_audit_columns(validated_df: DataFrame, run_id: str) -> DataFrame:
    """Add the validation timestamp and run ID. Valid rows keep their ingestion run ID; rejected rows get ``run_id``."""
    ingest_run_id = col(RUN_ID) if RUN_ID in validated_df.columns else None
    return validated_df.withColumns(
        {
            VALIDATED_AT: current_timestamp(),
            RUN_ID: when(expr(IS_INVALID), run_id).otherwise(ingest_run_id),
        }
    )
