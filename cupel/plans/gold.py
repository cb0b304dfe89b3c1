"""Gold: build a star schema from Silver, and publish it to a serving database."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import concat_ws, count, count_if, lit

from cupel.concurrency import map_concurrently
from cupel.config import DatasetConfig
from cupel.functions import quoted, surrogate_key
from cupel.operators.joins import split_by_keys
from cupel.operators.schemas import union_all
from cupel.operators.star import (
    Dimension,
    StarTable,
    differences,
    is_unmatched,
    get_source_names,
)
from cupel.plans.silver import Lineage, keys_delivered_between
from cupel.sources.jdbc import Database, LoadedTable
from cupel.sources.literals import literal_table
from cupel.storage.lakehouse import Lakehouse
from cupel.storage.scratch import materialize

logger = logging.getLogger(__name__)


def run_gold(lake: Lakehouse, star: Sequence[StarTable], run_id: str) -> DataFrame:
    """Rebuild the star schema from the stored Silver tables and return each table's row counts."""
    return build_star(
        lake,
        star,
        lake.require("silver", get_source_names(star)),
        run_id,
        bases=_get_silver_lineage(lake, star),
    )


def build_star(
    lake: Lakehouse,
    star: Sequence[StarTable],
    silver: Mapping[str, DataFrame],
    run_id: str,
    **metadata: Any,
) -> DataFrame:
    """Overwrite the Gold tables concurrently. ``unmatched_rows`` counts facts with a missing dimension row."""

    def build_table(table: StarTable) -> tuple[str, int, int]:
        observation = Observation()
        df = table.build(silver).observe(
            observation,
            count("*").alias("row_count"),
            count_if(is_unmatched(table)).alias("unmatched_rows"),
        )
        lake.table("gold", table.name).replace(df, run_id=run_id, **metadata)
        counts = observation.get
        logger.info("Run %s built %s: %s", run_id, table.name, counts)
        return table.name, counts["row_count"], counts["unmatched_rows"]

    with lake.rewriting("gold", [table.name for table in star]):
        stats = map_concurrently(lake.spark, build_table, star)
    return literal_table(
        lake.spark,
        {"table_name": "string", "row_count": "bigint", "unmatched_rows": "bigint"},
        stats,
    )


def refresh_star(
    lake: Lakehouse,
    star: Sequence[StarTable],
    configs: Sequence[DatasetConfig],
    run_id: str,
) -> DataFrame:
    """Incrementally refresh the star schema from Silver and return one row per changed record.

    Only rows affected by keys delivered since the last build are recomputed. This includes facts that gain or lose
    a foreign key because their dimension row became valid or invalid. A table whose source changed in any other
    way is fully rebuilt. Nothing is written if there are no new deliveries.
    """
    silver = lake.require("silver", get_source_names(star))
    lineage = _get_silver_lineage(lake, star)
    configs_by_name = {config.name: config for config in configs}

    def refresh_table(table: StarTable) -> DataFrame:
        target = lake.table("gold", table.name)
        old_df = target.read()
        previous_lineage = target.notes().get("bases", {})
        changed_keys = {
            name: keys_delivered_between(
                lake, configs_by_name[name], previous_lineage.get(name), lineage[name]
            )
            for name in get_source_names([table])
            if lineage[name] is None or lineage[name] != previous_lineage.get(name)
        }
        if not changed_keys:
            return _format_change_report(
                table, differences(old_df.limit(0), old_df.limit(0), table.grain)
            )
        new_df, affected_df = _derive_affected(table, silver, changed_keys, old_df)
        if affected_df is None:
            target.replace(new_df, run_id=run_id, bases=lineage)
        else:
            old_df, unaffected_df = split_by_keys(
                old_df, affected_df, spread_by=table.grain
            )
            target.replace(
                new_df.unionByName(unaffected_df), run_id=run_id, bases=lineage
            )
        return _format_change_report(table, differences(old_df, new_df, table.grain))

    with lake.rewriting("gold", [table.name for table in star]):
        return union_all(map_concurrently(lake.spark, refresh_table, star))


def export_star_to_database(
    lake: Lakehouse, star: Sequence[StarTable], database: Database
) -> list[LoadedTable]:
    """Atomically replace the star schema tables in a database. Use ``database.read`` to read the returned tables."""
    spark = lake.spark
    gold = lake.require("gold", [table.name for table in star])
    loaded = map_concurrently(
        spark,
        lambda table: database.load(table.name, gold[table.name], table.grain[0]),
        star,
    )
    database.publish(spark, loaded)
    return loaded


def _get_silver_lineage(
    lake: Lakehouse, star: Sequence[StarTable]
) -> dict[str, Lineage | None]:
    return {
        name: lake.table("silver", name).notes().get("basis")
        for name in get_source_names(star)
    }


def _derive_affected(
    table: StarTable,
    silver: Mapping[str, DataFrame],
    changed_keys: Mapping[str, DataFrame | None],
    old_df: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the recomputed rows and the grain keys of all affected rows, old or new (None for a full rebuild).

    A date dimension is always fully rebuilt, because a date must be kept as long as any source row references it.
    """
    deps = [dep for dep in (table, *table.dimensions) if dep.source in changed_keys]
    if any(
        changed_keys[dep.source] is None
        or changed_keys[dep.source].columns != list(dep.grain)
        for dep in deps
    ):
        return materialize(table.build(silver)), None
    df = silver[table.source]

    def find_affected(dep: StarTable) -> DataFrame:
        keys_df = changed_keys[dep.source]
        return (
            keys_df
            if dep is table
            else _filter_by_keys(
                table,
                df,
                _find_keys_to_relink(dep, keys_df, silver[dep.source], old_df),
            )
        )

    affected_df = materialize(
        union_all(
            find_affected(dep).select(quoted(table.grain)) for dep in deps
        ).distinct()
    )
    return (
        materialize(
            table.build(
                {**silver, table.source: _filter_by_keys(table, df, affected_df)}
            )
        ),
        affected_df,
    )


def _find_keys_to_relink(
    dimension: Dimension, keys_df: DataFrame, valid_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Return the delivered keys that are valid but not referenced by any stored fact, or invalid but still referenced.

    Facts store only a dimension's surrogate key, so no other dimension change affects them. The stored dimension
    cannot be used as the previous state, because it may already have been refreshed.
    """
    key_cols = list(dimension.business_key)
    valid_keys_df = _filter_by_keys(
        dimension, valid_df.select(quoted(key_cols)), keys_df
    ).withColumn("_is_valid", lit(True))
    referenced_keys_df = (
        fact_df.select(quoted([dimension.key]))
        .distinct()
        .withColumn("_is_linked", lit(True))
    )
    key_status_df = (
        keys_df.join(valid_keys_df.hint("merge"), key_cols, "left")
        .withColumn(dimension.key, surrogate_key(key_cols))
        .join(referenced_keys_df.hint("merge"), dimension.key, "left")
    )
    return materialize(
        key_status_df.filter("_is_valid IS DISTINCT FROM _is_linked").select(
            quoted(key_cols)
        )
    )


def _filter_by_keys(table: StarTable, df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return split_by_keys(df, keys_df, spread_by=table.grain)[0]


def _format_change_report(table: StarTable, changes_df: DataFrame) -> DataFrame:
    record_key = concat_ws(",", *quoted(table.grain)).alias("record_key")
    return changes_df.select(
        lit(table.name).alias("table_name"), record_key, "change", "changed_columns"
    )
