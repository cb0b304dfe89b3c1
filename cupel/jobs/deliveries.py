"""Audit incremental batches for late-arriving rows and merge outcomes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lag,
    lit,
    max_by,
    posexplode,
    zeroifnull,
)

from cupel.functions import constant, is_blank, read_time
from cupel.operators.joins import lookup_join
from cupel.operators.schemas import union_all
from cupel.plans.watermarking import advance_watermark
from cupel.shop.model import ARRIVAL_ORDER_COLUMNS, SOURCE_COLUMNS
from cupel.shop.tables import CONFIGS, UPDATE_TABLES, Shop, open_shop
from cupel.sources.literals import literal_table
from cupel.storage.lakehouse import Lakehouse
from cupel.storage.scratch import materialize

LOOKBACK_DAYS = (0, 1, 7, 14, 30, 90)

_BATCH_KEY = ["dataset", "batch_no"]
# updated_at is the last column of every incremental dataset.
_UPDATED_AT_INDEX = -1


def watermark_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report each dataset's watermark after every batch and count the late rows a watermark filter would miss.

    ``boundary_rows`` counts rows exactly at the previous watermark. The latest watermarks are persisted.
    """
    lake = Lakehouse(spark, lake_dir)
    timestamps = _read_change_timestamps(open_shop(spark, data_dir))
    watermarks = lake.store(
        "metadata", "watermark_history", _compute_batch_watermarks(timestamps)
    )
    for name in UPDATE_TABLES:
        max_timestamps = watermarks.filter(col("dataset") == name).select(
            col("batch_max").alias("updated_at")
        )
        advance_watermark(lake.watermarks, CONFIGS[name], max_timestamps)

    late_counts = (
        lookup_join(
            timestamps.filter("batch_no > 0"),
            watermarks,
            _BATCH_KEY,
            spread_by=["row_id"],
        )
        .groupBy(_BATCH_KEY)
        .agg(
            expr("count_if(updated_at < previous_watermark) AS late_rows"),
            expr("count_if(updated_at = previous_watermark) AS boundary_rows"),
        )
    )
    count_columns = ["row_count", "undated_rows", "late_rows", "boundary_rows"]
    watermark = greatest("batch_max", "previous_watermark").alias("watermark")
    return (
        watermarks.join(late_counts, _BATCH_KEY, "left")
        .fillna(0, count_columns)
        .select(*_BATCH_KEY, *count_columns, "batch_max", watermark)
    )


def watermark_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the timestamped rows in incremental batches that each watermark lookback window would miss.

    Returns one row per dataset and ``lookback_days``. Use it to decide whether ``skip_older`` is safe for a dataset.
    """
    timestamps = _read_change_timestamps(open_shop(spark, data_dir))
    updates = timestamps.filter("batch_no > 0 AND updated_at IS NOT NULL")
    days_late = expr(
        "(unix_micros(previous_watermark) - unix_micros(updated_at) + 86399999999) DIV 86400000000"
    )
    lateness_histogram = (
        lookup_join(
            updates,
            materialize(_compute_batch_watermarks(timestamps)),
            _BATCH_KEY,
            spread_by=["row_id"],
        )
        .groupBy("dataset", zeroifnull(days_late).alias("days_late"))
        .count()
    )
    return (
        lateness_histogram.withColumn(
            "lookback_days", explode(constant(list(LOOKBACK_DAYS), "array<int>"))
        )
        .groupBy("dataset", "lookback_days")
        .agg(
            F.sum("count").alias("dated_rows"),
            expr("sum(if(days_late > lookback_days, count, 0)) AS missed_rows"),
        )
        .withColumn("missed_share", col("missed_rows") / col("dated_rows"))
    )


def merge_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each batch's merge inserted, updated, left unchanged, or overwrote with stale data.

    ``null_keys`` counts rows that cannot match because their key is null. ``superseded`` counts rows replaced
    by a later row in the same batch.
    """
    comparison = _build_merge_comparison(open_shop(spark, data_dir))
    return (
        comparison.withColumns(
            {
                f"{side}_at": element_at(side, _UPDATED_AT_INDEX)
                for side in ("new", "old")
            }
        )
        .withColumn("is_older", read_time("new_at") < read_time("old_at"))
        .groupBy(_BATCH_KEY)
        .agg(
            F.sum("copies").alias("source_rows"),
            expr("sum(if(id IS NULL, copies, 0)) AS null_keys"),
            expr("sum(if(id IS NULL, 0, copies - 1)) AS superseded"),
            expr("count(id) FILTER (WHERE old IS NULL) AS inserted"),
            expr("count(id) FILTER (WHERE new != old) AS updated"),
            expr("count(id) FILTER (WHERE new = old) AS unchanged"),
            expr("count(id) FILTER (WHERE is_older) AS stale_updates"),
        )
    )


def merge_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that merges change, fill in or erase, for each affected column.

    A merge overwrites every column from the incoming row, so a source that omits a value silently erases it.
    """
    updates = _build_merge_comparison(open_shop(spark, data_dir)).filter(
        "id IS NOT NULL AND old IS NOT NULL"
    )
    changed_values = (
        updates.select("dataset", "old", posexplode("new").alias("cell_no", "after"))
        .withColumn("before", get("old", "cell_no"))
        .filter("before IS DISTINCT FROM after")
    )
    counts = changed_values.groupBy("dataset", "cell_no").agg(
        count("*").alias("changed_values"),
        count_if(is_blank("before") & ~is_blank("after")).alias("filled_values"),
        count_if(is_blank("after") & ~is_blank("before")).alias("erased_values"),
    )
    column_lookup = literal_table(
        spark,
        {"dataset": "string", "cell_no": "int", "column_name": "string"},
        [
            (dataset, *entry)
            for dataset in UPDATE_TABLES
            for entry in enumerate(SOURCE_COLUMNS[dataset][1:])
        ],
    )
    return column_lookup.join(counts, ["dataset", "cell_no"]).drop("cell_no")


def _read_change_timestamps(shop: Shop) -> DataFrame:
    """Return the arrival order and parsed ``updated_at`` timestamp of every row in the incremental datasets."""
    updated_at = read_time("updated_at").alias("updated_at")
    return union_all(
        shop.changes(name).select(
            lit(name).alias("dataset"), *ARRIVAL_ORDER_COLUMNS, updated_at
        )
        for name in UPDATE_TABLES
    )


def _compute_batch_watermarks(timestamps: DataFrame) -> DataFrame:
    """Return one row per batch with its row counts, max timestamp (``batch_max``) and ``previous_watermark``."""
    prior_batches_window = (
        Window.partitionBy("dataset")
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    batch_stats = timestamps.groupBy(_BATCH_KEY).agg(
        count("*").alias("row_count"),
        count_if(isnull("updated_at")).alias("undated_rows"),
        F.max("updated_at").alias("batch_max"),
    )
    return batch_stats.withColumn(
        "previous_watermark", F.max("batch_max").over(prior_batches_window)
    )


def _build_merge_comparison(shop: Shop) -> DataFrame:
    """Pair the deduplicated incoming values (``new``) with the existing ones (``old``) per batch and ``id``.

    ``copies`` is the row count before deduplication. The initial load, which is far larger than the
    incremental batches, is shuffled only once.
    """

    def read_row_values(reader: Callable[[str], DataFrame]) -> DataFrame:
        columns = {dataset: SOURCE_COLUMNS[dataset] for dataset in UPDATE_TABLES}
        return union_all(
            reader(dataset)
            .select(
                primary_key, lit(dataset), *ARRIVAL_ORDER_COLUMNS, array(value_columns)
            )
            .toDF(*key_columns, *ARRIVAL_ORDER_COLUMNS, "cells")
            for dataset, (primary_key, *value_columns) in columns.items()
        )

    key_columns = ["id", "dataset"]
    latest_values = max_by("cells", "row_id")
    initial_load = (
        read_row_values(shop.first_batch)
        .groupBy(key_columns)
        .agg(latest_values.alias("first"))
    )
    # Deduplicate by ID and batch first, so each window partition holds at most one row per batch.
    updates = (
        read_row_values(shop.updates)
        .groupBy(*key_columns, "batch_no")
        .agg(count("*").alias("copies"), latest_values.alias("new"))
        .withColumn(
            "previous",
            lag("new").over(Window.partitionBy(key_columns).orderBy("batch_no")),
        )
    )
    return updates.join(initial_load, key_columns, "left").withColumn(
        "old", coalesce("previous", "first")
    )
