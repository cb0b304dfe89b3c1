"""Incremental load jobs: watermark filtering, upserts and incremental aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, when

from cupel.functions import desc, has_null
from cupel.operators.merge import UpsertByPriority
from cupel.plans.maintained import CurrentStateTable
from cupel.plans.watermarking import append_changed_rows, advance_watermark
from cupel.shop.model import ARRIVAL_ORDER_COLUMNS, LATEST_ORDER_MERGE, SOURCE_COLUMNS
from cupel.shop.order_changes import RevenueAggregate, is_missing_order_key_or_time
from cupel.shop.tables import CONFIGS, iter_batches, open_shop
from cupel.storage.lakehouse import Lakehouse


def incremental_scan_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the orders in each batch that were updated at or after the stored watermark.

    The watermark starts at the latest timestamp in the initial load and advances after each batch is written.
    """
    shop = open_shop(spark, data_dir)
    lake = Lakehouse(spark, lake_dir)
    config = CONFIGS["orders"]
    advance_watermark(lake.watermarks, config, shop.first_batch("orders"))

    target_table = lake.table("bronze", "changed_orders")
    for batch_no, batch_df in iter_batches(shop.updates("orders")):
        append_changed_rows(
            target_table, lake.watermarks, config, batch_df, f"batch {batch_no}"
        )
    return target_table.read().select(
        "row_id", "batch_no", "order_id", "updated_at", "watermark_used"
    )


def upsert_newest_wins(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert order batches so that a late-arriving or replayed row never overwrites a newer one.

    Rows without an ID or a parseable ``updated_at`` are quarantined.
    """
    lake = Lakehouse(spark, lake_dir)
    current_orders = CurrentStateTable(
        table=lake.table("silver", "current_orders"),
        rejects=lake.table("quarantine", "current_orders"),
        rule=LATEST_ORDER_MERGE,
        is_rejected=is_missing_order_key_or_time(),
    )
    current_orders.apply(
        open_shop(spark, data_dir).cleaned_changes("orders"), "batch", by="batch_no"
    )
    return current_orders.table.read().select(
        *SOURCE_COLUMNS["orders"], *ARRIVAL_ORDER_COLUMNS
    )


def upsert_composite_key(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Keep the latest event per user and event type by loading the earlier days, then upserting the last day.

    ``last_action`` records the effect of that upsert on each key. Events with a null key column or timestamp
    are quarantined.
    """
    lake = Lakehouse(spark, lake_dir)
    events = open_shop(spark, data_dir).table("events")
    key_columns = ["user_id", "event_type"]
    latest_events = CurrentStateTable(
        table=lake.table("bronze", "events"),
        rejects=lake.table("quarantine", "events"),
        rule=UpsertByPriority(key_columns, desc("ts", "event_id", "value", "props")),
        is_rejected=has_null([*key_columns, "ts"]),
    )
    last_day = (
        events.filter(~latest_events.is_rejected).agg(F.max(to_date("ts"))).first()[0]
    )
    is_on_last_day = to_date("ts").eqNullSafe(lit(last_day))

    latest_events.apply(events.filter(~is_on_last_day), "earlier days")
    existing_keys = latest_events.table.read().select(
        *key_columns, lit(True).alias("was_known")
    )
    latest_events.apply(events.filter(is_on_last_day), "latest day")

    last_action = (
        when(~is_on_last_day, "kept")
        .when(col("was_known"), "updated")
        .otherwise("inserted")
    )
    merged = latest_events.table.read().join(existing_keys, key_columns, "left")
    return merged.select(
        *key_columns,
        "event_id",
        "ts",
        "value",
        "props",
        last_action.alias("last_action"),
    )


def incremental_revenue_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh stored monthly revenue and return the new totals for the months each batch changed.

    Each order is counted once, using its latest valid row. An order that moves to another month is
    subtracted from its previous month.
    """
    monthly_revenue = RevenueAggregate(
        Lakehouse(spark, lake_dir), "order_month", ["order_count", "revenue"]
    )
    return monthly_revenue.apply(
        monthly_revenue.entries(open_shop(spark, data_dir).changes("orders")),
        by="batch_no",
    )
