"""Change history jobs: SCD Type 2 dimensions, point-in-time joins and order status transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, unix_micros

from cupel.operators.cleaning import clean
from cupel.operators.dedupe import keep_first_per_key
from cupel.operators.history import join_as_of, build_transitions, build_scd2_history
from cupel.plans.maintained import Scd2HistoryTable
from cupel.shop.model import (
    CUSTOMER_TRACKING,
    LATEST_ORDER_MERGE,
    PRODUCT_TRACKING,
    STATUS_TRACKING,
)
from cupel.shop.order_changes import is_missing_order_key_or_time, status_changes
from cupel.shop.tables import CONFIGS, iter_batches, open_shop
from cupel.storage.lakehouse import Lakehouse

_MICROS_PER_HOUR = 3_600e6


def scd2_customer_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild and store the SCD Type 2 customer history from the initial load and all incremental batches.

    A change of name, email or address creates a new version effective from its ``updated_at``.
    """
    history = build_scd2_history(
        open_shop(spark, data_dir).cleaned_changes("customers"), CUSTOMER_TRACKING
    )
    return Lakehouse(spark, lake_dir).store("gold", "customer_history", history)


def scd2_incremental_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored SCD Type 2 history of product names, categories and prices.

    Only the products in a batch get new versions. A late-arriving change can split an existing version.
    """
    shop = open_shop(spark, data_dir)
    lake = Lakehouse(spark, lake_dir)
    history = Scd2HistoryTable(
        lake.table("gold", "product_history"),
        lake.table("silver", "product_changes"),
        PRODUCT_TRACKING,
    )
    history.apply(
        clean(shop.first_batch("products"), CONFIGS["products"]), "first extract"
    )
    for batch_no, batch_df in iter_batches(shop.cleaned_updates("products")):
        history.apply(batch_df, f"batch {batch_no}")
    versions = history.versions.read()
    return versions.select(
        "product_id", "valid_from", "valid_to", "is_current", *PRODUCT_TRACKING.tracked
    )


def orders_point_in_time(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Join each current order to the customer's address as of the order timestamp.

    The address is null if no version covers that timestamp; the join never falls back to a later version.
    """
    changes = open_shop(spark, data_dir).cleaned_changes("orders")
    orders = keep_first_per_key(
        changes, LATEST_ORDER_MERGE.keys, LATEST_ORDER_MERGE.order
    ).filter(~is_missing_order_key_or_time())
    return join_as_of(
        orders.select("order_id", "customer_id", "order_timestamp", "order_total"),
        scd2_customer_history(spark, data_dir, lake_dir),
        keys=["customer_id"],
        at="order_timestamp",
        columns=["version_no", "city", "state", "country"],
        event_id="order_id",
        drawn_from=changes,
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean duration in hours of each order status transition."""
    transitions = build_transitions(
        status_changes(open_shop(spark, data_dir).changes("orders")), STATUS_TRACKING
    )
    duration_micros = unix_micros("changed_at") - unix_micros("since")
    return transitions.groupBy(
        col("before.status").alias("from_status"),
        col("after.status").alias("to_status"),
    ).agg(
        count("*").alias("transition_count"),
        count_distinct("order_id").alias("order_count"),
        (avg(duration_micros) / _MICROS_PER_HOUR).alias("mean_hours"),
    )
