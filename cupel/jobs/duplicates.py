"""Deduplication, duplicate key conflict detection and customer identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cupel.operators.components import cluster_by_shared_values
from cupel.operators.dedupe import keep_latest_per_key, map_to_survivors
from cupel.operators.profiling import compare_repeated_keys
from cupel.shop.model import DATASETS, PRIMARY_KEYS, SOURCE_COLUMNS
from cupel.shop.tables import CONFIGS, open_shop
from cupel.storage.scratch import materialize


def dedupe_latest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per payment by the configured timestamp column, with its row count in ``copies``."""
    config = CONFIGS["payments"]
    payments = open_shop(spark, data_dir).cleaned("payments").filter("payment_id != ''")
    latest = keep_latest_per_key(
        payments,
        config.deduplication.columns,
        config.timestamp_column,
        "row_id",
        "copies",
    )
    return latest.select(*SOURCE_COLUMNS["payments"], "row_id", "copies")


def dedupe_customers_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid customer to the most recently updated account with the same email."""
    customers = (
        open_shop(spark, data_dir)
        .valid("customers")
        .select("customer_id", "email", "updated_at", "row_id")
    )
    mapped = map_to_survivors(
        materialize(customers), ["email"], "updated_at", "row_id", "customer_id"
    )
    return mapped.select("customer_id", "email", "surviving_customer_id", "group_size")


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate key as an exact duplicate or a conflict, and list the conflicting columns."""
    shop = open_shop(spark, data_dir)
    return compare_repeated_keys(
        {name: shop.raw(name) for name in DATASETS}, PRIMARY_KEYS, "row_id"
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by any current or past email.

    Values without an ``@`` are ignored. Each cluster is identified by its minimum ``customer_id``.
    """
    accounts = (
        open_shop(spark, data_dir)
        .cleaned_changes("customers")
        .filter("customer_id != ''")
    )
    cleaned_accounts = accounts.withColumn(
        "email", when(col("email").contains("@"), col("email"))
    )
    return cluster_by_shared_values(cleaned_accounts, "customer_id", "email")
