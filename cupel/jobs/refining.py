"""Jobs that load raw extracts into the Silver and quarantine tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cupel.config import DatasetConfig
from cupel.operators.lineage import RUN_ID
from cupel.operators.schemas import union_all
from cupel.plans.partitioning import monthly_table
from cupel.plans.runner import RunResult, run
from cupel.plans.silver import refine
from cupel.shop.model import DATASETS, PRIMARY_KEYS, SOURCE_COLUMNS
from cupel.shop.tables import CONFIGS, Shop, open_shop
from cupel.storage.lakehouse import Lakehouse
from cupel.storage.run_log import new_run_id


def run_silver_on_extracts(
    shop: Shop, lake: Lakehouse, datasets: Sequence[str], run_id: str | None = None
) -> RunResult:
    """Register the Parquet extracts as Bronze tables without copying them, then run the Silver stage."""
    for name in datasets:
        lake.table("bronze", name).attach(
            shop.location(f"raw_{name}"), shop.raw(name).schema
        )
    return run(
        lake, "silver", config=list(CONFIGS.values()), datasets=datasets, run_id=run_id
    )


def silver_stage(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the Silver stage on all five datasets and report each one's valid row count and failure counts by reason."""
    return run_silver_on_extracts(
        Shop(spark, data_dir), Lakehouse(spark, lake_dir), DATASETS
    ).reports["silver"]


def quarantine_records(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_id: str = "run-1",
) -> DataFrame:
    """Run the Silver stage on all five datasets and return each quarantined row with every rule it failed.

    Rerunning with the same ``run_id`` overwrites that run's rows in the quarantine history.
    """
    lake = Lakehouse(spark, lake_dir)
    run_silver_on_extracts(Shop(spark, data_dir), lake, DATASETS, run_id)

    def read_quarantine(dataset: str) -> DataFrame:
        quarantined = lake.table("quarantine", dataset).read()
        failures = quarantined.select(
            lit(dataset), "row_id", PRIMARY_KEYS[dataset], "failed_rule", RUN_ID
        )
        return failures.toDF("dataset", "row_id", "record_key", "failed_rule", "run_id")

    return union_all(map(read_quarantine, DATASETS))


def silver_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the first row per customer to Silver if it has an id, an email and both timestamps; quarantine the rest."""
    return _build_silver_table(
        open_shop(spark, data_dir), Lakehouse(spark, lake_dir), CONFIGS["customers"]
    )


def silver_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the first row per product to Silver if it is complete with a non-negative price; quarantine the rest."""
    return _build_silver_table(
        open_shop(spark, data_dir), Lakehouse(spark, lake_dir), CONFIGS["products"]
    )


def silver_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the first row per order to Silver if it is complete with a non-negative total; quarantine the rest."""
    return _build_silver_table(
        open_shop(spark, data_dir), Lakehouse(spark, lake_dir), CONFIGS["orders"]
    )


def silver_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the first row per order item to Silver if it is valid; quarantine the rest.

    A valid row is complete, with a positive quantity and a non-negative total.
    """
    return _build_silver_table(
        open_shop(spark, data_dir), Lakehouse(spark, lake_dir), CONFIGS["order_items"]
    )


def silver_payments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the first row per payment to Silver if it is complete with a non-negative amount; quarantine the rest."""
    return _build_silver_table(
        open_shop(spark, data_dir), Lakehouse(spark, lake_dir), CONFIGS["payments"]
    )


def dedupe_valid_only(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate orders before deduplicating them, so a corrected resend is kept when the original row is invalid.

    ``was_rescued`` flags orders whose first row was quarantined.
    """
    lake = Lakehouse(spark, lake_dir)
    config = CONFIGS["orders"]
    config = replace(
        config, deduplication=replace(config.deduplication, scope="valid_only")
    )
    orders = _build_silver_table(open_shop(spark, data_dir), lake, config)
    quarantined = lake.table("quarantine", "orders").read()
    first_quarantined = quarantined.groupBy("order_id").agg(
        F.min("row_id").alias("rejected_row_id")
    )
    return orders.join(first_quarantined, "order_id", "left").selectExpr(
        *orders.columns, "(rejected_row_id < row_id) IS TRUE AS was_rescued"
    )


def user_parquet_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the typed Parquet table ``lineitem`` into Silver in user mode, with a composite key and numeric rules.

    The source rows are unordered, so deduplication keeps the latest shipment per key.
    """
    key_columns = ["l_orderkey", "l_linenumber"]
    value_columns = ["l_partkey", "l_suppkey", "l_quantity", "l_extendedprice"]
    config = {
        "dataset": {"name": "lineitem"},
        "source": {"path": "lineitem.parquet", "format": "parquet"},
        "primary_key": key_columns,
        "required_columns": ["l_partkey", "l_shipdate"],
        "timestamp_column": "l_shipdate",
        "deduplication": {"keep": "latest", "tie_break": value_columns},
        "quality_rules": [
            {
                "name": "positive_quantity",
                "column": "l_quantity",
                "operator": "greater_than",
                "value": 0,
            },
            {
                "name": "priced",
                "column": "l_extendedprice",
                "operator": "greater_than_or_equal",
                "value": 0,
            },
        ],
    }
    lake = Lakehouse(spark, lake_dir)
    run(lake, mode="user", config=config, source_dir=data_dir)
    return (
        lake.table("silver", "lineitem")
        .read()
        .select(*key_columns, *value_columns, "l_shipdate")
    )


def partitioned_orders_write(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write valid orders partitioned by month, overwrite only the latest partition, and return a monthly summary."""
    orders = open_shop(spark, data_dir).valid("orders")
    table = monthly_table(Lakehouse(spark, lake_dir), CONFIGS["orders"], "order_month")
    table.replace(orders)
    if months := table.months():
        table.replace(
            table.read(orders.schema).filter(col("order_month") == months[-1]),
            months[-1:],
        )
    return (
        table.read(orders.schema)
        .groupBy("order_month")
        .agg(
            count("*").alias("order_count"),
            F.sum("order_total").alias("revenue"),
            F.min("order_timestamp").alias("first_order_at"),
            F.max("order_timestamp").alias("last_order_at"),
        )
    )


def _build_silver_table(
    shop: Shop, lake: Lakehouse, config: DatasetConfig
) -> DataFrame:
    refine(lake, config, shop.raw(config.name), new_run_id())
    return (
        lake.table("silver", config.name)
        .read()
        .select(*SOURCE_COLUMNS[config.name], "row_id")
    )
