"""Cross-dataset checks: referential integrity and reconciliation of order totals and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    lower,
    stack,
    when,
)

from cupel.functions import MONEY_TOTAL
from cupel.operators.joins import lookup_join
from cupel.operators.schemas import union_all
from cupel.operators.validation import PASSES_ROW_CHECKS, get_first_row_per_key
from cupel.shop.model import FOREIGN_KEYS, PRIMARY_KEYS
from cupel.shop.tables import CONFIGS, open_shop


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid rows with no valid parent, and report whether the parent is 'quarantined' or 'unknown'."""
    shop = open_shop(spark, data_dir)
    parent_names = {
        parent for references in FOREIGN_KEYS.values() for parent in references.values()
    }
    # The first row per key determines validity, so one lookup distinguishes valid, invalid and missing parents.
    parents = {
        name: get_first_row_per_key(shop.cleaned(name), CONFIGS[name])
        for name in parent_names
    }

    def check_foreign_keys(dataset: str) -> DataFrame:
        primary_key = PRIMARY_KEYS[dataset]
        df = shop.valid(dataset)
        cleaned_df = shop.cleaned(dataset)
        stack_args = []
        for foreign_key, parent in FOREIGN_KEYS[dataset].items():
            parent_validity = parents[parent].select(
                foreign_key, col(PASSES_ROW_CHECKS).alias(f"{foreign_key}_is_valid")
            )
            df = lookup_join(
                df,
                parent_validity,
                [foreign_key],
                spread_by=[primary_key],
                drawn_from=cleaned_df,
            )
            stack_args += [lit(foreign_key), foreign_key, f"{foreign_key}_is_valid"]
        unpivoted = df.select(
            lit(dataset),
            primary_key,
            stack(lit(len(FOREIGN_KEYS[dataset])), *stack_args),
        )
        return unpivoted.toDF(
            "dataset", "record_key", "reference_column", "missing_id", "is_valid"
        )

    orphans = union_all(map(check_foreign_keys, FOREIGN_KEYS)).filter(
        "is_valid IS NOT TRUE"
    )
    cause = when(isnull("is_valid"), "unknown").otherwise("quarantined")
    return orphans.withColumn("cause", cause).drop("is_valid")


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with no line items, a total that differs from the line item sum, or a miscalculated line item."""
    shop = open_shop(spark, data_dir)
    line_totals = (
        shop.valid("order_items")
        .groupBy("order_id")
        .agg(
            F.sum("line_total").alias("lines_total"),
            count("*").alias("line_count"),
            count_if(expr("quantity * unit_price != line_total")).alias(
                "miscalculated_lines"
            ),
        )
    )
    finding = expr("""CASE
        WHEN line_count = 0 THEN 'no_lines'
        WHEN difference != 0 THEN 'total_mismatch'
        WHEN miscalculated_lines > 0 THEN 'line_mismatch'
    END""")
    return (
        shop.valid("orders")
        .join(line_totals, "order_id", "left")
        .fillna(0)
        .withColumn(
            "difference", (col("order_total") - col("lines_total")).cast(MONEY_TOTAL)
        )
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .select(
            "order_id",
            "finding",
            "order_total",
            "lines_total",
            "difference",
            "line_count",
            "miscalculated_lines",
        )
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are unpaid, underpaid or overpaid, or whose payment status conflicts with the order status.

    All payments should be 'refunded' for a cancelled order and 'paid' for any other order.
    """
    shop = open_shop(spark, data_dir)
    payment_totals = (
        shop.valid("payments")
        .groupBy("order_id")
        .agg(
            F.sum("amount").alias("payment_total"),
            count("*").alias("payment_count"),
            count_if(lower("payment_status") == "paid").alias("paid"),
            count_if(lower("payment_status") == "refunded").alias("refunded"),
        )
    )
    finding = expr("""CASE
        WHEN payment_count = 0 THEN 'unpaid'
        WHEN difference < 0 THEN 'underpaid'
        WHEN difference > 0 THEN 'overpaid'
        WHEN status_conflicts > 0 THEN 'status_conflict'
    END""")
    metric_columns = [
        "order_total",
        "payment_total",
        "difference",
        "payment_count",
        "status_conflicts",
    ]
    return (
        shop.valid("orders")
        .join(payment_totals, "order_id", "left")
        .fillna(0)
        .withColumn(
            "difference", (col("payment_total") - col("order_total")).cast(MONEY_TOTAL)
        )
        .withColumn(
            "status_conflicts",
            expr("payment_count - if(lower(status) = 'cancelled', refunded, paid)"),
        )
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .select("order_id", "finding", *metric_columns)
    )
