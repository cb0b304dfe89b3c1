"""Revenue reports over valid rows. All order statuses are included, even cancelled orders.

Facts are pre-aggregated by join key before being joined to a dimension. This avoids skew: a hot key, such as
a guest account or a catch-all product with a third of all rows, becomes a single row in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    try_divide,
    when,
)

from cupel.functions import (
    MONEY_TOTAL,
    SortKey,
    asc,
    desc,
    utc_date,
    utc_month,
    utc_month_no,
)
from cupel.operators.dedupe import top_per_key
from cupel.operators.joins import lookup_join
from cupel.operators.ordering import with_rank
from cupel.operators.sketches import DISTINCT_SKETCH_BITS
from cupel.operators.star import with_date_attributes
from cupel.shop.tables import open_shop


def aggregate_customer_totals(orders: DataFrame) -> DataFrame:
    """Return the order count, lifetime revenue, and first and last order timestamps per ``customer_id``."""
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.sum("order_total").alias("lifetime_revenue"),
        F.min("order_timestamp").alias("first_order_at"),
        F.max("order_timestamp").alias("last_order_at"),
    )


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per UTC calendar month, sorted chronologically.

    The date dimension's attributes depend only on the date, so they are computed rather than joined.
    """
    orders = open_shop(spark, data_dir).valid("orders")
    dated_orders = with_date_attributes(
        orders.withColumn("date", utc_date("order_timestamp"))
    )
    return (
        dated_orders.groupBy("year", "month")
        .agg(F.sum("order_total").alias("revenue"))
        .orderBy("year", "month")
    )


def top_customers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` customers by lifetime revenue, breaking ties by lowest id."""
    shop = open_shop(spark, data_dir)
    return (
        aggregate_customer_totals(shop.valid("orders"))
        .join(shop.valid("customers"), "customer_id")
        .select("customer_id", "first_name", "last_name", "lifetime_revenue")
        .orderBy(F.desc("lifetime_revenue"), "customer_id")
        .limit(count)
    )


def customer_lifetime_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime revenue, order date range and global rank, including customers with no orders."""
    shop = open_shop(spark, data_dir)
    totals = (
        shop.valid("customers")
        .select("customer_id")
        .join(aggregate_customer_totals(shop.valid("orders")), "customer_id", "left")
        .fillna(0)
    )
    return with_rank(
        totals,
        SortKey("lifetime_revenue", descending=True),
        "customer_id",
        "revenue_rank",
    )


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item revenue, units and orders by month and category. Items with no valid product get category ''."""
    shop = open_shop(spark, data_dir)
    order_items = shop.valid("order_items")
    categories = shop.valid("products").select("product_id", "category")
    order_category_totals = (
        lookup_join(
            order_items,
            categories,
            ["product_id"],
            spread_by=["row_id"],
            drawn_from=shop.cleaned("order_items"),
        )
        .fillna({"category": ""})
        .groupBy("order_id", "category")
        .agg(F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units"))
    )
    order_dates = with_date_attributes(
        shop.valid("orders").select(
            "order_id", utc_date("order_timestamp").alias("date")
        )
    )
    return (
        order_category_totals.join(order_dates, "order_id")
        .groupBy("year", "month", "category")
        .agg(
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
            F.sum("units").alias("units"),
            F.count("*").alias("order_count"),
        )
    )


def top_products_by_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue in each category, breaking ties by lowest id."""
    shop = open_shop(spark, data_dir)
    sales = (
        shop.valid("order_items")
        .groupBy("product_id")
        .agg(
            F.sum("line_total").alias("revenue"),
            F.sum("quantity").alias("units"),
            count_distinct("order_id").alias("order_count"),
        )
        .join(shop.valid("products"), "product_id")
    )
    top_products = top_per_key(
        sales, ["category"], desc("revenue") + asc("product_id"), count, "sales_rank"
    )
    return top_products.select(
        "category",
        "sales_rank",
        "product_id",
        "product_name",
        "revenue",
        "units",
        "order_count",
    )


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by country and state, with each state's share of its country's revenue."""
    shop = open_shop(spark, data_dir)
    state_totals = (
        aggregate_customer_totals(shop.valid("orders"))
        .join(shop.valid("customers").fillna("", ["country", "state"]), "customer_id")
        .groupBy("country", "state")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count("*").alias("buyer_count"),
            F.sum("lifetime_revenue").cast(MONEY_TOTAL).alias("revenue"),
        )
    )
    country_revenue = F.sum("revenue").over(Window.partitionBy("country"))
    return state_totals.withColumn(
        "country_share", try_divide(col("revenue").cast("double"), country_revenue)
    )


def signup_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers and revenue by monthly signup cohort and months since signup."""
    shop = open_shop(spark, data_dir)
    customer_cohorts = shop.valid("customers").select(
        "customer_id",
        utc_month("signup_date").alias("cohort_month"),
        utc_month_no("signup_date").alias("signup_no"),
    )
    cohort_activity = (
        shop.valid("orders")
        .groupBy("customer_id", utc_month_no("order_timestamp").alias("month_no"))
        .agg(F.sum("order_total").alias("revenue"))
        .join(customer_cohorts, "customer_id")
        .filter("month_no >= signup_no")
        .groupBy("cohort_month", expr("month_no - signup_no AS months_since_signup"))
        .agg(
            F.count("*").alias("buyer_count"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        )
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "months_since_signup",
        "cohort_size",
        "buyer_count",
        "revenue",
        "buyer_count / cohort_size AS active_share",
    )


def payments_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum paid and refunded amounts by month and payment method. Payments with no timestamp get month 'unknown'."""
    payments = open_shop(spark, data_dir).valid("payments")
    is_paid, is_refunded = (
        lower("payment_status") == status for status in ("paid", "refunded")
    )
    return payments.groupBy(
        coalesce(utc_month("payment_timestamp"), lit("unknown")).alias("payment_month"),
        lower("payment_method").alias("payment_method"),
    ).agg(
        F.count("*").alias("payment_count"),
        count_if(is_refunded).alias("refund_count"),
        F.sum(when(is_paid, col("amount")).otherwise(0)).alias("paid_amount"),
        F.sum(when(is_refunded, col("amount")).otherwise(0)).alias("refunded_amount"),
    )


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing three-month and cumulative distinct buyer counts.

    Orders are aggregated into one HyperLogLog sketch per month, so the longer windows only merge a few sketches.
    """
    monthly_sketches = (
        open_shop(spark, data_dir)
        .valid("orders")
        .groupBy(utc_month_no("order_timestamp").alias("month_no"))
        .agg(
            utc_month(F.min("order_timestamp")).alias("order_month"),
            F.count("*").alias("order_count"),
            hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("buyers"),
        )
    )

    def estimate_buyers_since(month_offset: int) -> Column:
        window = Window.orderBy("month_no").rangeBetween(
            month_offset, Window.currentRow
        )
        return hll_sketch_estimate(hll_union_agg("buyers").over(window))

    return monthly_sketches.select(
        "order_month",
        "order_count",
        hll_sketch_estimate("buyers").alias("month_buyers"),
        estimate_buyers_since(-2).alias("quarter_buyers"),
        estimate_buyers_since(Window.unboundedPreceding).alias("total_buyers"),
    )
