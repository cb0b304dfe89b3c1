"""Lightweight statistical models for price outlier detection, revenue forecasting and customer segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, exp, lit, ln, log1p, stddev_samp, unix_date

from cupel.functions import asc, utc_date
from cupel.jobs.revenue import aggregate_customer_totals
from cupel.operators.forecast import forecast_daily_totals
from cupel.operators.joins import lookup_join
from cupel.operators.segments import fit_segmentation
from cupel.shop.tables import open_shop
from cupel.storage.lakehouse import Lakehouse
from cupel.storage.scratch import materialize

PRICE_DEVIATIONS = 3
FORECAST_WEEKS = 4
SEGMENTS = 5


def learned_price_bounds(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fit and store price bounds per category, and return the price outliers in incremental batches.

    Prices vary multiplicatively, so the bounds are computed on a log scale.
    """
    shop = open_shop(spark, data_dir)
    log_mean = avg(ln("price"))
    log_margin = PRICE_DEVIATIONS * stddev_samp(ln("price"))
    fitted_bounds = (
        shop.valid("products")
        .filter("price > 0")
        .groupBy("category")
        .agg(
            exp(log_mean - log_margin).alias("lower_bound"),
            exp(log_mean + log_margin).alias("upper_bound"),
            (F.min("price") < F.max("price")).alias("varies"),
        )
    )
    bounds = Lakehouse(spark, lake_dir).store(
        "gold", "price_bounds", fitted_bounds.filter("varies").drop("varies")
    )
    return (
        lookup_join(
            shop.cleaned_updates("products"),
            bounds,
            ["category"],
            spread_by=["row_id"],
            how="inner",
        )
        .filter("price >= 0 AND price NOT BETWEEN lower_bound AND upper_bound")
        .select(
            "row_id", "product_id", "category", "price", "lower_bound", "upper_bound"
        )
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue for the next four weeks using a trend and day-of-week seasonality."""
    orders = (
        open_shop(spark, data_dir)
        .valid("orders")
        .withColumn("date", utc_date("order_timestamp"))
    )
    forecast = forecast_daily_totals(orders, "date", "order_total", FORECAST_WEEKS)
    return forecast.withColumnRenamed("prediction", "predicted_revenue")


def customer_segments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Assign buyers to five RFM segments (recency, order count, lifetime revenue) and store the fitted model.

    Recency is the number of days between a customer's last order and the shop's last order.
    """
    shop = open_shop(spark, data_dir)
    valid_customers = shop.valid("customers").select(
        "customer_id", lit(True).alias("is_known")
    )
    totals = materialize(
        aggregate_customer_totals(shop.valid("orders")).join(
            valid_customers, "customer_id", "left"
        )
    )
    last_order_day = unix_date(utc_date("last_order_at"))
    recency = lit(totals.agg(F.max(last_order_day)).first()[0]) - last_order_day
    buyers = totals.filter("is_known").select(
        "customer_id", recency.alias("recency_days"), "order_count", "lifetime_revenue"
    )
    features = {
        name: log1p(name)
        for name in ("recency_days", "order_count", "lifetime_revenue")
    }
    model = fit_segmentation(
        buyers, features, SEGMENTS, bands=asc("lifetime_revenue", "customer_id")
    )
    Lakehouse(spark, lake_dir).table("gold", "customer_segment_model").replace(
        model.describe(spark)
    )
    return model.assign(buyers, "segment")
