"""Data quality reports on rejected rows, rejection reasons and revenue impact."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    split,
    when,
    zeroifnull,
)

from cupel.config import DatasetConfig
from cupel.functions import is_blank, utc_month
from cupel.jobs.revenue import aggregate_customer_totals
from cupel.operators.cleaning import clean
from cupel.operators.joins import lookup_join
from cupel.operators.schemas import union_all
from cupel.operators.validation import (
    VIOLATES_BUSINESS_RULE,
    IS_DUPLICATE,
    HAS_MISSING_VALUE,
    count_row_check_changes,
    count_outcome_changes,
    validate_rows,
    has_same_dedup_config,
    quality_counts,
    passes_row_checks,
)
from cupel.shop.model import (
    ARRIVAL_ORDER_COLUMNS,
    DATASETS,
    PRIMARY_KEYS,
    SOURCE_COLUMNS,
)
from cupel.shop.tables import CONFIGS, UPDATE_TABLES, Shop, open_shop

# Strict variants of the configs that have optional columns, with every column required.
STRICT_CONFIGS = tuple(
    replace(config, required_columns=SOURCE_COLUMNS[name])
    for name, config in CONFIGS.items()
    if config.required_columns != SOURCE_COLUMNS[name]
)


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed rows, rows failing only that check, and the failure rate for each dataset and check."""
    shop = open_shop(spark, data_dir)
    outcome_counts = (
        union_all(
            shop.evaluated(name).select(lit(name).alias("dataset"), "failed_rule")
            for name in DATASETS
        )
        .groupBy("dataset", "failed_rule")
        .count()
    )
    # The data is now aggregated to one row per dataset and combination of failed rules.
    return (
        outcome_counts.withColumn(
            "input_records", F.sum("count").over(Window.partitionBy("dataset"))
        )
        .filter("failed_rule != ''")
        .withColumn("label", explode(split("failed_rule", ";")))
        .groupBy("dataset", "label")
        .agg(
            F.sum("count").alias("failed_rows"),
            expr("sum(if(failed_rule = label, count, 0)) AS sole_reason_rows"),
            expr("sum(count) / max(input_records) AS share_of_input"),
        )
    )


def config_change_impact(
    spark: SparkSession,
    data_dir: str,
    proposed_configs: Iterable[DatasetConfig] = STRICT_CONFIGS,
) -> DataFrame:
    """Dry-run config changes and count the rows that would enter or leave quarantine, by reason.

    An empty ``failed_before`` or ``failed_after`` means the row passes to Silver. The default configs make
    every column required.
    """
    shop = open_shop(spark, data_dir)

    def compute_impact(config: DatasetConfig) -> DataFrame:
        new_config = replace(
            config, sequence_columns=CONFIGS[config.name].sequence_columns
        )
        baseline = shop.evaluated(config.name)
        if has_same_dedup_config(CONFIGS[config.name], new_config):
            changes = count_row_check_changes(baseline, new_config)
        else:
            changes = count_outcome_changes(
                baseline,
                validate_rows(clean(shop.raw(config.name), new_config), new_config),
                "row_id",
            )
        return changes.select(lit(config.name).alias("dataset"), "*")

    return union_all(map(compute_impact, proposed_configs))


def batch_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incremental batch independently and compare its invalid rate with the previous batch's."""
    shop = open_shop(spark, data_dir)

    def validate_batches(name: str) -> DataFrame:
        evaluated = validate_rows(
            shop.cleaned_updates(name), CONFIGS[name], within=["batch_no"]
        )
        return evaluated.select(lit(name).alias("dataset"), "batch_no", "failed_rule")

    batch_window = Window.partitionBy("dataset").orderBy("batch_no")
    return (
        union_all(map(validate_batches, UPDATE_TABLES))
        .groupBy("dataset", "batch_no")
        .agg(*quality_counts())
        .selectExpr(
            "* EXCEPT (valid_records)",
            "invalid_records / input_records AS invalid_rate",
        )
        .withColumn("previous_invalid_rate", lag("invalid_rate").over(batch_window))
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose first row was invalid, with their first valid row, if any, and affected order totals."""
    shop = open_shop(spark, data_dir)
    quarantined_customers = (
        _validate_changes(shop, "customers")
        .groupBy("customer_id")
        .agg(
            expr("min(struct(row_id, is_sound)) FILTER (WHERE batch_no = 0) AS first"),
            expr(
                "min(struct(batch_no, row_id, email)) FILTER (WHERE is_sound) AS repair"
            ),
        )
        .filter("NOT first.is_sound")
    )
    return quarantined_customers.join(
        aggregate_customer_totals(shop.valid("orders")), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "first.row_id AS failed_row_id",
        "repair.batch_no AS recovered_batch_no",
        "repair.row_id AS recovered_row_id",
        "repair.email",
        "coalesce(order_count, 0) AS waiting_orders",
        "coalesce(lifetime_revenue, 0) AS waiting_revenue",
    )


def delivery_validity_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IDs that incremental batches make valid, make invalid, insert, or leave with the same validity.

    Each ID's first row in the initial load is compared with its last incremental row. A merge applies that row
    even if it is invalid, so ``broken`` IDs are dropped from Silver at the next refresh.
    """
    shop = open_shop(spark, data_dir)

    def get_validity_flags(dataset: str) -> DataFrame:
        df = _validate_changes(shop, dataset).select(
            lit(dataset), PRIMARY_KEYS[dataset], *ARRIVAL_ORDER_COLUMNS, "is_sound"
        )
        return df.toDF("dataset", "id", *ARRIVAL_ORDER_COLUMNS, "is_sound")

    validity_transition = expr("""CASE
        WHEN was_sound IS NULL THEN if(is_sound, 'new_sound', 'new_unsound')
        WHEN was_sound THEN if(is_sound, 'still_sound', 'broken')
        ELSE if(is_sound, 'repaired', 'still_unsound')
    END""")
    return (
        union_all(map(get_validity_flags, UPDATE_TABLES))
        .groupBy("id", "dataset")
        .agg(
            expr("min_by(is_sound, row_id) FILTER (WHERE batch_no = 0) AS was_sound"),
            expr(
                "max_by(is_sound, (batch_no, row_id)) FILTER (WHERE batch_no > 0) AS is_sound"
            ),
        )
        .filter("is_sound IS NOT NULL")
        .groupBy("dataset", validity_transition.alias("shift"))
        .agg(count("*").alias("id_count"))
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly source order amounts into rejected, orphaned and attributed revenue."""
    shop = open_shop(spark, data_dir)
    customers = shop.valid("customers").select(
        "customer_id", lit(True).alias("has_customer")
    )
    orders = lookup_join(
        shop.evaluated("orders"),
        customers,
        ["customer_id"],
        spread_by=["row_id"],
        drawn_from=shop.cleaned("orders"),
    )
    month = coalesce(utc_month("order_timestamp"), lit("unknown"))
    bucket = (
        when(expr(IS_DUPLICATE), "duplicate")
        .when(expr(HAS_MISSING_VALUE), "missing_value")
        .when(expr(VIOLATES_BUSINESS_RULE), "negative_total")
        .when(col("has_customer"), "attributed")
        .otherwise("no_customer")
    )
    return orders.groupBy(month.alias("order_month"), bucket.alias("bucket")).agg(
        count("*").alias("row_count"), zeroifnull(F.sum("order_total")).alias("amount")
    )


def _validate_changes(shop: Shop, dataset: str) -> DataFrame:
    """Return cleaned rows with a non-blank ID from all batches; ``is_sound`` flags those passing row-level checks."""
    df = shop.cleaned_changes(dataset).filter(~is_blank(PRIMARY_KEYS[dataset]))
    return df.withColumn("is_sound", passes_row_checks(df.schema, CONFIGS[dataset]))
