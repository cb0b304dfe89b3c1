"""Profile the raw sources to help choose keys, required columns, casts and rule thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.functions import MONEY
from cupel.operators.profiling import (
    Sources,
    count_cast_failures,
    find_foreign_keys,
    preview,
    profile_columns,
    rank_key_candidates,
)
from cupel.operators.sketches import (
    estimate_distinct,
    estimate_frequent_values,
    estimate_quantiles,
)
from cupel.shop.model import DATASETS, FOREIGN_KEYS, PRIMARY_KEYS
from cupel.shop.tables import CONFIGS, open_shop

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 raw records of each source, with its column names and total row count."""
    shop = open_shop(spark, data_dir)
    return preview({name: shop.raw(name) for name in DATASETS}, "row_id")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact missing and distinct counts, max length and most frequent value for every source column."""
    return profile_columns(_read_raw_sources(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every source column to shortlist candidate keys in very large sources."""
    return estimate_distinct(_read_raw_sources(spark, data_dir))


def key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's columns and column pairs by how many rows would be quarantined if used as the key."""
    return rank_key_candidates(_read_raw_sources(spark, data_dir))


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source columns whose values match a dataset's primary key, to help choose star schema join keys.

    A ``matched_share`` just below 1 indicates a foreign key with some orphans; a low one, coincidental overlap.
    """
    return find_foreign_keys(_read_raw_sources(spark, data_dir), PRIMARY_KEYS)


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that each configured cast converts and those it would silently turn into null."""
    casts = {name: config.type_casts for name, config in CONFIGS.items()}
    return count_cast_failures(_read_raw_sources(spark, data_dir), casts)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the parseable values in every monetary column."""
    shop = open_shop(spark, data_dir)
    amounts = {
        name: shop.cleaned(name).select(money_columns)
        for name, config in CONFIGS.items()
        if (
            money_columns := [
                column
                for column, data_type in config.type_casts.items()
                if data_type == MONEY
            ]
        )
    }
    return estimate_quantiles(amounts, PERCENTILES)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot foreign key values that account for a large share of a source's rows, such as a guest account."""
    shop = open_shop(spark, data_dir)
    return estimate_frequent_values(
        {name: shop.raw(name).select(*keys) for name, keys in FOREIGN_KEYS.items()},
        share,
    )


def _read_raw_sources(spark: SparkSession, data_dir: str) -> Sources:
    shop = open_shop(spark, data_dir)
    return {name: shop.raw(name).drop("row_id") for name in DATASETS}
