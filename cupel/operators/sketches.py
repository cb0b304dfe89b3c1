"""Approximate statistics for sources too large to profile exactly. Each scans once and shuffles only sketches."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
)

from cupel.functions import non_blank, quote
from cupel.operators.profiling import Sources
from cupel.operators.schemas import union_all

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# The top-k sketch tracks this many values per reported value to keep the count error low.
_SKETCH_CAPACITY_FACTOR = 40


def estimate_distinct(sources: Sources) -> DataFrame:
    """Return each column's exact ``row_count`` and ``missing_count``, and ``approx_distinct`` over trimmed values."""

    def build_aggs(name: str) -> list[Column]:
        value = non_blank(name)
        return [count(value), hll_sketch_agg(value, DISTINCT_SKETCH_BITS)]

    return _summarise_columns(sources, build_aggs, ["filled", "sketch"]).selectExpr(
        "dataset",
        "column_name",
        "row_count",
        "row_count - filled AS missing_count",
        "least(hll_sketch_estimate(sketch), filled) AS approx_distinct",
    )


def estimate_quantiles(sources: Sources, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles for each non-empty numeric column. ``approx_value`` is always a value from the column."""
    fractions = lit([percentile / 100 for percentile in percentiles])

    def build_aggs(name: str) -> list[Column]:
        return [
            count(quote(name)),
            percentile_approx(quote(name), fractions, QUANTILE_ACCURACY),
        ]

    by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        _summarise_columns(sources, build_aggs, ["value_count", "quantiles"])
        .select("*", explode(by_percentile).alias("percentile", "approx_value"))
        .select("dataset", "column_name", "percentile", "value_count", "approx_value")
    )


def estimate_frequent_values(sources: Sources, min_support: float) -> DataFrame:
    """Return each column's trimmed values that occur in at least a ``min_support`` fraction of rows.

    False positives are possible, but not below half of ``min_support``. Nulls count as empty strings.
    """
    top_k = math.ceil(2 / min_support)

    def build_aggs(name: str) -> list[Column]:
        value = coalesce(non_blank(name), lit(""))
        return [
            call_function(
                "approx_top_k", value, lit(top_k), lit(_SKETCH_CAPACITY_FACTOR * top_k)
            )
        ]

    return (
        _summarise_columns(sources, build_aggs, ["frequent"])
        .select(
            "dataset",
            "column_name",
            inline("frequent").alias("key_value", "approx_rows"),
            "row_count",
        )
        .filter(col("approx_rows") >= 0.75 * min_support * col("row_count"))
    )


def _summarise_columns(
    sources: Sources, build_aggs: Callable[[str], list[Column]], fields: Sequence[str]
) -> DataFrame:
    """Return one row per column with the source ``row_count`` and the ``build_aggs`` results named by ``fields``."""

    def summarise_source(dataset: str, df: DataFrame) -> DataFrame:
        entries = array(*(struct(lit(name), *build_aggs(name)) for name in df.columns))
        summary_df = df.agg(count("*").alias("row_count"), entries.alias("entries"))
        return summary_df.select(lit(dataset), "row_count", inline("entries"))

    output_cols = ["dataset", "row_count", "column_name", *fields]
    return union_all(
        summarise_source(dataset, df).toDF(*output_cols)
        for dataset, df in sources.items()
    )
