"""Tests that the Silver stage shuffles only potential duplicates in a large table."""

import pyarrow.parquet as pq
import pytest

from cupel.operators.cleaning import clean
from cupel.operators.validation import validate_rows
from cupel.plans.silver import read_outcomes, refine
from tests.support import dataset, collect_sorted

STOCK = {
    "primary_key": ["sku"],
    "required_columns": ["units"],
    "sequence_columns": ["line"],
}

pytestmark = pytest.mark.usefixtures("at_scale")


def test_rows_with_unique_keys_are_not_shuffled_or_sorted(spark, lake):
    raw_df = spark.range(0, 3000, 1, 1).selectExpr(
        "id AS line", "string(id % 2990) AS sku", "1 AS units"
    )
    assert (
        refine(lake, dataset(**STOCK), lake.store("bronze", "things", raw_df), "run")[
            "duplicates_removed"
        ]
        == 10
    )
    files = lake.table("silver", "things").read().inputFiles()
    assert list(range(10, 2990)) in [
        pq.read_table(file)["line"].to_pylist() for file in files
    ]


@pytest.mark.parametrize(("words", "scope"), [(8, "all"), (2**19, "valid_only")])
def test_validation_of_hot_null_and_padded_keys_matches_full_shuffle(
    spark, lake, monkeypatch, words, scope
):
    monkeypatch.setattr("cupel.operators.joins.FILTER_WORDS", words)
    sku_expr = "CASE id % 4 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE concat(id % 5600, repeat(' ', int(id % 3))) END AS sku"
    raw_df = spark.range(6000).selectExpr(
        "id AS line", sku_expr, "nullif(id % 9, 0) AS units"
    )
    config = dataset(**STOCK, deduplication={"scope": scope})
    refine(lake, config, raw_df, "run")
    expected_df = validate_rows(clean(raw_df, config), config)
    assert collect_sorted(
        read_outcomes(lake, "things"), *expected_df.columns
    ) == collect_sorted(expected_df)
