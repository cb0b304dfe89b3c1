"""Query plan tests for column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from cupel.jobs.duplicates import dedupe_latest_payments
from cupel.jobs.profiling import source_preview
from cupel.jobs.quality import STRICT_CONFIGS, config_change_impact
from cupel.jobs.revenue import top_customers
from cupel.operators.history import build_scd2_history
from cupel.shop.model import CUSTOMER_TRACKING
from cupel.shop.tables import Shop, iter_batches
from tests.support import get_executed_plan, settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.fixture
def shop(spark, sample_shop):
    return Shop(spark, sample_shop)


def test_report_prunes_columns_not_needed_for_output_or_validation(spark, sample_shop):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: (.*)", get_executed_plan(top_customers(spark, sample_shop))
        )
    )
    assert "order_total" in read_schemas and "first_name" in read_schemas
    assert "status" not in read_schemas and "city" not in read_schemas


def test_preview_pushes_down_row_id_filter(spark, sample_shop):
    assert (
        get_executed_plan(source_preview(spark, sample_shop)).count(
            "LessThanOrEqual(row_id,"
        )
        == 5
    )


def test_batch_filter_is_pushed_down_to_scan(shop):
    batch_no, batch_df = next(iter_batches(shop.updates("orders")))
    assert f"EqualTo(batch_no,{batch_no})" in get_executed_plan(batch_df)


def test_validation_scd2_history_and_deduplication_each_shuffle_once(
    spark, shop, sample_shop
):
    result_dfs = [
        shop.evaluated("order_items"),
        build_scd2_history(shop.cleaned_changes("customers"), CUSTOMER_TRACKING),
        dedupe_latest_payments(spark, sample_shop),
    ]
    assert [get_executed_plan(df).count("Exchange") for df in result_dfs] == [1, 1, 1]


def test_config_change_impact_scans_and_ranks_each_table_once(spark, sample_shop):
    plan = get_executed_plan(config_change_impact(spark, sample_shop))
    assert plan.count("FileScan") == plan.count("Window [") == len(STRICT_CONFIGS)
    assert "Join" not in plan
