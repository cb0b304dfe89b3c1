import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from cupel import ConfigError, Lakehouse, run
from cupel.config import Source
from cupel.jobs.demo import (
    demo_workflow_run,
    generate_change_batch,
    generate_demo_sources,
)
from cupel.operators.cleaning import clean
from cupel.operators.validation import filter_by_row_checks
from cupel.shop.demo_changes import change_batch
from cupel.shop.demo_data import DemoSpec, defect_count, demo_tables, write_demo_sources
from cupel.shop.model import SOURCE_COLUMNS
from cupel.shop.tables import CONFIGS, Shop
from cupel.sources.files import read_source
from tests.hostile_shop import ROWS
from tests.support import collect_sorted, settings


def collect_demo_tables(spark, spec):
    return {name: collect_sorted(df) for name, df in demo_tables(spark, spec).items()}


@pytest.mark.parametrize(
    ("rows", "percent", "count"),
    [(0, 1, 0), (1, 2, 1), (49, 1, 1), (150, 1, 2), (250, 1, 2)],
)
def test_defect_counts_round_half_to_even(rows, percent, count):
    assert defect_count(rows, percent) == count


def test_rejects_non_positive_table_sizes():
    with pytest.raises(ConfigError):
        DemoSpec(products=0)


def test_seeded_data_is_deterministic_across_partition_counts(spark):
    baseline = collect_demo_tables(spark, DemoSpec())
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert collect_demo_tables(spark, DemoSpec()) == baseline
    assert collect_demo_tables(spark, DemoSpec(seed=43))["orders"] != baseline["orders"]


def test_keys_and_amounts_are_consistent_across_tables(spark):
    tables = collect_demo_tables(spark, DemoSpec())
    prices = {row[0]: row[3] for row in tables["products"]}
    customer_ids = {row[0] for row in tables["customers"]}
    totals, line_counts = Counter(), Counter()
    for _, order_id, product_id, quantity, unit_price, line_total in tables[
        "order_items"
    ]:
        assert unit_price == prices[product_id] and Decimal(line_total) == int(
            quantity
        ) * Decimal(unit_price)
        totals[order_id] += Decimal(line_total)
        line_counts[order_id] += 1
    assert set(line_counts.values()) == {1, 2, 3, 4}
    assert {row[3] for row in tables["order_items"]} == set("12345")

    payments = {row[1]: row[3:5] for row in tables["payments"]}
    for order_id, customer_id, _, status, order_total, _ in tables["orders"]:
        assert customer_id in customer_ids and Decimal(order_total) == totals[order_id]
        assert payments[order_id] == (
            "refunded" if status == "cancelled" else "paid",
            order_total,
        )


@pytest.mark.parametrize(
    ("spec", "summary"),
    [
        (DemoSpec(), (101, 50, 303, 300, 1, 3, 2, 1, 1)),
        (DemoSpec(1, 1, 1), (2, 1, 2, 1, 1, 1, 1, 0, 1)),
    ],
)
def test_summary_counts_injected_defects(spark, tmp_path, spec, summary):
    assert collect_sorted(
        write_demo_sources(spark, spec, str(tmp_path)).drop("order_items")
    ) == [summary]


def test_demo_source_sizes_derive_from_input_row_counts(spark, hostile_shop):
    summary = generate_demo_sources(spark, hostile_shop).first()
    assert (summary.customers, summary.products, summary.payments) == (
        ROWS + ROWS // 100,
        ROWS,
        ROWS,
    )


def test_demo_workflow_is_idempotent(spark, tmp_path):
    for name, size in {"customers": 200, "products": 9, "orders": 300}.items():
        spark.range(size).toDF("row_id").write.parquet(f"{tmp_path}/raw_{name}.parquet")
    first_run, second_run = (
        demo_workflow_run(spark, str(tmp_path), f"{tmp_path}/lake")
        .orderBy("run_id")
        .collect()
    )
    assert first_run[1:] == second_run[1:]
    assert first_run.bronze_rows == 202 + 9 + 303 + first_run.fact_order_item_rows + 300
    assert first_run[2:7] == (4 + 2 + 3, 200 - 4, 9, 300, 300)
    assert (
        first_run.order_revenue == first_run.line_revenue == first_run.payment_total > 0
    )
    stages = [
        attempt.stage
        for attempt in Lakehouse(spark, f"{tmp_path}/lake").runs.attempts("run-2")
    ]
    assert stages == ["generate", "bronze", "silver", "gold"]


def test_downstream_stages_are_skipped_when_generate_exhausts_retries(
    lake, tmp_path, monkeypatch
):
    monkeypatch.setattr("cupel.shop.demo_data.demo_tables", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run(lake, source_dir=f"{tmp_path}/demo", generate=DemoSpec(), run_id="doomed")
    assert [
        (attempt.stage, attempt.status) for attempt in lake.runs.attempts("doomed")
    ] == [("generate", "FAILED")] * 3


def test_change_batch_contains_valid_updates_and_inserts(spark, hostile_shop, tmp_path):
    shop = Shop(spark, hostile_shop)
    report = {
        name: counts
        for name, *counts in collect_sorted(
            generate_change_batch(spark, hostile_shop, str(tmp_path))
        )
    }
    for name in ("customers", "orders"):
        valid_by_key = {
            row[0]: row
            for row in collect_sorted(shop.valid(name), *SOURCE_COLUMNS[name])
        }
        existing_keys = {
            key
            for (key,) in collect_sorted(shop.cleaned(name), SOURCE_COLUMNS[name][0])
        }
        batch_df = clean(
            read_source(spark, Source(f"{tmp_path}/{name}.csv", "csv", multiline=True)),
            CONFIGS[name],
        )
        batch_by_key = {
            row[0]: row
            for row in collect_sorted(filter_by_row_checks(batch_df, CONFIGS[name]))
        }

        sample_size = math.ceil(len(valid_by_key) / 100)
        assert (
            report[name] == [2 * sample_size, sample_size, sample_size]
            and len(batch_by_key) == 2 * sample_size
        )
        assert {row[-1] for row in batch_by_key.values()} == {datetime(2026, 1, 1)}
        assert (
            sum(
                key in valid_by_key and row[:-1] != valid_by_key[key][:-1]
                for key, row in batch_by_key.items()
            )
            == sample_size
        )
        assert len(batch_by_key.keys() - existing_keys) == sample_size


def test_change_batch_is_deterministic_per_seed(spark, sample_shop):
    baseline, same_seed_batch, other_seed_batch = (
        collect_sorted(change_batch(Shop(spark, sample_shop), "orders", seed=seed))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed_batch != other_seed_batch
