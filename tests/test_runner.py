"""Tests for the pipeline stages, from source files to stored tables. All customer and sales data is synthetic."""

from dataclasses import replace
from datetime import datetime

import pytest

from cupel import ConfigError, Lakehouse, MissingDataError, run
from cupel.errors import RetriesExhaustedError
from cupel.jobs.monitoring import run_restart_points
from cupel.jobs.quality import revenue_bridge
from cupel.jobs.revenue import revenue_by_month, top_customers
from cupel.operators.merge import DELIVERY_NO, UpsertLastWriteWins
from cupel.plans import silver
from cupel.plans.watermarking import WatermarkTracker, append_changed_rows
from tests.support import dataset, make_df, get_executed_plan, collect_sorted

SHOP_FILES = {
    "customers.csv": """customer_id,first_name,last_name,email,city,state,country,signup_date,updated_at
C1,Ada,Holm,,Harlow,CO,US,2024-01-01,2024-01-02
C2,Bruno,Eze, BRUNO@EXAMPLE.COM ,Harlow,,US,2024-01-01,2024-03-01T05:30:00+05:30
C1,Ada,Holm,ada@example.com,Harlow,CO,US,2024-01-01,2024-01-03
""",
    "products.json": """[
  {"product_id": "P1", "product_name": "Lamp", "category": "Home", "price": 10.005,
   "created_at": null, "updated_at": "2024-01-01"},
  {"product_id": "P2", "product_name": "Atlas", "category": "Books", "price": "-1", "updated_at": "2024-01-01"}
]""",
    "orders.csv": """order_id,customer_id,order_timestamp,status,order_total,updated_at
O1,C2,2024-01-31T23:30:00-01:00,shipped,20.02,2024-02-01
O2,C1,2024-03-05,cancelled,5,2024-03-05
O1,C2,2024-01-31,shipped,99,2024-02-02
""",
    "order_items.csv": """order_item_id,order_id,product_id,quantity,unit_price,line_total
L1,O1,P1,2.9,10.01,20.02
L2,O2,P2,1,5,5
L3,O2,P1,0.5,1,1
""",
    "payments.csv": """payment_id,order_id,payment_method,payment_status,amount,payment_timestamp
Y1,O1,card,paid,20.02,
Y2,O2,card,refunded,five,2024-03-06
""",
}


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, text in SHOP_FILES.items():
        (landing_dir / name).write_text(text)
    return landing_dir


@pytest.fixture
def outages(monkeypatch):
    """Return a list of exceptions to inject. Each Silver attempt on orders pops and raises one until it is empty."""
    failures, original_refine = [], silver.refine

    def flaky_refine(lake, config, raw_df, run_id, **kwargs):
        if config.name == "orders" and failures:
            raise failures.pop()
        return original_refine(lake, config, raw_df, run_id, **kwargs)

    monkeypatch.setattr(silver, "refine", flaky_refine)
    return failures


def get_stage_statuses(lake, run_id):
    return [
        f"{attempt.stage} {attempt.status}" for attempt in lake.runs.attempts(run_id)
    ]


def stock(source_path, incremental=None, **source_options):
    return dataset(
        source={"path": str(source_path), "format": "csv", **source_options},
        primary_key=["sku"],
        incremental={"enabled": True, "column": "seen", **(incremental or {})},
    )


def load(lake, config, text=None):
    if text is not None:
        with open(config.source.path, "w") as file:
            file.write("sku,units,seen\n" + text)
    report_df = run(lake, "bronze", mode="user", config=[config]).reports["bronze"]
    return collect_sorted(report_df.selectExpr("records_read", "timestamp(watermark)"))[
        0
    ]


def read_bronze_stock(lake):
    return collect_sorted(lake.table("bronze", "things").read(), "sku", "units")


@pytest.mark.parametrize("failures", [2, 3])
def test_stage_is_retried_at_most_twice_across_restarts(
    lake, landing, outages, failures
):
    def run_silver_stage(retries):
        run(lake, "silver", datasets=["orders"], run_id="flaky", retries=retries)

    run(lake, "bronze", source_dir=str(landing), datasets=["orders"])
    outages.extend([OSError("disk gone")] * failures)
    with pytest.raises(OSError):
        run_silver_stage(retries=0)
    if failures == 2:
        run_silver_stage(retries=5)
        assert get_stage_statuses(lake, "flaky") == [
            "silver FAILED",
            "silver FAILED",
            "silver SUCCESS",
        ]
    else:
        with pytest.raises(OSError):
            run_silver_stage(retries=5)
        with pytest.raises(RetriesExhaustedError):
            run_silver_stage(retries=5)
        assert get_stage_statuses(lake, "flaky") == ["silver FAILED"] * 3


@pytest.mark.parametrize(
    ("stage", "options", "error", "message"),
    [
        ("bronze", {"datasets": ["returns"]}, ConfigError, "Unknown datasets"),
        ("bronze", {"mode": "user"}, ConfigError, "needs a dataset config"),
        (
            "bronze",
            {"source_dir": "/no/such/folder"},
            MissingDataError,
            "customers.csv",
        ),
        ("silver", {}, MissingDataError, "run the bronze stage first"),
        ("gold", {}, MissingDataError, "run the silver stage first"),
        ("gold", {"mode": "user", "config": {}}, ConfigError, "Only demo mode"),
    ],
)
def test_non_retryable_error_is_logged_once(lake, stage, options, error, message):
    with pytest.raises(error, match=message):
        run(lake, stage, run_id="refused", **options)
    assert collect_sorted(
        lake.runs.read().selectExpr(
            "run_id", "stage", "status", "finished_at >= started_at"
        )
    ) == [("refused", stage, "FAILED", True)]


def test_supports_zone_paths_outside_root_and_custom_view_names(
    spark, tmp_path, landing
):
    lake = Lakehouse(
        spark, str(tmp_path / "lake"), {"quarantine": str(tmp_path / "restricted")}
    )
    source = {"path": str(landing / "orders.csv"), "format": "csv"}
    config = dataset(source=source, primary_key=["order_id"], output={"table": "sales"})
    assert list(run(lake, mode="user", config=[config]).reports) == ["bronze", "silver"]
    assert lake.register_views() == ["sales", "silver_things", "quarantine_things"]
    assert all(
        "/restricted/" in file for file in spark.table("quarantine_things").inputFiles()
    )
    assert collect_sorted(
        spark.table("quarantine_things"), "order_total", "failed_rule"
    ) == [("99", "duplicate_primary_key")]


def test_merges_are_idempotent_and_watermark_never_decreases(lake, tmp_path):
    config = stock(tmp_path / "stock.csv")
    assert load(lake, config, "a,1,soon\na,2,\n") == (2, None)
    assert load(lake, config) == (2, None)
    assert read_bronze_stock(lake) == [("a", "1"), ("a", "2")]

    assert load(lake, config, "b,3,2024-05-01T12:00:00.000001\n") == (
        1,
        datetime(2024, 5, 1, 12, 0, 0, 1),
    )
    for _ in range(2):
        assert load(lake, config, "a,4,2024-01-02\na,5,2024-01-01\n,6,\n")[
            1
        ] == datetime(2024, 5, 1, 12, 0, 0, 1)
        assert read_bronze_stock(lake) == [
            (None, "6"),
            ("a", "5"),
            ("a", "5"),
            ("b", "3"),
        ]


def test_reordered_records_load_as_new_batch_without_duplicating_null_key_rows(
    lake, tmp_path
):
    config = stock(tmp_path / "stock.csv")
    for csv_text, expected_units in (
        ("k,0,\n", "0"),
        ("k,a,\nk,b,\n,x,\n", "b"),
        ("k,b,\nk,a,\n,x,\n", "a"),
    ):
        load(lake, config, csv_text)
        assert read_bronze_stock(lake)[-1] == ("k", expected_units)
    assert read_bronze_stock(lake) == [(None, "x"), ("k", "a")]


def test_watermark_advances_only_after_merged_table_is_written(
    lake, tmp_path, monkeypatch
):
    config = stock(tmp_path / "stock.csv")
    load(lake, config, "a,1,2024-05-01\n")
    previous_watermark = lake.watermarks.get("things")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(UpsertLastWriteWins, "apply", lambda *_: 1 / 0)
        load(lake, config, "a,2,2024-06-01\n")
    assert (lake.watermarks.get("things"), read_bronze_stock(lake)) == (
        previous_watermark,
        [("a", "1")],
    )
    assert (load(lake, config), read_bronze_stock(lake)) == (
        (1, datetime(2024, 6, 1)),
        [("a", "2")],
    )


def test_skip_older_accounts_for_every_row_and_loads_rows_at_watermark(lake, tmp_path):
    config = stock(tmp_path / "stock.csv", {"skip_older": True})
    load(lake, config, "a,1,2024-05-01\nc,9,\n")
    (tmp_path / "stock.csv").write_text(
        "sku,units,seen\na,2,2024-04-30\nb,3,2024-05-01\nd,4,soon\n"
    )
    report_df = run(lake, "bronze", mode="user", config=[config]).reports["bronze"]
    assert collect_sorted(
        report_df, "records_read", "records_skipped", "records_set_aside"
    ) == [(3, 1, 1)]
    assert read_bronze_stock(lake) == [("a", "1"), ("b", "3")]
    assert collect_sorted(lake.table("quarantine", "things_undated").read(), "sku") == [
        ("c",),
        ("d",),
    ]


def test_batch_directories_are_loaded_once_in_name_order(lake, tmp_path):
    def write_batch(dir_name, csv_text):
        (tmp_path / "in" / dir_name).mkdir(parents=True)
        (tmp_path / "in" / dir_name / "stock.csv").write_text(
            "sku,units,seen\n" + csv_text
        )

    config = stock(tmp_path / "in", deliveries=True)
    write_batch("day 3", "a,3,\n")
    write_batch("day 1", "a,1,\n,0,\n")
    assert load(lake, config)[0] == 3
    write_batch("day 2", "b,2,\n")
    assert [load(lake, config)[0] for _ in range(2)] == [1, 0]
    assert read_bronze_stock(lake) == [(None, "0"), ("a", "3"), ("b", "2")]


def test_backlog_supports_empty_batches_and_schema_evolution(lake, tmp_path):
    csv_texts = [
        "sku,units\n",
        "sku,units\na,1\na,2\nb,1\n",
        "sku,units\nb,3\n",
        "sku,units,seen\nc,4,2024-05-01\n",
    ]
    for batch_no, csv_text in enumerate(csv_texts):
        (tmp_path / "in" / str(batch_no)).mkdir(parents=True)
        (tmp_path / "in" / str(batch_no) / "stock.csv").write_text(csv_text)
    assert load(lake, stock(tmp_path / "in", deliveries=True)) == (
        5,
        datetime(2024, 5, 1),
    )
    assert read_bronze_stock(lake) == [("a", "2"), ("b", "3"), ("c", "4")]
    ingested_rows = collect_sorted(
        lake.deliveries("things").read(), DELIVERY_NO, "sku", "seen"
    )
    assert ingested_rows[-2:] == [(2, "b", None), (3, "c", "2024-05-01")]
    # Expect two passes over batches with different schemas, plus one rewrite.
    assert len((lake.table("bronze", "things").location / "data").matches("*=*")) == 3


def test_silver_reruns_with_same_run_id_when_bronze_or_config_changes(lake, tmp_path):
    def run_and_count_valid(config):
        report_df = run(
            lake, "silver", mode="user", config=[config], run_id="nightly"
        ).reports["silver"]
        return report_df.first().valid_records

    config = stock(tmp_path / "stock.csv")
    load(lake, config, "a,1,\n")
    assert run_and_count_valid(config) == 1
    load(lake, config, "b,,\n")
    assert run_and_count_valid(config) == 2
    assert run_and_count_valid(replace(config, required_columns=("units",))) == 1


def test_typed_watermark_is_pushed_down_to_parquet_scan_and_replay_is_idempotent(
    spark, lake
):
    config = stock("unused")
    changes_table = lake.table("bronze", "changed")
    first_df = lake.store(
        "bronze",
        "first",
        make_df(spark, "sku string, seen long", [("a", 9), ("b", 10)]),
    )
    second_df = lake.store(
        "bronze",
        "second",
        make_df(spark, "sku string, seen long", [("c", 2), ("d", 10), ("e", 11)]),
    )
    for label, batch_df in (
        ("first", first_df),
        ("second", second_df),
        ("second", second_df),
    ):
        append_changed_rows(changes_table, lake.watermarks, config, batch_df, label)
    assert collect_sorted(changes_table.read(), "sku", "watermark_used") == [
        ("a", None),
        ("b", None),
        ("d", 10),
        ("e", 10),
    ]
    tracker = WatermarkTracker(lake.watermarks.get("things"), config, second_df.schema)
    assert "GreaterThanOrEqual(seen,11)" in get_executed_plan(
        tracker.changed_rows(second_df)
    )
