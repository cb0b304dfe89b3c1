import csv
import json
import re
from datetime import datetime
from decimal import Decimal

import pytest

from cupel import load_configs, run
from cupel.jobs.uploads import (
    TRANSACTIONS_CONFIG,
    propose_dataset_config,
    read_json_uploads,
)
from cupel.operators.inference import draft_configs
from cupel.plans.self_service import refresh_from_uploads
from cupel.shop.tables import Shop
from cupel.sources.uploads import cell, split_records, with_format
from tests.support import make_df, collect_sorted

HEADER = "transaction_id,customer_id,amount"


def uploads(spark, *files):
    """Build an uploads DataFrame from (dataset, file name, text) tuples, with increasing upload times."""
    rows = [
        (file_id, dataset_name, file_name, datetime(2024, 1, file_id), text)
        for file_id, (dataset_name, file_name, text) in enumerate(files, 1)
    ]
    schema = "file_id long, dataset_name string, file_name string, uploaded_at timestamp, file_text string"
    return make_df(spark, schema, rows)


def parse_csv(text):
    header, *records = list(
        csv.reader(line for line in re.split(r"\r?\n", text) if line)
    ) or [None]
    return [
        ([value or None for value in record], len(record) != len(header))
        for record in records
    ]


def parse_json(text):
    def parse_or_default(json_text, default):
        try:
            return json.loads(json_text)
        except ValueError:
            return default

    is_array = text.lstrip().startswith("[")
    records = (
        parse_or_default(text, [None])
        if is_array
        else [parse_or_default(line, None) for line in text.split("\n") if line.strip()]
    )
    return [
        (sorted(record), False) if isinstance(record, dict) else (None, True)
        for record in records
    ]


@pytest.mark.parametrize(
    ("file_format", "parse", "compared"),
    [
        ("csv", parse_csv, "cell_values"),
        ("json", parse_json, "sort_array(column_names)"),
    ],
)
def test_split_records_matches_standard_library_parsers(
    spark, hostile_shop, file_format, parse, compared
):
    uploads_df = with_format(Shop(spark, hostile_shop).uploads()).filter(
        f"file_format = '{file_format}'"
    )
    expected = [
        (file_id, record_no, *record)
        for file_id, text in collect_sorted(uploads_df, "file_id", "file_text")
        for record_no, record in enumerate(parse(text), 1)
    ]
    assert (
        collect_sorted(
            split_records(uploads_df).selectExpr(
                "file_id", "record_no", compared, "is_bad"
            )
        )
        == expected
    )


def test_json_accepts_scientific_notation_and_duplicate_keys(spark, tmp_path):
    texts = [
        '[{"amount": 1.5e2, "note": "x", "note": "x"}]',
        '{"amount": 2E-3}\n{"amount": NaN}\n{"amount": 1,}',
    ]
    uploads(spark, *(("sales", "a.json", text) for text in texts)).write.parquet(
        f"{tmp_path}/upload_files.parquet"
    )
    assert collect_sorted(
        read_json_uploads(spark, str(tmp_path)),
        "file_id",
        "record_no",
        "amount",
        "is_corrupt",
    ) == [
        (1, 1, Decimal(150), False),
        (2, 1, Decimal(0), False),
        (2, 2, None, True),
        (2, 3, None, True),
    ]


@pytest.mark.parametrize("layout", ["[{},\n{}]", "{}\n{}"])
def test_json_preserves_numeric_precision_and_does_not_parse_strings_as_objects(
    spark, tmp_path, layout
):
    first = r'{"amount": 2.6749999999999998, "note": "7, \"8]", "device": "{\"kind\":\"x\"}"}'
    second = '{"amount": 12345678.90, "fee":12.50 , "tags": [100.00,-1E3], "device": {"kind": "till"}}'
    uploads_df = uploads(spark, ("sales", "a.json", layout.format(first, second)))
    cells_df = split_records(with_format(uploads_df)).select(
        *map(cell, ["amount", "fee", "tags"])
    )
    assert collect_sorted(cells_df) == [
        ("12345678.90", "12.50", "[100.00,-1E3]"),
        ("2.6749999999999998", None, None),
    ]

    uploads_df.write.parquet(f"{tmp_path}/upload_files.parquet")
    assert collect_sorted(
        read_json_uploads(spark, str(tmp_path)), "amount", "note", "device_kind"
    ) == [
        (Decimal("2.67"), '7, "8]', None),
        (Decimal("12345678.90"), None, "till"),
    ]


def test_line_with_unclosed_quote_is_parsed_as_one_record(spark):
    uploads_df = with_format(uploads(spark, ("sales", "a.csv", 'a,b\n"open,1\n2,3\n')))
    assert collect_sorted(split_records(uploads_df), "record_no", "cell_values") == [
        (1, ['"open', "1"]),
        (2, ["2", "3"]),
    ]


def test_refresh_replaces_only_datasets_that_pass_validation(spark, lake):
    dataset_names = ("broken", "emptied", "idle", "renewed")
    first_df = uploads(
        spark, *((name, "a.csv", f"{HEADER}\nT1,C1,5\n") for name in dataset_names)
    )
    refresh_from_uploads(lake, first_df, TRANSACTIONS_CONFIG, "first")
    second_df = uploads(
        spark,
        ("broken", "b.csv", "transaction_id,amount\nT2,5\n"),
        ("emptied", "b.csv", HEADER),
        ("renewed", "b.csv", f"{HEADER}\nT2,C1,5\n"),
        ("renewed", "c.csv", f"{HEADER},note\n T3,C1,5, gift \nT3,C2,6,\n"),
        ("renewed", "d.xml", "<sale/>"),
    )
    report_df = refresh_from_uploads(lake, second_df, TRANSACTIONS_CONFIG, "second")
    assert collect_sorted(
        report_df, "dataset_name", "status", "input_records", "duplicates_removed"
    ) == [
        ("broken", "FAILED", None, None),
        ("emptied", "SUCCESS", 0, 0),
        ("renewed", "SUCCESS", 2, 1),
    ]
    assert collect_sorted(
        lake.table("silver", "transactions").read(), "dataset_name", "cell_values"
    ) == [
        ("broken", ["T1", "C1", "5"]),
        ("idle", ["T1", "C1", "5"]),
        ("renewed", ["T3", "C1", "5", "gift"]),
    ]


def test_refresh_rewrites_only_affected_bucket(spark, lake):
    def refresh(*dataset_names):
        uploads_df = uploads(
            spark, *((name, "a.csv", f"{HEADER}\nT1,C1,5\n") for name in dataset_names)
        )
        refresh_from_uploads(lake, uploads_df, TRANSACTIONS_CONFIG, "any")
        return set(lake.table("silver", "transactions").folders())

    before, after = refresh(*"abcdefgh"), refresh("a")
    assert len(before) > 3 and len(before - after) == 1
    assert lake.table("silver", "transactions").read().count() == 8


def test_inferred_config_runs_without_edits(spark, lake, tmp_path):
    lines = [f"C{i},{i:04},{i}.50,2024-01-02T03:04:05,{i % 3}," for i in range(20)]
    text = "\n".join(
        [
            "customer_id,sale_id,amount,paid_at,units,coupon",
            *lines,
            "C1,0001,n/a,2024-02-01T00:00:00,1,X",
        ]
    )
    (tmp_path / "new.csv").write_text(text)
    uploads_df = uploads(
        spark,
        ("sales", "old.csv", "sale_id,retired\n9999,x"),
        ("sales", "new.csv", text),
    )

    (draft,) = draft_configs(split_records(with_format(uploads_df))).collect()
    (tmp_path / "sales.yaml").write_text(draft.config)
    config = load_configs(tmp_path / "sales.yaml", str(tmp_path))["sales"]
    assert config.primary_key == config.deduplication.columns == ("sale_id",)
    assert config.required_columns == (
        "amount",
        "customer_id",
        "paid_at",
        "sale_id",
        "units",
    )
    assert config.type_casts == {
        "amount": "decimal(12,2)",
        "paid_at": "timestamp",
        "units": "int",
    }
    assert collect_sorted(
        run(lake, mode="user", config=[config]).reports["silver"]
    ) == [("sales", 21, 19, 2, 1, 1, 0)]


def test_column_missing_from_latest_file_is_cast_but_not_used_for_checks_or_deduplication(
    spark,
):
    timestamped_csv = "\n".join(
        ["sale_id,paid_at", *(f"S{i},2024-01-02T03:04:05" for i in range(20))]
    )
    uploads_df = uploads(
        spark,
        ("sales", "old.csv", timestamped_csv),
        ("sales", "new.csv", "sale_id\nS20"),
    )
    (draft,) = draft_configs(split_records(with_format(uploads_df))).collect()
    config = load_configs(json.loads(draft.config))["sales"]
    assert (config.type_casts, config.timestamp_column) == (
        {"paid_at": "timestamp"},
        "paid_at",
    )
    assert (config.checked_columns, config.deduplication.keep) == (["sale_id"], "first")


def test_inferred_configs_match_known_schema_of_sample_uploads(spark, sample_shop):
    drafts = propose_dataset_config(spark, sample_shop).collect()
    configs = [
        load_configs(json.loads(draft.config))[draft.dataset_name] for draft in drafts
    ]
    assert sum(
        config.primary_key == ("transaction_id",) for config in configs
    ) >= 0.9 * len(configs)
    assert sum(
        config.type_casts.get("amount") == "decimal(12,2)" for config in configs
    ) >= 0.9 * len(configs)
    assert sum(config.timestamp_column == "paid_at" for config in configs) >= 0.9 * len(
        configs
    )
    assert not any(
        "coupon" in config.required_columns or "note" in config.type_casts
        for config in configs
    )
