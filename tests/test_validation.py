from datetime import date
from decimal import Decimal

import pytest

from cupel import ConfigError
from cupel.operators.cleaning import clean
from cupel.operators.validation import (
    count_outcome_changes,
    validate_rows,
    quality_counts,
    filter_by_row_checks,
    split,
    get_valid_rows,
)
from tests.support import dataset, make_df, get_executed_plan, collect_sorted

COLUMNS = "line int, id string, email string, amount int"
ROWS = [
    (1, "a", "a@example.com", 5),
    (2, "a", "a@example.com", 9),
    (3, "b", " ", 5),
    (4, "b", "b@example.com", 5),
    (5, None, None, 0),
    (6, None, "c@example.com", -1),
    (7, "", "d@example.com", 5),
    (8, "A", "a@example.com", None),
]


def rule(name, operator, value, column="amount"):
    return {"name": name, "column": column, "operator": operator, "value": value}


def make_accounts_config(**overrides):
    rules = [
        rule("positive", "greater_than", 0),
        rule("not_negative", "greater_than_or_equal", 0),
    ]
    return dataset(
        primary_key=["id"],
        required_columns=["id", "email"],
        sequence_columns=["line"],
        quality_rules=rules,
        **overrides
    )


def test_clean_trims_casts_and_lowercases_existing_columns(spark):
    config = dataset(
        type_casts={"net.price": "decimal(12,2)", "units": "integer", "absent": "int"},
        normalization={"lowercase_columns": ["e mail", "absent"]},
    )
    schema = "`e mail` string, `net.price` string, units double, note string"
    df = make_df(spark, schema, [(" É@X ", " 1.5", 9e99, " \t ")])
    assert collect_sorted(clean(df, config)) == [("é@x", Decimal("1.50"), None, "\t")]


def test_clean_rejects_lowercasing_numeric_column(spark):
    with pytest.raises(ConfigError, match="'id', which is not text"):
        clean(spark.range(1), dataset(normalization={"lowercase_columns": ["id"]}))


def test_failed_rules_are_listed_in_deterministic_order(spark):
    assert dict(
        collect_sorted(
            validate_rows(make_df(spark, COLUMNS, ROWS), make_accounts_config()),
            "line",
            "failed_rule",
        )
    ) == {
        1: "",
        2: "duplicate_primary_key",
        3: "required_value:email",
        4: "duplicate_primary_key",
        5: "required_value:id;required_value:email;primary_key_null:id;business_rule:positive",
        6: "required_value:id;primary_key_null:id;duplicate_primary_key;"
        "business_rule:positive;business_rule:not_negative",
        7: "required_value:id;primary_key_null:id",
        8: "",
    }


def test_row_can_count_toward_multiple_failure_categories(spark):
    counts = (
        validate_rows(make_df(spark, COLUMNS, ROWS), make_accounts_config())
        .agg(*quality_counts())
        .first()
        .asDict()
    )
    assert counts == {
        "input_records": 8,
        "valid_records": 2,
        "invalid_records": 6,
        "duplicates_removed": 3,
        "null_failures": 4,
        "business_rule_failures": 2,
    }


@pytest.mark.parametrize(
    ("deduplication", "survivors"),
    [
        ({}, [1, 8]),
        ({"scope": "valid_only"}, [1, 4, 8]),
        ({"keep": "latest"}, [2, 8]),
        ({"columns": ["email"]}, [1]),
        ({"columns": ["id", "email"]}, [1, 8]),
    ],
)
def test_split_matches_get_valid_rows_regardless_of_partitioning(
    spark, deduplication, survivors
):
    config = make_accounts_config(
        deduplication=deduplication, timestamp_column="amount"
    )
    df = make_df(spark, COLUMNS, ROWS[::-1]).repartition(3)
    valid_df, invalid_df = split(validate_rows(df, config))
    assert (
        collect_sorted(valid_df)
        == collect_sorted(get_valid_rows(df, config))
        == [ROWS[line - 1] for line in survivors]
    )
    assert invalid_df.count() == len(ROWS) - len(survivors)


def test_rules_compare_strings_numerically_and_cast_bounds_to_column_type(spark):
    config = dataset(
        quality_rules=[
            rule("large", "greater_than", 9.5),
            rule("recent", "greater_than", date(2024, 1, 1), "day"),
        ]
    )
    df = make_df(
        spark,
        "amount string, day date",
        [("10", date(2024, 1, 2)), ("9", date(2024, 1, 1)), ("n/a", None)],
    )
    assert dict(collect_sorted(validate_rows(df, config), "amount", "failed_rule")) == {
        "10": "",
        "9": "business_rule:large;business_rule:recent",
        "n/a": "",
    }


def test_config_change_reports_rows_entering_and_leaving_quarantine(spark):
    df = make_df(spark, COLUMNS, [ROWS[line - 1] for line in (1, 3, 4, 8)])
    proposed_config = make_accounts_config(
        deduplication={"scope": "valid_only", "columns": ["email"]}
    )
    assert collect_sorted(
        count_outcome_changes(
            validate_rows(df, make_accounts_config()),
            validate_rows(df, proposed_config),
            "line",
        )
    ) == [
        ("", "duplicate_value:email", 1),
        ("duplicate_primary_key", "", 1),
    ]


def test_filter_by_row_checks_parses_each_value_once(spark):
    config = dataset(
        strict_casts=True,
        required_columns=["amount"],
        type_casts={"amount": "decimal(12,2)"},
    )
    raw_df = spark.range(3).selectExpr("if(id = 1, 'n/a', string(id)) AS amount")
    valid_df = filter_by_row_checks(clean(raw_df, config), config)
    assert collect_sorted(valid_df) == [(0,), (2,)]
    assert get_executed_plan(valid_df).count("RLIKE") == 1


def test_config_without_checks_accepts_all_rows(spark):
    assert (
        collect_sorted(get_valid_rows(make_df(spark, COLUMNS, ROWS), dataset())) == ROWS
    )


def test_error_lists_all_missing_configured_columns(spark):
    with pytest.raises(ConfigError, match="lacks configured columns: amount, email"):
        validate_rows(spark.range(1), make_accounts_config())


def test_deduplication_requires_row_order(spark):
    with pytest.raises(ConfigError, match="no row order"):
        validate_rows(spark.range(1), dataset(primary_key=["id"]))


def test_get_valid_rows_uses_single_shuffle_with_map_side_reduction(spark):
    plan = get_executed_plan(
        get_valid_rows(make_df(spark, COLUMNS, ROWS), make_accounts_config())
    )
    assert plan.count("Exchange") == 1
    assert "Partial" in plan.partition("Exchange")[2]
