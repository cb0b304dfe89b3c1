import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest

from cupel import ConfigError
from cupel.functions import (
    checksum,
    constant,
    date_key,
    is_blank,
    parse_type,
    read_decimal,
    read_integer,
    read_time,
    surrogate_key,
    utc_date,
    utc_month,
)
from tests.support import make_df, collect_sorted, settings

# Synthetic input strings, many deliberately malformed, mapped to their expected parsed values.
TIMESTAMP_CASES = {
    "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-03-10 02:30:00.1234567": datetime(2024, 3, 10, 2, 30, 0, 123456),
    "\t2024-02-29 \n": datetime(2024, 2, 29),
    " 2024-01-01T00:00:00\r": datetime(2024, 1, 1),
    "2024-01-01T00:00:00Z": datetime(2024, 1, 1),
    "2024-01-01T03:00:00+05:30": datetime(2023, 12, 31, 21, 30),
    **dict.fromkeys(["", "now", "2024", "12:30:00", "2023-02-29", "31.01.2024"]),
    **dict.fromkeys(["2024-01-01T24:30:00", "2024-01-01\x85"]),
}
AMOUNT_CASES = {
    "1.005": Decimal("1.01"),
    "-1.005": Decimal("-1.01"),
    " +.5\t": Decimal("0.50"),
    "7.": Decimal("7.00"),
    "9999999999.994": Decimal("9999999999.99"),
    **dict.fromkeys(["9999999999.995", "1,50", "$1", "1 USD", "NaN", "", ".", "٣"]),
}
COUNT_CASES = {
    "2.9": 2,
    "-3.9": -3,
    "-.5": 0,
    " 8 ": 8,
    "0." + "9" * 50: 0,
    "2147483647.9": 2147483647,
    **dict.fromkeys(["2147483648", "two", "1.2.3", "-"]),
}


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (read_time, TIMESTAMP_CASES),
        (read_decimal, AMOUNT_CASES),
        (read_integer, COUNT_CASES),
    ],
)
def test_parses_valid_strings_and_returns_null_for_invalid_ones(
    spark, zone, ansi, read, cases
):
    with settings(
        spark, {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": zone}
    ):
        df = make_df(spark, "text string", zip(cases))
        assert dict(collect_sorted(df.select("text", read("text")))) == cases


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    cases = {None: True, "": True, "  ": True, "\t": False, "\xa0": False, " x": False}
    assert (
        dict(
            collect_sorted(
                make_df(spark, "text string", zip(cases)).select(
                    "text", is_blank("text")
                )
            )
        )
        == cases
    )


def test_date_parts_use_utc(spark):
    df = make_df(
        spark,
        "at timestamp",
        [(datetime(2024, 1, 1, 0, 30),), (datetime(1969, 12, 31, 23, 59, 59, 5),)],
    )
    assert collect_sorted(
        df.select(utc_date("at"), utc_month("at"), date_key(utc_date("at")))
    ) == [
        (date(1969, 12, 31), "1969-12", 19691231),
        (date(2024, 1, 1), "2024-01", 20240101),
    ]


@pytest.mark.parametrize(
    ("values", "element_type"),
    [
        (
            ["it's", "back\\slash\\", "${env:HOME}", "two\nlines", "50%_", "😀", None],
            "string",
        ),
        ([True], "boolean"),
        ([-3, 2**63 - 1], "bigint"),
        ([0.1], "double"),
        ([[1, 2], []], "array<int>"),
    ],
)
def test_constant_round_trips_values(spark, values, element_type):
    assert (
        spark.range(1).select(constant(values, f"array<{element_type}>")).first()[0]
        == values
    )


def test_surrogate_key_hashes_string_value_and_avoids_composite_key_collisions(spark):
    assert (
        spark.range(7, 8).select(surrogate_key(["id"])).first()[0]
        == hashlib.sha256(b"7").hexdigest()
    )
    pairs = [
        ("a,b", "c"),
        ("a", "b,c"),
        ("a", None),
        (None, "a"),
        ("a", "null"),
        ("a", ""),
    ]
    assert (
        make_df(spark, "x string, y string", pairs)
        .select(surrogate_key(["x", "y"]))
        .distinct()
        .count()
        == 6
    )


def test_checksum_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def compute_checksum(*rows):
        return (
            make_df(spark, "x string, y string", rows)
            .select(checksum(["x", "y"]))
            .first()[0]
        )

    assert compute_checksum(("a", "b"), ("c", None)) == compute_checksum(
        ("c", None), ("a", "b")
    )
    assert (
        len(
            {
                compute_checksum(("c", None)),
                compute_checksum((None, "c")),
                compute_checksum(*[("c", None)] * 3),
            }
        )
        == 3
    )


@pytest.mark.usefixtures("spark")
def test_unknown_type_raises_config_error():
    with pytest.raises(ConfigError, match="'money'"):
        parse_type("money")
