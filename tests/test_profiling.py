from itertools import combinations_with_replacement
from random import Random

import pytest

from cupel.operators.profiling import (
    find_foreign_keys,
    profile_columns,
    rank_key_candidates,
)
from tests.support import make_df, get_executed_plan, collect_sorted


def test_finds_foreign_keys_among_more_than_64_columns(spark):
    filler_columns = [f"'filler' AS c{i}" for i in range(63)]
    wide_df = spark.range(4).selectExpr(
        *filler_columns, "id AS part", "id + 2 AS spare"
    )
    parts_df = make_df(
        spark,
        "part string, replaces string",
        [(" 1 ", None), ("2", "1"), ("2", ""), ("3", "9")],
    )
    assert collect_sorted(
        find_foreign_keys({"wide": wide_df, "parts": parts_df}, {"parts": "part"})
    ) == [
        ("parts", "replaces", 2, "parts", 1, 0.5),
        ("wide", "part", 4, "parts", 3, 0.75),
        ("wide", "spare", 4, "parts", 2, 0.5),
    ]


def test_high_cardinality_column_pairs_are_repartitioned_and_counted_exactly(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr("cupel.operators.profiling.MANY_VALUES", 100)
    df = spark.range(6000).selectExpr(
        "string(id % 2) AS side", "if(id < 2000, 'hot', string(id DIV 4)) AS code"
    )
    ranked_df = rank_key_candidates(
        {"things": df.union(make_df(spark, "side string, code string", [("0", " ")]))}
    )
    assert "REPARTITION_BY_COL" in get_executed_plan(ranked_df)
    assert collect_sorted(ranked_df.drop("dataset")) == [
        ("code", 1, 4999, 1001, 2),
        ("side", 0, 5999, 2, 3),
        ("side,code", 1, 3998, 2002, 1),
    ]


@pytest.mark.parametrize(
    "max_repeated",
    [0, 100, 10_000],
    ids=["unique column", "two columns", "all columns"],
)
def test_key_candidate_counts_are_exact_when_unique_values_skip_pairing(
    spark, at_scale, monkeypatch, max_repeated
):
    monkeypatch.setattr("cupel.operators.profiling.MANY_VALUES", 100)
    monkeypatch.setattr("cupel.operators.profiling.MAX_REPEATED_VALUES", max_repeated)
    rng = Random(4)
    columns = ["kind", "serial", "code", "stamp"]
    rows = [
        (
            rng.choice(["a", "b", " ", None]),
            str(i),
            f" {i % 1950}",
            str(rng.randrange(4000)),
        )
        for i in range(2000)
    ]
    rows += [("a", None, "only", ""), ("b", "last", None, None)]

    def compute_expected_counts(key_columns):
        keys = [
            tuple((row[columns.index(name)] or "").strip() for name in key_columns)
            for row in rows
        ]
        complete_keys = list(filter(all, keys))
        return (
            ",".join(key_columns),
            len(rows) - len(complete_keys),
            len(complete_keys) - len(set(complete_keys)),
            len(set(complete_keys)),
        )

    ranked_df = rank_key_candidates(
        {
            "things": make_df(
                spark, ", ".join(f"{name} string" for name in columns), rows
            )
        }
    )
    expected = sorted(
        compute_expected_counts(dict.fromkeys(pair))
        for pair in combinations_with_replacement(columns, 2)
    )
    assert collect_sorted(ranked_df.drop("dataset", "key_rank")) == expected


def test_profile_finds_most_frequent_values_without_sort_aggregate(spark):
    df = make_df(
        spark,
        "code string, note string",
        [("b", None), (" b", ""), ("a", " "), ("a ", None), ("ccc", None)],
    )
    profile_df = profile_columns({"things": df, "nothing": df.select("code").limit(0)})
    assert "SortAggregate" not in get_executed_plan(profile_df)
    assert collect_sorted(profile_df) == [
        ("nothing", "code", 0, 0, 0, None, None, None, True, True),
        ("things", "code", 5, 0, 3, 3, "a", 2, True, False),
        ("things", "note", 5, 5, 0, None, None, None, False, True),
    ]


def test_large_source_is_profiled_with_small_partitions(spark, at_scale, monkeypatch):
    def get_partition_size_settings():
        conf_keys = (
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        )
        return [spark.conf.get(key, None) for key in conf_keys]

    captured_settings = []
    monkeypatch.setattr(
        "cupel.operators.profiling.materialize",
        lambda df: captured_settings.extend(get_partition_size_settings()) or df,
    )
    profile_df = profile_columns({"things": spark.range(1000)})
    assert collect_sorted(profile_df) == [
        ("things", "id", 1000, 0, 1000, 3, "0", 1, True, True)
    ]
    assert (captured_settings, get_partition_size_settings()) == (
        ["8m", "8m"],
        [None, None],
    )
