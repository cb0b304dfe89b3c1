"""Tests that a star schema refresh recomputes and shuffles only the rows a batch can affect."""

from dataclasses import replace

import pytest

from cupel import run
from cupel.operators import joins
from cupel.operators.star import Dimension, Fact
from cupel.plans.gold import refresh_star, run_gold
from tests.support import dataset, make_df, collect_sorted

DIM_MAKER = Dimension("dim_maker", "makers", ["maker"], ["town"], "maker_key")
FACT_GOODS = Fact("fact_goods", "goods", ["sku"], [DIM_MAKER], ["sku", "maker_key"])

pytestmark = pytest.mark.usefixtures("at_scale")


def test_recomputes_only_facts_whose_dimension_row_is_added_or_removed(
    lake, tmp_path, monkeypatch
):
    def write_source(name, csv_text):
        (tmp_path / f"{name}.csv").write_text(csv_text)
        key_column, required_column = csv_text.partition("\n")[0].split(",")
        source = {"path": str(tmp_path / f"{name}.csv"), "format": "csv"}
        config = dataset(
            source=source,
            primary_key=[key_column],
            required_columns=[required_column],
            incremental={"enabled": True},
        )
        return replace(config, name=name)

    def build_spy(fact, tables):
        recomputed_keys.extend(collect_sorted(tables[fact.source], "sku"))
        return original_build(fact, tables)

    recomputed_keys, original_build = [], Fact.build
    configs = [
        write_source(
            "makers", "maker,town\nmoved,a\nbroken,b\nrepaired,\nstuck,\nquiet,c\n"
        ),
        write_source(
            "goods",
            "sku,maker\n1,moved\n2,broken\n3,repaired\n4,stuck\n5,quiet\n6,new\n",
        ),
    ]
    run(lake, mode="user", config=configs)
    run_gold(lake, [DIM_MAKER, FACT_GOODS], "first")
    run(
        lake,
        mode="user",
        config=[
            write_source(
                "makers",
                "maker,town\nmoved,x\nbroken,\nrepaired,y\nstuck,\nnew,z\n,z\n",
            )
        ],
    )
    refresh_star(lake, [DIM_MAKER], configs, "dimension alone")

    monkeypatch.setattr(Fact, "build", build_spy)
    changes_df = refresh_star(lake, [DIM_MAKER, FACT_GOODS], configs, "refresh")
    assert (
        recomputed_keys
        == collect_sorted(changes_df, "record_key")
        == [("2",), ("3",), ("6",)]
    )
    rebuilt_df = original_build(FACT_GOODS, lake.require("silver", ["makers", "goods"]))
    assert collect_sorted(lake.table("gold", FACT_GOODS.name).read()) == collect_sorted(
        rebuilt_df
    )


@pytest.mark.parametrize(
    ("words", "kind"),
    [(1, "bigint"), (16, "bigint"), (2**19, "bigint"), (2**19, "int")],
)
def test_split_by_keys_is_exact_despite_filter_false_positives(
    spark, monkeypatch, words, kind
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    keys_df = make_df(spark, f"key {kind}", [(key,) for key in (None, *range(400))])
    matched_df, unmatched_df = joins.split_by_keys(df, keys_df, spread_by=["id"])
    assert collect_sorted(matched_df) == collect_sorted(
        df.join(keys_df, "key", "left_semi")
    )
    assert collect_sorted(unmatched_df) == collect_sorted(
        df.join(keys_df, "key", "left_anti")
    )


def test_split_by_keys_does_not_shuffle_unmatched_rows(spark, lake):
    df = lake.store("gold", "things", spark.range(0, 5000, 1, 1))
    _, unmatched_df = joins.split_by_keys(df, spark.range(100), spread_by=["id"])
    assert collect_sorted(
        unmatched_df.selectExpr("spark_partition_id() AS no").groupBy("no").count(),
        "count",
    ) == [(4900,)]
