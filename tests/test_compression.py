"""Test that stored tables are compressed and that small file sizes do not trigger oversized broadcasts."""

import pytest

from cupel.functions import surrogate_key
from cupel.operators.skew import estimate_input_bytes
from cupel.operators.star import Dimension, Fact
from tests.support import get_executed_plan, collect_sorted, settings

ROWS = 20_000


@pytest.fixture
def keys(spark):
    return spark.range(0, ROWS, 1, 1).select(surrogate_key(["id"]).alias("key"))


def test_hex_keys_compress_to_about_half_their_length(lake, keys):
    table = lake.table("gold", "things")
    staged = table.stage(keys)
    staged_splits = table.stage_split(
        keys, keys["key"] < "8", lake.table("quarantine", "things")
    )
    assert staged.folder.size() < 40 * ROWS
    assert sum(split.folder.size() for split in staged_splits) < 40 * ROWS
    assert collect_sorted(staged.read()) == collect_sorted(keys)


def test_respects_session_compression_codec(spark, lake, keys):
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        (file,) = lake.store("gold", "things", keys).inputFiles()
    assert file.endswith(".snappy.parquet")


def test_dimension_above_size_threshold_is_not_broadcast(spark, lake):
    note_exprs = (f"'' AS note{index}" for index in range(10))
    makers_df = lake.store(
        "silver", "makers", spark.range(ROWS).selectExpr("id AS maker", *note_exprs)
    )
    goods_df = spark.range(ROWS).selectExpr("id AS sku", "id AS maker")
    fact = Fact(
        "facts",
        "goods",
        ["sku"],
        [Dimension("dim", "makers", ["maker"], [], "key")],
        ["sku", "key"],
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                estimate_input_bytes(makers_df) // 2
            )
        },
    ):
        assert "Broadcast" not in get_executed_plan(
            fact.build({"makers": makers_df, "goods": goods_df})
        )
