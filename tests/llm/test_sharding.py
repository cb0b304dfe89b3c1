from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from cupel import ConfigError
from cupel.llm.sharding import (
    assign_shards,
    shard_for_key,
    with_shard_ranges,
    write_shards,
)
from tests.support import (
    LARGE_SCALE_CONF,
    largest_partition_share,
    get_executed_plan,
    collect_sorted,
    settings,
)

NUM_KEYS = 40_000


def count_shard_moves(spark, old_weights, new_weights):
    shards_df = spark.range(NUM_KEYS).select(
        shard_for_key(col("id"), old_weights).alias("a"),
        shard_for_key(col("id"), new_weights).alias("b"),
    )
    return Counter(collect_sorted(shards_df))


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = [1, 0, 2, 5]
    sizes = count_shard_moves(spark, weights, weights)
    assert [sizes[shard, shard] / NUM_KEYS for shard in range(4)] == pytest.approx(
        [1 / 8, 0, 2 / 8, 5 / 8], abs=0.01
    )


@pytest.mark.parametrize(
    ("after", "changed", "share"),
    [
        ([1] * 9, 8, 1 / 9),
        ([1, 1, 0, 1, 1, 1, 1, 1], 2, 1 / 8),
        ([3] + [1] * 7, 0, 3 / 10 - 1 / 8),
    ],
)
def test_rebalancing_only_moves_keys_to_or_from_changed_shard(
    spark, after, changed, share
):
    moved = {
        pair: count
        for pair, count in count_shard_moves(spark, [1] * 8, after).items()
        if pair[0] != pair[1]
    }
    assert all(changed in pair for pair in moved)
    assert sum(moved.values()) / NUM_KEYS == pytest.approx(share, abs=0.01)


def test_slots_are_contiguous_deterministic_and_balanced_with_null_key_skew(
    spark, at_scale
):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, NULL, id DIV 2) AS doc_id", "id AS line"
    )
    assigned_df = assign_shards(df, [1, 1, 6], tie_breakers=["line"])
    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for doc_id, _, shard, slot in collect_sorted(assigned_df):
        slots_by_shard[shard].append(slot)
        shards_by_doc[doc_id].add(shard)
    assert (
        all(
            sorted(slots) == list(range(len(slots)))
            for slots in slots_by_shard.values()
        )
        and sum(map(len, slots_by_shard.values())) == 9000
    )
    assert all(len(shards) == 1 for shards in shards_by_doc.values())
    assert collect_sorted(
        assign_shards(df.repartition(3), [1, 1, 6], tie_breakers=["line"])
    ) == collect_sorted(assigned_df)
    assert largest_partition_share(assigned_df.filter("slot >= 0")) < 0.3
    assert "Python" not in get_executed_plan(
        assigned_df
    ) and "Arrow" not in get_executed_plan(assigned_df)


def test_duplicate_rows_get_unique_slots_and_are_written_to_one_shard(spark, tmp_path):
    df = spark.range(5).selectExpr("7 AS doc_id", "repeat('long ', 100000) AS text")
    write_shards(assign_shards(df, [1, 1]), f"{tmp_path}/shards")
    assert len(list(tmp_path.glob("shards/shard=*"))) == 1
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/shards"), "slot") == [
        (slot,) for slot in range(5)
    ]


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ConfigError, match="weights"):
        assign_shards(spark.range(1), weights, key="id")


def test_hot_keys_are_split_across_ranges_without_changing_slots(spark, tmp_path):
    doc_id_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id END AS doc_id"
    spark.range(9000).selectExpr(doc_id_expr).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    expected = collect_sorted(assign_shards(df, [1, 2]), "shard", "slot", "doc_id")
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            with_shard_ranges(df, [1, 2], ["doc_id"], "place")
            .groupBy("place")
            .count()
            .filter("count > 300")
            .isEmpty()
        )
        assert (
            collect_sorted(assign_shards(df, [1, 2]), "shard", "slot", "doc_id")
            == expected
        )
