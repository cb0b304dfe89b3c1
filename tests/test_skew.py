"""Tests that skew handling changes partitioning without changing results."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, last, lead, rank

from cupel.functions import SortKey, asc
from cupel.operators.dedupe import mark_first
from cupel.operators.history import join_as_of
from cupel.operators.joins import full_outer_lookup_join, lookup_join, filter_new_keys
from cupel.operators.ordering import (
    KeyWindowSpec,
    exact_percentiles,
    with_window_columns,
    with_global_row_number,
    with_rank,
)
from cupel.operators.sampling import exact_sample
from cupel.operators.skew import find_hot_keys, is_broadcastable
from tests.support import (
    make_df,
    largest_partition_share,
    get_executed_plan,
    collect_sorted,
    settings,
)

ROWS = 12_000
MAX_PARTITION_SHARE = 0.25


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    return spark.range(ROWS).selectExpr(
        "id", key_expr, "if(id % 2003 = 0, id, NULL) AS rare"
    )


def test_broadcasts_small_tables_but_not_tables_of_unknown_size(spark, skewed):
    lookup_df = spark.range(400).selectExpr("id AS key")
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(skewed, lookup_df, ["key"], spread_by=["id"])
    )
    assert not is_broadcastable(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "key long")
    )


@pytest.mark.usefixtures("at_scale")
def test_only_keys_causing_oversized_partitions_are_hot(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert collect_sorted(
        skewed.filter(hot_keys.condition).select("key").distinct()
    ) == [(None,), (0,)]
    assert not find_hot_keys(skewed, ["id"])


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = lookup_join(skewed, lookup_df, ["key"], spread_by=["id"], how=how)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert largest_partition_share(joined_df) < MAX_PARTITION_SHARE


@pytest.mark.usefixtures("at_scale")
def test_mark_first_balances_partitions(skewed):
    marked_df = mark_first(skewed, ["key"], asc("id"), ["id"], "is_first")
    assert collect_sorted(marked_df.filter("is_first"), "key", "id") == collect_sorted(
        skewed.groupBy("key").min("id")
    )
    assert (
        largest_partition_share(marked_df.filter("NOT is_first")) < MAX_PARTITION_SHARE
    )


@pytest.mark.parametrize("threshold", ["-1", "1000", "10MB"])
def test_filter_new_keys_is_independent_of_broadcast_threshold(
    spark, skewed, threshold
):
    candidates_df = make_df(spark, "key long", [(0,), (None,), (777,)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert collect_sorted(filter_new_keys(candidates_df, skewed, ["key"])) == [
            (777,)
        ]


@pytest.mark.usefixtures("at_scale")
def test_window_columns_span_partitions_of_hot_key(skewed):
    spec = KeyWindowSpec(
        ["key"],
        asc("id"),
        before={"last_rare": "rare"},
        after={"next_id": "id"},
        number="row_no",
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.select(
        "*",
        last("rare", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lead("id").over(window),
        F.row_number().over(window),
    )
    actual_df = with_window_columns(skewed, spec)
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
    assert largest_partition_share(actual_df.filter("row_no > 0")) < 1 / 3


@pytest.mark.usefixtures("at_scale")
def test_global_row_numbers_and_ranks_match_unpartitioned_window(skewed):
    scores_df = skewed.fillna(-1, "key")
    numbered_df = with_global_row_number(scores_df, asc("key", "id"), "position")
    assert collect_sorted(numbered_df) == collect_sorted(
        scores_df.select("*", F.row_number().over(Window.orderBy("key", "id")))
    )
    ranked_df = with_rank(scores_df, SortKey("key", descending=True), "id", "rank")
    assert collect_sorted(ranked_df) == collect_sorted(
        scores_df.select("*", rank().over(Window.orderBy(desc("key"))))
    )
    assert "SinglePartition" not in get_executed_plan(ranked_df)


@pytest.mark.usefixtures("at_scale")
def test_exact_percentiles_use_nearest_rank_method(spark):
    rows = [(size, value + 1) for size in (1, 20, 21, 1000) for value in range(size)]
    df = make_df(spark, "size int, value int", rows)
    percentiles_df = exact_percentiles(
        df, ["size"], "value", {"median": 50, "p95": 95, "most": 100}
    )
    assert collect_sorted(percentiles_df) == [
        (1, 1, 1, 1),
        (20, 10, 19, 20),
        (21, 11, 20, 21),
        (1000, 500, 950, 1000),
    ]


@pytest.mark.usefixtures("at_scale")
def test_as_of_join_matches_range_join_with_gaps_and_skewed_timestamps(spark):
    rng = Random(3)
    hours = [datetime(2024, 1, 1) + timedelta(hours=hour) for hour in range(100)]
    intervals = [
        (key, start, hours[start], hours[start + 3])
        for key in "ab"
        for start in range(5, 90, 5)
    ]
    intervals.append(("a", 95, hours[95], None))
    history_df = make_df(
        spark, "key string, no int, valid_from timestamp, valid_to timestamp", intervals
    )
    event_times = [None, *hours, *[hours[10]] * 100]
    event_rows = [
        (event_id, rng.choice("aaabc"), rng.choice(event_times))
        for event_id in range(4000)
    ]
    events_df = make_df(spark, "id int, key string, at timestamp", event_rows)
    join_condition = expr(
        "e.key = h.key AND at >= valid_from AND (valid_to IS NULL OR at < valid_to)"
    )
    expected_df = (
        events_df.alias("e")
        .join(history_df.alias("h"), join_condition, "left")
        .select("e.*", "no")
    )
    assert collect_sorted(
        join_as_of(events_df, history_df, ["key"], "at", ["no"], "id")
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize(("size", "wanted"), [(0, 0), (1, 1), (100, 1), (5001, 51)])
def test_sample_has_exact_size_regardless_of_partitioning(spark, size, wanted):
    samples = [
        collect_sorted(
            exact_sample(
                spark.range(size).repartition(num_partitions), "id", 1, 42, "no"
            )
        )
        for num_partitions in (1, 5)
    ]
    assert samples[0] == samples[1]
    assert sorted(row_number for _, row_number in samples[0]) == list(
        range(1, wanted + 1)
    )


@pytest.mark.parametrize(
    ("threshold", "keys"), [("10MB", "key"), ("-1", "key"), ("-1", "nullif(id, 7)")]
)
def test_full_outer_lookup_matches_full_join_for_each_join_strategy(
    spark, skewed, threshold, keys
):
    df = skewed.selectExpr("id", f"{keys} AS key")
    lookup_df = spark.range(-5, 400).selectExpr("id AS key", "1 AS found")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert collect_sorted(
            full_outer_lookup_join(df, lookup_df, ["key"], spread_by=["id"])
        ) == collect_sorted(df.join(lookup_df, "key", "full"))


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
@pytest.mark.parametrize("key", ["'k'", "string(NULL)"])
def test_mark_first_flags_exactly_one_identical_row_at_any_broadcast_threshold(
    spark, threshold, key
):
    duplicates_df = spark.range(3000).selectExpr(f"{key} AS key", "7 AS line")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            mark_first(duplicates_df, ["key"], asc("line"), ["line"], "is_first")
            .filter("is_first")
            .count()
            == 1
        )
