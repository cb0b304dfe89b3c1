from datetime import datetime
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from cupel import ConfigError, MissingDataError
from cupel.functions import desc
from cupel.operators.merge import (
    DELIVERY_NO,
    AdditiveMerge,
    UpsertByPriority,
    ReplaceGroups,
    UpsertLastWriteWins,
    merge,
)
from cupel.storage.location import Location
from cupel.storage.monthly import MonthlyTable
from cupel.storage.scratch import release_materialized, materialize, scratch_folder
from tests.support import (
    make_df,
    sort_rows,
    get_executed_plan,
    collect_sorted,
    settings,
)

COLUMNS = "key string, value long, row_no long"


def source_wins(stored, delivery):
    first_row_no = {key: row_no for key, _, row_no in reversed(delivery)}
    latest_by_key = {
        key: (key, value, first_row_no[key])
        for key, value, _ in delivery
        if key is not None
    }
    updated = [
        (key, latest_by_key[key][1] if key in latest_by_key else value, row_no)
        for key, value, row_no in stored
    ]
    inserted = [
        row
        for key, row in latest_by_key.items()
        if key not in {row[0] for row in stored}
    ]
    return updated + inserted + [row for row in delivery if row[0] is None]


def best_wins(stored, delivery):
    max_by_key = {row[0]: row for row in sorted(stored + delivery)}
    return replace_groups(
        stored, [max_by_key[key] for key in {key for key, *_ in delivery}]
    )


def replace_groups(stored, delivery):
    return [
        row for row in stored if row[0] not in {key for key, *_ in delivery}
    ] + delivery


def add_up(stored, delivery):
    rows = stored + delivery
    keys = {row[0] for row in rows}
    return [
        (key, *(sum(row[index] for row in rows if row[0] == key) for index in (1, 2)))
        for key in keys
    ]


@pytest.fixture
def table(lake):
    return lake.table("bronze", "things")


@pytest.mark.parametrize(
    ("rule", "model", "keys"),
    [
        (UpsertLastWriteWins(["key"], "row_no"), source_wins, [*"abcdefgh", None]),
        (UpsertByPriority(["key"], desc("value", "row_no")), best_wins, "abcdefgh"),
        (ReplaceGroups(["key"], ["row_no"]), replace_groups, "abcdefgh"),
        (AdditiveMerge(["key"]), add_up, "abcdefgh"),
    ],
)
def test_incremental_merges_are_materialized_and_match_bulk_merge(
    spark, table, rule, model, keys
):
    rng = Random(1)
    initial_rows, *batches = [
        [(rng.choice(keys), rng.randrange(9), 10 * batch_no + i) for i in range(6)]
        for batch_no in range(5)
    ]
    table.replace(make_df(spark, COLUMNS, initial_rows))
    initial_df, expected = table.read(), initial_rows
    for batch in batches:
        expected = model(expected, batch)
        table.merge(make_df(spark, COLUMNS, batch), rule)
        assert collect_sorted(spark.read.parquet(*table.folders())) == sort_rows(
            expected
        )
    assert "Exchange" not in get_executed_plan(table.read())

    backlog_rows = [
        (*row, batch_no) for batch_no, batch in enumerate(batches) for row in batch
    ]
    assert collect_sorted(
        rule.apply(
            initial_df, make_df(spark, f"{COLUMNS}, {DELIVERY_NO} int", backlog_rows)
        )
    ) == sort_rows(expected)


def test_partitioned_merge_rewrites_only_changed_partitions(spark, table):
    def merge_keys(*keys):
        changes_df = make_df(spark, "key int, value long", [(key, 1) for key in keys])
        table.merge(changes_df, rule, partition=expr("key DIV 10"))
        return set(table.folders())

    rule = AdditiveMerge(["key"])
    before = merge_keys(1, 2, 11, 21)
    after = merge_keys(2, 31)
    assert (len(before), len(after), len(before & after)) == (3, 4, 2)
    assert collect_sorted(table.read()) == [(1, 1), (2, 2), (11, 1), (21, 1), (31, 1)]


def test_append_after_merge_supports_schema_evolution(spark, table):
    table.merge(spark.range(1), UpsertByPriority(["id"], desc("id")))
    merged_folders = table.folders()
    table.append(make_df(spark, "note string", [("x",)]), "added")
    assert table.folders()[:1] == merged_folders
    table.append(make_df(spark, "id string", [("y",)]), "widened")
    table.append(make_df(spark, "id int", [(7,)]), "narrower")
    assert collect_sorted(table.read()) == [
        (None, "x"),
        ("0", None),
        ("7", None),
        ("y", None),
    ]


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_merge_preserves_unmatched_target_duplicates_at_any_broadcast_threshold(
    spark, threshold
):
    target_rows = [
        ("a", 1, 1),
        ("a", 2, 2),
        (None, 1, 3),
        (None, 2, 4),
        ("b", 1, 5),
        ("b", 3, 6),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        rule = UpsertByPriority(["key"], desc("value"))
        changes_df = make_df(spark, COLUMNS, [("b", 2, 7)])
        assert collect_sorted(
            merge(make_df(spark, COLUMNS, target_rows), changes_df, rule)
        ) == sort_rows([*target_rows[:4], ("b", 3, 6)])


def test_small_merge_into_large_table_shuffles_only_affected_rows(spark):
    target_df = spark.range(5000).selectExpr(
        "string(id) AS key", "5L AS value", "id AS row_no"
    )
    changes_df = make_df(spark, COLUMNS, [("1", 9, -1), ("2", 0, -2), ("new", 0, -3)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        merged_df = merge(
            target_df, changes_df, UpsertByPriority(["key"], desc("value"))
        )
        assert "LeftAnti" in get_executed_plan(merged_df)
        assert (merged_df.count(), collect_sorted(merged_df.filter("row_no < 0"))) == (
            5001,
            [("1", 9, -1), ("new", 0, -3)],
        )


def test_merge_widens_types_and_adds_columns(spark, table):
    rule = UpsertLastWriteWins(["key"], "row_no")
    table.merge(
        make_df(
            spark,
            "key int, value int, gone string, row_no long",
            [(1, 1, "x", 1), (2, 2, "y", 2)],
        ),
        rule,
    )
    table.merge(
        make_df(
            spark,
            "row_no long, key string, value double, added string",
            [(3, "2", 2.5, "z")],
        ),
        rule,
    )
    assert collect_sorted(table.read(), "key", "value", "gone", "added") == [
        ("1", 1.0, "x", None),
        ("2", 2.5, None, "z"),
    ]


def test_merge_requires_key_columns():
    with pytest.raises(ConfigError, match="key column"):
        UpsertLastWriteWins([], "row_no")


def test_labels_make_appends_and_merges_idempotent(spark, lake, table):
    sums_table = lake.table("gold", "sums")
    for label in ("first", "second", "second"):
        table.append(make_df(spark, COLUMNS, [(label, 1, 1)]), label)
        sums_table.merge(
            make_df(spark, COLUMNS, [("a", 1, 1)]), AdditiveMerge(["key"]), label
        )
    assert collect_sorted(table.read(), "key") == [("first",), ("second",)]
    assert collect_sorted(table.read(lambda label: label != "second"), "key") == [
        ("first",)
    ]
    assert collect_sorted(sums_table.read()) == [("a", 2, 2)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2), note="kept")
    with pytest.raises(PySparkException, match="broken row"):
        table.replace(
            spark.range(8).selectExpr("if(id = 5, raise_error('broken row'), id) AS id")
        )
    assert (collect_sorted(table.read()), table.notes()) == (
        [(0,), (1,)],
        {"note": "kept"},
    )

    table.replace(table.read().selectExpr("string(id + 1) AS text"))
    assert collect_sorted(table.read()) == [("1",), ("2",)]


@pytest.mark.parametrize("limit", [0, 2, 4])
def test_stage_split_writes_each_output_to_its_zone_even_if_empty(
    spark, lake, table, limit
):
    retained, quarantined = table.stage_split(
        spark.range(4), col("id") < limit, lake.table("quarantine", "things")
    )
    assert (retained.read().count(), quarantined.read().count()) == (4 - limit, limit)
    assert "/quarantine/" in quarantined.folder.path
    with pytest.raises(MissingDataError):
        table.read()


def test_null_delivery_number_fails_write_instead_of_dropping_row(spark, table):
    with pytest.raises(PySparkException, match="has no number"):
        table.stage_each(spark.range(3), expr("nullif(id, 1)"))


def test_month_partition_is_overwritten_and_read_in_isolation(spark, lake):
    monthly_table = MonthlyTable(lake.zone("silver") / "sales", "at", "month")
    sales_df = make_df(
        spark,
        "at timestamp, amount int",
        [(datetime(2024, 1, 31, 23), 1), (datetime(2024, 2, 1), 2)],
    )
    monthly_table.replace(sales_df)
    january_files = set(Path(monthly_table.location.path, "month=2024-01").iterdir())

    monthly_table.replace(
        make_df(spark, "at timestamp, amount int", [(datetime(2024, 2, 9), 3)]),
        ["2024-02"],
    )
    assert collect_sorted(monthly_table.read(), "month", "amount") == [
        ("2024-01", 1),
        ("2024-02", 3),
    ]
    assert (
        set(Path(monthly_table.location.path, "month=2024-01").iterdir())
        == january_files
    )

    # Corrupt January's files to verify partition pruning: reading February fails if it opens them.
    for file in january_files:
        file.write_text("not Parquet")
    assert collect_sorted(
        monthly_table.read(sales_df.schema).filter("month = '2024-02'"), "amount"
    ) == [(3,)]


@pytest.mark.parametrize("named", [(), ("2024-01", "2024-02")])
def test_order_moved_to_another_month_is_not_duplicated(spark, lake, named):
    monthly_table = MonthlyTable(lake.zone("silver") / "sales", "at", "month")
    schema = "at timestamp, amount int"
    monthly_table.replace(
        make_df(spark, schema, [(datetime(2024, 1, 5), 10), (datetime(2024, 2, 5), 20)])
    )
    monthly_table.replace(
        make_df(
            spark, schema, [(datetime(2024, 2, 1), 10), (datetime(2024, 2, 5), 20)]
        ),
        named,
    )
    assert monthly_table.months() == ["2024-02"]
    assert collect_sorted(monthly_table.read(), "amount") == [(10,), (20,)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_cleanup_deletes_only_scratch_tables(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    folder = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    release_materialized(materialized_df)
    Location(spark, str(tmp_path)).remove_temporary_folder()
    assert tmp_path.exists() and not folder.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "step")
