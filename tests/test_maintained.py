"""Tests that incrementally maintained tables reach the correct state, wherever a batch is interrupted."""

from contextlib import suppress
from datetime import datetime
from itertools import count, permutations
from random import Random

import pytest

from cupel.functions import desc, has_null
from cupel.operators.history import HistorySpec, extend_scd2_history, build_scd2_history
from cupel.operators.merge import UpsertByPriority
from cupel.plans.maintained import CurrentStateTable, Scd2HistoryTable, AggregateTable
from cupel.storage.location import JsonRecordFile
from tests.support import make_df, collect_sorted

LATEST_REVISION_MERGE = UpsertByPriority(["key"], desc("revision"))


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


@pytest.fixture
def interrupt(monkeypatch):
    """Return a helper that runs an action and injects a commit failure after the given number of successful commits."""

    def run_with_commit_failure(successful_commits, action):
        original_write = JsonRecordFile.write
        call_counter = count()

        def failing_write(record_file, content):
            if next(call_counter) == successful_commits:
                raise InterruptedError
            original_write(record_file, content)

        with monkeypatch.context() as patch, suppress(InterruptedError):
            patch.setattr(JsonRecordFile, "write", failing_write)
            action()

    return run_with_commit_failure


def test_current_state_is_independent_of_batch_order(spark, lake):
    batches = {
        "x": [("a", 1), ("a", 3), (None, 1)],
        "y": [("a", 2), ("b", 1)],
        "z": [("b", 2), (None, 2)],
    }
    for order in map("".join, permutations(batches)):
        current_state = CurrentStateTable(
            lake.table("silver", order),
            lake.table("quarantine", order),
            LATEST_REVISION_MERGE,
            has_null(["key"]),
        )
        for label in order + order[0]:
            current_state.apply(
                make_df(spark, "key string, revision int", batches[label]), label
            )
        assert collect_sorted(current_state.table.read()) == [("a", 3), ("b", 2)]
        assert collect_sorted(current_state.rejects.read()) == [(None, 1), (None, 2)]


@pytest.mark.parametrize("commits", [0, 1, 2])
def test_late_arriving_change_splits_version_and_restores_skipped_no_op_update(
    spark, lake, interrupt, commits
):
    def apply_batch(label, *changes):
        history.apply(
            make_df(spark, "key string, price int, at timestamp, line int", changes),
            label,
        )

    spec = HistorySpec(["key"], ["price"], "at", ["line"])
    history = Scd2HistoryTable(
        lake.table("gold", "prices"), lake.table("silver", "log"), spec
    )
    apply_batch(
        "first",
        ("a", 5, day(1), 1),
        ("a", 5, day(9), 2),
        ("b", None, day(1), 3),
        (" ", 1, day(1), 4),
    )
    assert collect_sorted(history.versions.read(), "key", "valid_to") == [
        ("a", None),
        ("b", None),
    ]

    late_changes = [("a", 6, day(4), 5), ("a", 7, day(4), 6), ("a", 8, None, 7)]
    interrupt(commits, lambda: apply_batch("late", *late_changes))
    apply_batch("late", *late_changes)
    assert collect_sorted(history.versions.read()) == [
        ("a", 1, 5, day(1), day(4), False),
        ("a", 2, 7, day(4), day(9), False),
        ("a", 3, 5, day(9), None, True),
        ("b", 1, None, day(1), None, True),
    ]


@pytest.mark.parametrize("commits", [0, 1, 2])
def test_aggregate_retracts_regrouped_row_once_despite_interleaved_batch(
    spark, lake, interrupt, commits
):
    def apply_batch(*rows):
        return collect_sorted(
            aggregate.apply(
                make_df(
                    spark, "key string, revision int, month string, amount int", rows
                )
            )
        )

    tables = lake.table("gold", "totals"), lake.table("silver", "current")
    aggregate = AggregateTable(
        *tables,
        keys=["key"],
        newest_by=["revision"],
        group="month",
        measures={"amount": "bigint"},
    )
    assert apply_batch(("a", 1, "jan", 5), ("b", 2, "feb", 7), ("c", 1, "mar", 1)) == [
        ("feb", 7),
        ("jan", 5),
        ("mar", 1),
    ]

    month_updates = [("a", 2, "feb", 6), ("b", 1, "jan", 100)]
    interrupt(commits, lambda: apply_batch(*month_updates))
    assert apply_batch(("d", 1, "apr", 2), ("c", 2, "mar", 1)) == [("apr", 2)]
    assert apply_batch(*month_updates) == (
        [("feb", 13), ("jan", 0)] if commits == 0 else []
    )
    assert collect_sorted(aggregate.totals.read()) == [
        ("apr", 2),
        ("feb", 13),
        ("jan", 0),
        ("mar", 1),
    ]


CHANGES_SCHEMA = (
    "key string, price int, at timestamp, batch int, line int, month string"
)


@pytest.fixture
def backlog():
    """Return change records for three batches with non-consecutive batch numbers."""
    rng = Random(2)
    return [
        (
            rng.choice("aaabcdefg"),
            rng.randrange(3),
            day(rng.randint(1, 9)),
            batch,
            line,
            rng.choice("xyz"),
        )
        for line, batch in enumerate([0, 2, 10] * 12)
    ]


def test_incremental_history_matches_full_rebuild_after_each_batch(
    spark, lake, backlog
):
    spec = HistorySpec(["key"], ["price"], "at", ["line"])
    history = Scd2HistoryTable(
        lake.table("gold", "prices"), lake.table("silver", "log"), spec
    )
    changes_df = make_df(spark, CHANGES_SCHEMA, backlog)
    for batch, latest_batch in ((0, 0), (2, 2), (10, 10), (2, 10)):
        history.apply(changes_df.filter(f"batch = {batch}"), f"batch {batch}")
        assert collect_sorted(history.versions.read()) == collect_sorted(
            build_scd2_history(changes_df.filter(f"batch <= {latest_batch}"), spec)
        )
    assert history.log.read().count() == len(backlog)


def test_extending_history_does_not_require_earlier_changes(spark):
    spec = HistorySpec(["key"], ["price"], "at", ["line"])
    schema = "key string, price int, at timestamp, line int"
    old_df = make_df(spark, schema, [("a", i % 2, day(i), i) for i in range(1, 9)])
    new_df = make_df(spark, schema, [("a", 0, day(20), 20), ("a", 7, day(21), 21)])
    extended_df = extend_scd2_history(
        build_scd2_history(old_df, spec), new_df, new_df, spec
    )
    assert collect_sorted(extended_df) == collect_sorted(
        build_scd2_history(old_df.union(new_df), spec)
    )


@pytest.mark.parametrize("commits", [0, 2, 3])
def test_backlog_reports_totals_per_batch_and_is_applied_exactly_once(
    spark, lake, backlog, interrupt, commits
):
    def compute_expected_totals(batch):
        latest_by_key = {
            row[0]: row
            for row in sorted(backlog, key=lambda row: (row[2], row[4]))
            if row[3] <= batch
        }
        return {
            month: sum(row[1] for row in latest_by_key.values() if row[5] == month)
            for month in "xyz"
        }

    def apply_backlog():
        return collect_sorted(
            aggregate.apply(make_df(spark, CHANGES_SCHEMA, backlog), by="batch")
        )

    tables = lake.table("gold", "totals"), lake.table("silver", "current")
    aggregate = AggregateTable(
        *tables,
        keys=["key"],
        newest_by=["at", "line"],
        group="month",
        measures={"price": "bigint"},
    )
    interrupt(commits, apply_backlog)
    assert apply_backlog() == [
        (batch, month, total)
        for batch in (() if commits else (0, 2, 10))
        for month, total in compute_expected_totals(batch).items()
        if total != compute_expected_totals(batch - 1)[month]
    ]
    assert dict(collect_sorted(aggregate.totals.read())) == compute_expected_totals(10)


def test_replaying_single_backlog_batch_is_idempotent(spark, lake):
    current_state = CurrentStateTable(
        lake.table("silver", "rows"),
        lake.table("quarantine", "rows"),
        LATEST_REVISION_MERGE,
        has_null(["key"]),
    )
    rows = [("a", 2, 1), (None, 1, 1), ("a", 1, 5), (None, 2, 5)]
    changes_df = make_df(spark, "key string, revision int, batch int", rows)
    for incoming_df in (
        changes_df,
        changes_df.filter("batch = 5"),
        changes_df.limit(0),
    ):
        current_state.apply(incoming_df, "batch", by="batch")
    assert collect_sorted(current_state.table.read()) == [("a", 2, 1)]
    assert collect_sorted(current_state.rejects.read()) == [(None, 1, 1), (None, 2, 5)]
