"""Each stream is stopped after every micro-batch and must replay that batch on restart."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from cupel import ConfigError, run
from cupel.config import Source
from cupel.plans.silver import read_outcomes
from cupel.shop.tables import text_schema
from cupel.storage.scratch import scratch_folder
from cupel.streaming.alerts import FailureMonitor
from cupel.streaming.inbox import FileStreamSource
from cupel.streaming.loads import (
    latest_arrivals,
    start_deduplication,
    start_upsert,
    start_validation,
)
from cupel.streaming.orders import (
    daily_revenue,
    start_daily_revenue,
    start_status_history,
    status_history,
)
from cupel.streaming.uploads import UploadIngestion
from tests.support import dataset, make_df, collect_sorted

THINGS_SCHEMA = "line int, id string, note string"
ORDERS_SCHEMA = f"row_id long, batch_no int, {text_schema('orders')}"


@pytest.fixture
def feed(spark, lake, tmp_path):
    def run_batches(schema, batches, start_query):
        source = FileStreamSource(str(tmp_path / "inbox"), schema)
        for batch_id, batch in enumerate(batches):
            make_df(spark, schema, batch).write.parquet(f"{source.path}/{batch_id}")
            start_query(source).awaitTermination()
            # Delete the batch's commit files to simulate a crash just before the commit.
            commit_files = list(
                Path(lake.zone("metadata").path).glob(
                    f"checkpoints/*/commits/*{batch_id}*"
                )
            )
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()
        start_query(source).awaitTermination()

    return run_batches


def order(row_id, order_id, order_day, status, total, updated_day):
    return (
        row_id,
        1,
        order_id,
        "C1",
        f"2024-01-{order_day:02}",
        status,
        total,
        f"2024-02-{updated_day:02}",
    )


def test_upsert_keeps_latest_row_per_key_regardless_of_arrival_order(lake, feed):
    config = dataset(primary_key=["id"], sequence_columns=["line"])
    batches = [
        [(5, "a", "new"), (6, None, "lost")],
        [(1, "a", "old"), (2, " a", ""), (3, None, "lost too")],
    ]
    feed(
        THINGS_SCHEMA,
        batches,
        lambda source: start_upsert(lake, source, config, "live"),
    )
    target = latest_arrivals(lake, config)
    assert collect_sorted(target.table.read(), "id", "note", "pipeline_run_id") == [
        (" a", "", "live"),
        ("a", "new", "live"),
    ]
    assert collect_sorted(target.rejects.read(), "line") == [(3,), (6,)]


def test_validation_detects_duplicates_across_batches_but_ignores_replays(lake, feed):
    config = dataset(
        primary_key=["id"], required_columns=["note"], sequence_columns=["line"]
    )
    batches = [
        [(1, "a", "x"), (2, "b", None), (3, None, "x")],
        [(4, "a ", "x"), (5, "b", "x"), (6, None, "x"), (7, "c", "x")],
    ]
    feed(
        THINGS_SCHEMA,
        batches,
        lambda source: start_validation(lake, source, config, "live"),
    )
    assert collect_sorted(
        lake.table("silver", "things").read(), "line", "id", "note"
    ) == [(1, "a", "x"), (7, "c", "x")]
    assert dict(
        collect_sorted(lake.table("quarantine", "things").read(), "line", "failed_rule")
    ) == {
        2: "required_value:note",
        3: "primary_key_null:id",
        4: "duplicate_primary_key",
        5: "duplicate_primary_key",
        6: "primary_key_null:id;duplicate_primary_key",
    }


@pytest.mark.parametrize(
    ("start", "after_stream"),
    [
        (start_upsert, [(2, "b"), (3, "a"), (4, "c")]),
        (start_validation, [(1, "a"), (2, "b"), (4, "c")]),
    ],
)
def test_batch_and_streaming_runs_can_alternate_on_same_tables(
    spark, lake, tmp_path, start, after_stream
):
    def write_csv(name, text):
        (tmp_path / "in" / name).write_text("line,id,note\n" + text)

    def assert_unique_arrival_numbers():
        for df in (
            lake.table("bronze", "things").read(),
            read_outcomes(lake, "things"),
        ):
            assert df.select("arrival_no").dropna().distinct().count() == df.count()

    (tmp_path / "in").mkdir()
    source = {"path": str(tmp_path / "in"), "format": "csv", "schema": THINGS_SCHEMA}
    config = dataset(
        source=source,
        primary_key=["id"],
        sequence_columns=["line"],
        incremental={"enabled": True},
    )
    write_csv("1.csv", "1,a,x\n2,b,x\n")
    run(lake, mode="user", config=[config])

    # The last line is deliberately malformed.
    write_csv("2.csv", '3,a,y\n4,c,y\n5,b,"open\n')
    start(
        lake, FileStreamSource.of(spark, config.source), config, "live"
    ).awaitTermination()
    streamed_df = lake.table(
        "bronze" if start is start_upsert else "silver", "things"
    ).read()
    assert collect_sorted(streamed_df, "line", "id") == after_stream
    assert_unique_arrival_numbers()

    write_csv("3.csv", "6,d,z\n")
    run(lake, mode="user", config=[config])
    assert collect_sorted(lake.table("silver", "things").read(), "line", "id") == [
        (2, "b"),
        (3, "a"),
        (4, "c"),
        (6, "d"),
    ]
    assert collect_sorted(lake.table("quarantine", "things").read(), "raw_line") == [
        ('5,b,"open',)
    ]
    assert_unique_arrival_numbers()


def test_validation_tracks_seen_keys_without_reading_silver(spark, lake, tmp_path):
    config = dataset(primary_key=["id"], sequence_columns=["line"])
    source = FileStreamSource(str(tmp_path / "inbox"), THINGS_SCHEMA)
    for line in (1, 2):
        make_df(spark, THINGS_SCHEMA, [(line, "a", "x")]).write.parquet(
            f"{source.path}/{line}"
        )
        start_validation(lake, source, config, "live").awaitTermination()
        # Corrupt the Silver files so that the next batch fails if it opens them.
        for file in Path(lake.zone("silver").path).rglob("*.parquet"):
            file.write_text("not Parquet")
    assert collect_sorted(
        lake.table("quarantine", "things").read(), "line", "failed_rule"
    ) == [(2, "duplicate_primary_key")]


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_stream_requires_explicit_schema_for_formats_with_schema_drift(
    spark, tmp_path, file_format
):
    with pytest.raises(ConfigError, match="Declare source.schema"):
        FileStreamSource.of(spark, Source(str(tmp_path), file_format))


def test_stream_cleans_up_scratch_tables(spark, lake, feed):
    scratch_root = scratch_folder(spark, "probe").parent
    initial_count = len(scratch_root.subfolders())
    config = dataset(primary_key=["id"], sequence_columns=["line"])
    feed(
        THINGS_SCHEMA,
        [[(1, "a", "x")]],
        lambda source: start_upsert(lake, source, config, "live"),
    )
    assert len(scratch_root.subfolders()) == initial_count


def test_deduplication_emits_each_record_once(lake, feed):
    batches = [[(1, "a", None), (2, "a ", None)], [(3, "a", ""), (4, "a", None)]]
    feed(
        THINGS_SCHEMA,
        batches,
        lambda source: start_deduplication(lake, source, "things", ["id", "note"]),
    )
    assert collect_sorted(lake.table("silver", "things").read()) == [
        ("a", None),
        ("a", ""),
    ]


def test_daily_revenue_applies_corrections_and_ignores_stale_or_invalid_rows(
    lake, feed
):
    batches = [
        [order(1, "O1", 1, "shipped", "10", 5), order(2, "O2", 2, None, "3", 5)],
        [
            order(3, "O1", 2, " Cancelled", "12", 6),
            order(4, "O2", 9, "x", "99", 4),
            order(5, "O2", 9, "x", "-1", 9),
        ],
    ]
    feed(ORDERS_SCHEMA, batches, lambda source: start_daily_revenue(lake, source))
    assert collect_sorted(daily_revenue(lake).read()) == [
        (date(2024, 1, 2), 2, Decimal(15), Decimal(12))
    ]


def test_late_status_update_merges_existing_versions(lake, feed):
    batches = [
        [
            order(1, "O1", 1, "open", "1", 1),
            order(2, "O1", 1, "held", "1", 2),
            order(3, "O1", 1, "open", "1", 3),
        ],
        [order(4, "O1", 1, "OPEN", "1", 2), order(5, "O1", 1, " ", "1", 4)],
    ]
    feed(ORDERS_SCHEMA, batches, lambda source: start_status_history(lake, source))
    assert collect_sorted(status_history(lake).versions.read()) == [
        ("O1", 1, "open", datetime(2024, 2, 1), None, True)
    ]


def test_each_distinct_upload_is_loaded_once(lake, feed):
    text = "id,note\n1,x\nshort\n"
    ingestion = UploadIngestion(lake)
    batches = [
        [(1, "sales", "a.csv", text), (2, "sales", "a.txt", text)],
        [
            (3, "sales", "b.CSV", text),
            (4, "returns", "a.csv", text),
            (5, "returns", "c.csv", text),
        ],
    ]
    schema = "file_id long, dataset_name string, file_name string, file_text string"
    feed(schema, batches, lambda source: ingestion.start(source, "live"))
    assert collect_sorted(ingestion.report()) == [
        ("returns", 2, 0, 1, 1, 1, 1),
        ("sales", 3, 1, 1, 1, 1, 1),
    ]
    assert collect_sorted(ingestion.bad_records.read(), "file_id", "record_text") == [
        (1, "short"),
        (4, "short"),
    ]


def test_late_failure_triggers_alert_and_duplicate_is_ignored(lake, feed):
    def make_attempt(minute, status="FAILED"):
        return ("silver", status, datetime(2024, 1, 1, 10, minute))

    monitor = FailureMonitor(lake)
    batches = [
        [make_attempt(20), make_attempt(50), make_attempt(55, "SUCCESS")],
        [make_attempt(0), make_attempt(20)],
    ]
    feed("stage string, status string, finished_at timestamp", batches, monitor.start)
    assert collect_sorted(monitor.alerts()) == [
        (datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 11), "silver", 4, 3, 0.75)
    ]


def test_stream_requires_sequence_columns(lake):
    with pytest.raises(ConfigError, match="sequence_columns"):
        latest_arrivals(lake, dataset(primary_key=["id"]))


@pytest.mark.parametrize("deduplication", [{"keep": "latest"}, {"columns": ["note"]}])
def test_validation_rejects_deduplication_that_depends_on_batch_boundaries(
    lake, deduplication
):
    config = dataset(
        primary_key="id",
        sequence_columns="line",
        timestamp_column="line",
        deduplication=deduplication,
    )
    with pytest.raises(ConfigError, match="first row of each key"):
        start_validation(
            lake, FileStreamSource("unused", THINGS_SCHEMA), config, "live"
        )
