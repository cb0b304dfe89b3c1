"""Tests that a task writes valid and rejected rows with concurrent file writers, in any Spark session."""

from pyspark.sql import DataFrameWriter

from cupel.session import session_defaults

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_RECORDS_PER_FILE_KEY = "spark.sql.files.maxRecordsPerFile"


def test_split_write_uses_concurrent_writers_instead_of_sorting(
    spark, lake, monkeypatch
):
    def write_spy(writer, *args, **kwargs):
        writer_limits.append(int(spark.conf.get(MAX_WRITERS_KEY)))
        original_write(writer, *args, **kwargs)

    writer_limits = []
    original_write = DataFrameWriter.parquet
    df = spark.range(10)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    staged_parts = lake.table("silver", "things").stage_split(
        df, df["id"] % 4 == 0, lake.table("quarantine", "things")
    )
    assert [part.read().count() for part in staged_parts] == [7, 3]
    assert writer_limits == [3]
    assert spark.conf.get(MAX_WRITERS_KEY, None) == "3"


def test_session_default_persists_until_last_overlapping_context_exits(spark):
    first_context = session_defaults(spark, {MAX_RECORDS_PER_FILE_KEY: "3"})
    first_context.__enter__()
    with session_defaults(spark, {MAX_RECORDS_PER_FILE_KEY: "3"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_RECORDS_PER_FILE_KEY, None) == "3"
    assert spark.conf.get(MAX_RECORDS_PER_FILE_KEY, None) is None
