"""Read configured CSV, JSON and Parquet sources, and write files that round-trip unchanged."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    struct,
    to_json,
)

from cupel.config import Source
from cupel.errors import ConfigError, MissingDataError
from cupel.functions import quoted
from cupel.operators.lineage import ARRIVAL_NO, RAW_LINE, RESERVED_COLUMNS, SOURCE_FILE
from cupel.operators.schemas import union_all
from cupel.sources.csv_files import CSV_DIALECT, check_quotes, csv_scan
from cupel.sources.json_files import json_scans
from cupel.sources.literals import literal_table
from cupel.sources.scans import BLOCK_START, CORRUPT_RECORD, FILE, Scan, listing_options
from cupel.storage.location import Location

# JSON arrays are not splittable on read or write, so cap the size of each file.
ROWS_PER_JSON_ARRAY = 50_000
BYTES_PER_JSON_ARRAY = 32 * 1024 * 1024

# The lower 33 bits of monotonically_increasing_id hold the row number within a task.
_ROWS_PER_TASK = 2**33


def check_exists(spark: SparkSession, source: Source) -> None:
    """Raise ``MissingDataError`` if the source's file, directory or glob pattern matches nothing."""
    if not Location(spark, source.path).exists():
        raise MissingDataError(f"Source path not found: {source.path}")


def check_paths_absent(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise ``ConfigError`` if any path already exists, to avoid overwriting source files."""
    if existing_paths := [path for path in paths if Location(spark, path).exists()]:
        raise ConfigError(
            f"Source files are never overwritten, and these exist: {', '.join(existing_paths)}"
        )


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a source without metadata columns. A corrupt record yields a row with the fields that could be parsed.

    Without a declared schema or ``infer_schema``, CSV and JSON values are read as strings, so nothing is lost before
    validation. Empty CSV fields are null. The result has the union of the columns in all files.
    """
    return _read_with_file_metadata(spark, source).drop(
        CORRUPT_RECORD, FILE, BLOCK_START
    )


def read_records(spark: SparkSession, source: Source) -> DataFrame:
    """Read the same rows as :func:`read_source`, with the lineage columns from :func:`as_records`."""
    return as_records(_read_with_file_metadata(spark, source))


def as_records(df: DataFrame) -> DataFrame:
    """Rename the file path column to ``SOURCE_FILE`` and, for text formats, the corrupt record column to ``RAW_LINE``.

    A source column that collides with a reserved name is renamed to ``original_<name>``.
    """
    renames = {
        name: f"original_{name}"
        for name in df.columns
        if name.lower() in RESERVED_COLUMNS
    }
    return df.withColumnsRenamed(
        renames | {FILE: SOURCE_FILE, CORRUPT_RECORD: RAW_LINE}
    )


def with_arrival_no(
    records: DataFrame, sources: Sequence[Source], start: int = 0
) -> DataFrame:
    """Add ``ARRIVAL_NO``, a sequence number from ``start`` with gaps, to the unshuffled records of ``sources``.

    Rows are numbered by source, file path and position in the file, regardless of how Spark packs files into tasks.
    Each split's range is derived from the file listing alone, so no extra scan is needed. The broadcast table has one
    row per file, like Spark's own file index. Once stored, the number is the row's stable identifier.
    """
    spark = records.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    min_split_bytes = max(
        1, min(sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes())
    )

    def list_files(source_no: int, source: Source) -> DataFrame:
        files = spark.read.options(**listing_options(source.options)).load(
            source.path, "binaryFile"
        )
        return files.selectExpr(
            f"{source_no} AS source_no",
            "_metadata.file_path",
            f"length DIV {min_split_bytes} + 1",
        )

    files = sorted(union_all(map(list_files, range(len(sources)), sources)).collect())
    offsets = accumulate((num_splits for _, _, num_splits in files), initial=0)
    file_offsets = [
        (path, offset) for (_, path, _), offset in zip(files, offsets, strict=False)
    ]
    first_splits = literal_table(
        spark, {SOURCE_FILE: "string", "_first_split": "bigint"}, file_offsets
    )

    first_split = coalesce(
        "_first_split",
        raise_error(concat(SOURCE_FILE, lit(" vanished during the load"))),
    )
    split_no = first_split + expr(f"{BLOCK_START} DIV {min_split_bytes}")
    return (
        records.withColumn(ARRIVAL_NO, monotonically_increasing_id() % _ROWS_PER_TASK)
        .join(broadcast(first_splits), SOURCE_FILE, "left")
        .withColumn(ARRIVAL_NO, start + split_no * _ROWS_PER_TASK + col(ARRIVAL_NO))
        .select(*quoted(records.drop(BLOCK_START).columns), ARRIVAL_NO)
    )


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files to a new directory, preserving whitespace, quotes and line breaks inside values."""
    rows.write.partitionBy(*partition_by).options(
        **CSV_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timeZone="UTC",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(path)


def write_json_arrays(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write rows to a new directory, with one JSON array per file."""
    fields = struct(quoted(name for name in rows.columns if name not in partition_by))
    records = rows.select(
        *quoted(partition_by),
        to_json(fields, {"ignoreNullFields": "false"}).alias("record"),
    )
    write_records_as_json_arrays(records, path, partition_by)


def write_records_as_json_arrays(
    records: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write the JSON strings in the ``record`` column to a new directory, with one array per file."""
    partition_cols = quoted(partition_by)
    # Records are sorted first so that a retried task assigns them to the same files.
    chunk_no = expr(f"monotonically_increasing_id() DIV {ROWS_PER_JSON_ARRAY}")
    window = (
        Window.partitionBy(*partition_cols, "run_no")
        .orderBy("record")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    arrays = (
        records.sortWithinPartitions(*partition_cols, "record")
        .withColumn("run_no", chunk_no)
        .withColumn(
            "file_no",
            floor(F.sum(octet_length("record")).over(window) / BYTES_PER_JSON_ARRAY),
        )
        .groupBy(*partition_cols, "run_no", "file_no")
        .agg(
            expr(
                r"concat('[\n', array_join(sort_array(collect_list(record)), ',\n'), '\n]') AS value"
            )
        )
    )
    arrays.drop("run_no", "file_no").write.partitionBy(*partition_by).option(
        "maxRecordsPerFile", 1
    ).text(path)


WRITERS = {"csv": write_csv, "json": write_json_arrays}


def _read_with_file_metadata(spark: SparkSession, source: Source) -> DataFrame:
    check_exists(spark, source)
    if source.format == "json":
        return union_all(scan.read(spark) for scan in json_scans(spark, source))
    if source.format == "csv":
        check_quotes(spark, source)
        return csv_scan(spark, source).read(spark)
    reader = spark.read.option("mergeSchema", True).options(**source.options)
    schema = source.schema or reader.parquet(source.path).schema
    return Scan("parquet", [source.path], schema, source.options).read(spark)
