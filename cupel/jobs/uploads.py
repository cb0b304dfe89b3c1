"""Jobs that parse and profile user-uploaded transaction files and refresh datasets from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    get_json_object,
    struct,
    when,
)

from cupel.config import DatasetConfig, Source
from cupel.functions import asc, read_decimal, read_time
from cupel.operators.inference import draft_configs, infer_column_types
from cupel.operators.ordering import KeyWindowSpec, with_window_columns
from cupel.plans.self_service import refresh_from_uploads
from cupel.shop.tables import open_shop
from cupel.sources.uploads import cell, csv_header, split_records, with_format
from cupel.storage.lakehouse import Lakehouse
from cupel.storage.run_log import new_run_id

TRANSACTIONS_CONFIG = DatasetConfig(
    name="transactions",
    source=Source("upload_files.parquet", "parquet"),
    primary_key=("transaction_id",),
    required_columns=("transaction_id", "customer_id", "amount"),
)

_TRANSACTION_COLUMNS = ("transaction_id", "customer_id", "amount", "paid_at", "note")


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV uploads into a common schema regardless of their headers. ``is_malformed`` flags a wrong field count."""
    transactions = _parse_transactions(
        split_records(_read_upload_files(spark, data_dir, "csv"))
    )
    return transactions.select(
        "file_id",
        "record_no",
        *_TRANSACTION_COLUMNS,
        col("is_bad").alias("is_malformed"),
    )


def read_json_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read JSON array and JSON Lines uploads into a common schema. ``is_corrupt`` flags non-object records."""
    records = split_records(
        _read_upload_files(spark, data_dir, "json"), keep_texts=True
    )
    return _parse_transactions(records, allow_exponent=True).select(
        "file_id",
        "record_no",
        *_TRANSACTION_COLUMNS,
        when(~col("is_bad"), get_json_object("record_text", "$.device.kind")).alias(
            "device_kind"
        ),
        col("is_bad").alias("is_corrupt"),
    )


def upload_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's format and status, with its column, record and bad record counts."""
    records = split_records(_read_upload_files(spark, data_dir), keep_empty_files=True)
    # collect_set is bounded: it only holds the distinct column lists of one file, which is itself a single input row.
    file_stats = records.groupBy("file_id", "dataset_name", "file_format").agg(
        flatten(collect_set("column_names")).alias("names"),
        count("record_no").alias("records"),
        count_if("is_bad").alias("bad"),
    )
    return file_stats.selectExpr(
        "file_id",
        "dataset_name",
        "file_format",
        """CASE
            WHEN file_format IS NULL THEN 'unsupported'
            WHEN records = 0 THEN 'empty'
            WHEN records = bad THEN 'unreadable'
            ELSE 'ok'
        END AS status""",
        "array_size(CASE file_format WHEN 'csv' THEN names WHEN 'json' THEN array_distinct(names) END) AS column_count",
        "nvl2(file_format, records, NULL) AS record_count",
        "nvl2(file_format, bad, NULL) AS bad_records",
    )


def infer_upload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one stable type per column for each dataset, using all of its CSV uploads."""
    return infer_column_types(
        split_records(_read_upload_files(spark, data_dir, "csv"), keep_empty_files=True)
    )


def upload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns added or dropped between a dataset's consecutive CSV uploads, and flag breaking changes."""
    headers = _read_upload_files(spark, data_dir, "csv").select(
        "dataset_name",
        "uploaded_at",
        "file_id",
        explode(csv_header(col("file_text"))).alias("names"),
    )
    upload_window = KeyWindowSpec(
        ["dataset_name"], asc("uploaded_at", "file_id"), before={"previous": "file"}
    )
    header_pairs = with_window_columns(
        headers.withColumn("file", struct("file_id", "names")), upload_window
    )
    changed_columns = concat(
        array_except("names", "previous.names"), array_except("previous.names", "names")
    )
    was_added = array_contains("names", col("column_name"))
    return header_pairs.withColumn("column_name", explode(changed_columns)).select(
        "dataset_name",
        "file_id",
        col("previous.file_id").alias("previous_file_id"),
        "column_name",
        when(was_added, "added").otherwise("dropped").alias("change"),
        (
            ~was_added & col("column_name").isin(*TRANSACTIONS_CONFIG.required_columns)
        ).alias("breaks_config"),
    )


def propose_dataset_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest each uploaded dataset's key, required columns, casts and deduplication for the user to confirm."""
    return draft_configs(split_records(_read_upload_files(spark, data_dir)))


def user_upload_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh every self-service dataset from its latest upload, and report the outcome of each."""
    uploads = open_shop(spark, data_dir).uploads()
    outcomes = refresh_from_uploads(
        Lakehouse(spark, lake_dir), uploads, TRANSACTIONS_CONFIG, new_run_id()
    )
    return outcomes.drop("business_rule_failures")


def _read_upload_files(
    spark: SparkSession, data_dir: str, file_format: str | None = None
) -> DataFrame:
    files = with_format(open_shop(spark, data_dir).uploads())
    return files.filter(col("file_format") == file_format) if file_format else files


def _parse_transactions(records: DataFrame, allow_exponent: bool = False) -> DataFrame:
    """Extract the transaction columns by name, parsing ``amount`` as a decimal and ``paid_at`` as a timestamp."""
    return records.withColumns(
        {name: cell(name) for name in _TRANSACTION_COLUMNS}
    ).withColumns(
        {
            "amount": read_decimal("amount", allow_exponent=allow_exponent),
            "paid_at": read_time("paid_at"),
        }
    )
