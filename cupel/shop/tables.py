"""Access the shop's raw, cleaned and validated data, from Parquet extracts or from a lakehouse."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.config import load_configs
from cupel.errors import MissingDataError
from cupel.operators.cleaning import clean
from cupel.operators.lineage import ARRIVAL_NO, FAILED_RULE
from cupel.operators.merge import DELIVERY_NO
from cupel.operators.star import StarTable, get_source_names
from cupel.operators.validation import validate_rows, get_valid_rows
from cupel.plans.gold import build_star
from cupel.plans.silver import read_outcomes
from cupel.shop.model import SHOP_CONFIG, SOURCE_COLUMNS
from cupel.storage.lakehouse import Lakehouse
from cupel.storage.location import Location
from cupel.storage.run_log import new_run_id

UPDATE_TABLES = {
    "customers": "customer_updates",
    "products": "product_updates",
    "orders": "order_updates",
}

# The shop's dataset configs, with row_id (the row's position in its source) as the sequence column.
CONFIGS = {
    name: replace(config, sequence_columns=("row_id",))
    for name, config in load_configs(SHOP_CONFIG).items()
}

_UPLOADS_SCHEMA = "file_id bigint, dataset_name string, file_name string, uploaded_at timestamp, file_text string"
_RUN_HISTORY_SCHEMA = "run_id string, stage string, status string, started_at timestamp, finished_at timestamp, duration_seconds double"


def text_schema(dataset: str) -> str:
    """Return a DDL schema that types all of a dataset's source columns as strings."""
    return ", ".join(f"{name} string" for name in SOURCE_COLUMNS[dataset])


class Shop:
    """A directory of Parquet extracts, cleaned and validated on the fly.

    ``raw_<dataset>.parquet`` holds the initial extract as strings, with each record's unique position in
    ``row_id``. The tables in ``UPDATE_TABLES`` hold incremental batches, numbered from 1 in ``batch_no``.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = Location(spark, data_dir)

    def location(self, table: str) -> Location:
        location = self.folder / f"{table}.parquet"
        if not location.exists():
            raise MissingDataError(f"Table not found: {location}")
        return location

    def table(self, table: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.location(table).path)

    def raw(self, dataset: str) -> DataFrame:
        """Return the raw initial extract."""
        return self.table(f"raw_{dataset}", f"row_id bigint, {text_schema(dataset)}")

    def cleaned(self, dataset: str) -> DataFrame:
        """Return all rows of the initial extract, trimmed and cast."""
        return clean(self.raw(dataset), CONFIGS[dataset])

    def evaluated(self, dataset: str) -> DataFrame:
        """Return all cleaned rows with their validation result in ``failed_rule``."""
        return validate_rows(self.cleaned(dataset), CONFIGS[dataset])

    def valid(self, dataset: str) -> DataFrame:
        """Return the rows that pass validation for Silver."""
        return get_valid_rows(self.cleaned(dataset), CONFIGS[dataset])

    def with_star(
        self, star_tables: Sequence[StarTable], lake_dir: str | None = None
    ) -> Lakehouse:
        """Eagerly build the star schema in Gold, under ``lake_dir`` if given, and return the lakehouse."""
        lake = Lakehouse(self.spark, lake_dir)
        build_star(
            lake,
            star_tables,
            {name: self.valid(name) for name in get_source_names(star_tables)},
            new_run_id(),
        )
        return lake

    def updates(self, dataset: str) -> DataFrame:
        """Return all raw incremental batches."""
        return self.table(
            UPDATE_TABLES[dataset],
            f"row_id bigint, batch_no int, {text_schema(dataset)}",
        )

    def cleaned_updates(self, dataset: str) -> DataFrame:
        """Return all incremental batches, trimmed and cast."""
        return clean(self.updates(dataset), CONFIGS[dataset])

    def first_batch(self, dataset: str) -> DataFrame:
        """Return the initial extract as batch 0."""
        return self.raw(dataset).selectExpr(
            "row_id", "0 AS batch_no", *SOURCE_COLUMNS[dataset]
        )

    def changes(self, dataset: str) -> DataFrame:
        """Return the union of the initial extract and all incremental batches."""
        return self.first_batch(dataset).unionByName(self.updates(dataset))

    def cleaned_changes(self, dataset: str) -> DataFrame:
        """Return the initial extract and all incremental batches, trimmed and cast."""
        return clean(self.changes(dataset), CONFIGS[dataset])

    def uploads(self) -> DataFrame:
        """Return the user-uploaded files, each with its full text."""
        return self.table("upload_files", _UPLOADS_SCHEMA)

    def run_history(self) -> DataFrame:
        """Return one row per stage attempt."""
        return self.table("run_history", _RUN_HISTORY_SCHEMA)


class StoredShop(Shop):
    """A shop backed by a populated lakehouse. Silver, quarantine and Gold tables are read, not recomputed.

    Raw rows come from the current Bronze table. The first batch and updates are the batches merged into Bronze.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(spark, data_dir)
        self._lake = Lakehouse(spark, data_dir)

    def raw(self, dataset: str) -> DataFrame:
        return _select_extract_columns(
            self._lake.require("bronze", [dataset])[dataset], dataset
        )

    def valid(self, dataset: str) -> DataFrame:
        return _select_extract_columns(
            self._lake.require("silver", [dataset])[dataset], dataset
        )

    def evaluated(self, dataset: str) -> DataFrame:
        self._lake.require("silver", [dataset])
        return _select_extract_columns(
            read_outcomes(self._lake, dataset), dataset, FAILED_RULE
        )

    def changes(self, dataset: str) -> DataFrame:
        batches = self._lake.deliveries(dataset).read()
        return _select_extract_columns(batches, dataset, f"{DELIVERY_NO} AS batch_no")

    def first_batch(self, dataset: str) -> DataFrame:
        return self.changes(dataset).filter("batch_no = 0")

    def updates(self, dataset: str) -> DataFrame:
        return self.changes(dataset).filter("batch_no > 0")

    def with_star(
        self, star_tables: Sequence[StarTable], lake_dir: str | None = None
    ) -> Lakehouse:
        return super().with_star(star_tables, lake_dir) if lake_dir else self._lake

    def run_history(self) -> DataFrame:
        return self._lake.runs.read()


def open_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Open the shop in ``data_dir``, which is either a lakehouse root or a directory of extracts."""
    is_lakehouse = (Location(spark, data_dir) / "bronze").exists()
    return (StoredShop if is_lakehouse else Shop)(spark, data_dir)


def iter_batches(changes: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each ``batch_no`` with its rows, in order. Empty input yields one empty batch.

    Only batch numbers are collected. Each filter is pushed down to the Parquet scan, which skips the other batches.
    """
    batch_numbers = sorted(
        batch_no for (batch_no,) in changes.select("batch_no").distinct().collect()
    )
    for batch_no in batch_numbers or [0]:
        yield batch_no, changes.filter(col("batch_no") == batch_no)


def _select_extract_columns(
    df: DataFrame, dataset: str, *extra_exprs: str
) -> DataFrame:
    row_id = "row_id" if ARRIVAL_NO not in df.columns else f"{ARRIVAL_NO} AS row_id"
    return df.selectExpr(row_id, *SOURCE_COLUMNS[dataset], *extra_exprs)
