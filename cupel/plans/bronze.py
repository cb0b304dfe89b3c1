"""Bronze: ingest raw source files and add lineage metadata."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, replace
from functools import reduce
from itertools import batched, groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from cupel.concurrency import map_concurrently
from cupel.config import DatasetConfig, Source
from cupel.functions import checksum, has_null
from cupel.operators.lineage import (
    ARRIVAL_NO,
    SOURCE_FILE,
    nullify_malformed,
    is_malformed,
    with_ingestion_metadata,
)
from cupel.operators.merge import DELIVERY_NO, UpsertLastWriteWins
from cupel.operators.schemas import conform_to_schema, union_all, widest_schema
from cupel.plans.watermarking import WatermarkTracker
from cupel.sources.files import check_exists, with_arrival_no, read_records
from cupel.sources.literals import literal_table
from cupel.storage.lakehouse import Lakehouse
from cupel.storage.location import Location
from cupel.storage.parts import Part
from cupel.storage.watermarks import Watermark

logger = logging.getLogger(__name__)

# Maximum number of deliveries read per batch, which bounds the size of each query plan.
DELIVERIES_PER_PASS = 20

# Bronze table metadata keys: the next row number, the next delivery number and the last non-delivery change.
NEXT_ARRIVAL_NO = "next_arrival_no"
NEXT_DELIVERY_NO = "next_delivery_no"
OTHER_CHANGE = "other_change"

_COUNTS = ("records_read", "records_skipped", "records_set_aside")


class LoadResult(NamedTuple):
    """Load metrics for one dataset and run. Each record is loaded, skipped as stale or quarantined as undated."""

    dataset: str
    load_mode: str
    records_read: int
    records_skipped: int
    records_set_aside: int
    watermark: str | None


class _Delivery(NamedTuple):
    """One delivery of source records. ``name`` is its subfolder, if the source has one per delivery."""

    name: str | None
    source: Source
    records: DataFrame


def run_bronze(
    lake: Lakehouse, configs: Sequence[DatasetConfig], run_id: str
) -> DataFrame:
    """Ingest the datasets concurrently and return one :class:`LoadResult` row per dataset."""
    for config in configs:
        check_exists(lake.spark, config.source)
    results = map_concurrently(
        lake.spark, lambda config: ingest(lake, config, run_id), configs
    )
    columns = {
        "dataset": "string",
        "load_mode": "string",
        **dict.fromkeys(_COUNTS, "bigint"),
        "watermark": "string",
    }
    return literal_table(lake.spark, columns, results)


def ingest(lake: Lakehouse, config: DatasetConfig, run_id: str) -> LoadResult:
    """Overwrite the dataset's Bronze table from its source, or upsert into it if the dataset is incremental.

    With ``source.deliveries``, each subfolder of the source is a delivery. Pending deliveries are loaded in
    name order, and the table is rewritten once regardless of how many there are.
    """
    ingestion = _Ingestion(lake, config, run_id)
    for batch in _iter_pending_delivery_batches(lake, config):
        ingestion.stage(batch)
    result = ingestion.publish()
    logger.info("Run %s stored %s", run_id, result)
    return result


def _iter_pending_delivery_batches(
    lake: Lakehouse, config: DatasetConfig
) -> Iterator[Sequence[_Delivery]]:
    """Yield pending deliveries in batches that a single Spark job can read."""
    spark, source = lake.spark, config.source
    if not source.deliveries:
        yield [_Delivery(None, source, read_records(spark, source))]
        return

    def read_delivery(folder: Location) -> _Delivery:
        delivery_source = replace(source, path=folder.path)
        return _Delivery(
            folder.name, delivery_source, read_records(spark, delivery_source)
        )

    loaded = set(lake.table("bronze", config.name).notes().get("deliveries", ()))
    folders = [
        folder
        for folder in Location(spark, source.path).subfolders()
        if folder.name not in loaded
    ]
    # skip_older depends on the watermark from the previous delivery, so it requires one delivery per batch.
    batch_size = (
        DELIVERIES_PER_PASS
        if config.incremental.enabled and not config.incremental.skip_older
        else 1
    )
    for _, group in groupby(
        map_concurrently(spark, read_delivery, folders),
        lambda delivery: delivery.records.schema,
    ):
        yield from batched(group, batch_size)


class _Ingestion:
    """Tracks the staged deliveries and uncommitted table metadata for one dataset and run."""

    def __init__(self, lake: Lakehouse, config: DatasetConfig, run_id: str) -> None:
        self._lake = lake
        self._config = config
        self._run_id = run_id
        self._table = lake.table("bronze", config.name)
        self._undated = lake.table("quarantine", f"{config.name}_undated")
        self._notes = {
            NEXT_ARRIVAL_NO: 0,
            NEXT_DELIVERY_NO: 0,
            "deliveries": [],
            **self._table.notes(),
        }
        self._counts = dict.fromkeys(_COUNTS, 0)
        self._parts: dict[int, Part] = {}

    def stage(self, batch: Sequence[_Delivery]) -> None:
        """Stage a batch of deliveries in a single scan. The records are not visible to readers until published."""
        config = self._config
        first_no = self._notes[NEXT_DELIVERY_NO]
        df = self._numbered(batch, first_no)
        tracks_watermark = (
            config.incremental.enabled and config.incremental.column in df.columns
        )
        tracker = (
            WatermarkTracker(self._watermark(), config, df.schema)
            if tracks_watermark
            else None
        )
        part, metrics = self._write(df, tracker)

        self._counts = {
            name: count + metrics.get(name, 0) for name, count in self._counts.items()
        }
        self._notes["deliveries"] += [
            delivery.name for delivery in batch if delivery.name
        ]
        self._notes[NEXT_ARRIVAL_NO] = (
            metrics["last_arrival_no"] or self._notes[NEXT_ARRIVAL_NO]
        ) + 1
        if config.incremental.enabled and metrics["records_read"]:
            config.check_columns(
                df.columns, [*config.primary_key, *config.sequence_columns]
            )
        if tracker and (watermark := tracker.watermark(metrics["watermark"])):
            self._notes["watermark"] = asdict(watermark)
        if new_part := self._without_replayed_rows(part, metrics):
            self._parts[first_no] = new_part
            self._notes[NEXT_DELIVERY_NO] += len(batch)

    def publish(self) -> LoadResult:
        """Commit the staged data to the table, and only then advance the watermark."""
        name = self._config.name
        is_incremental = self._config.incremental.enabled
        metadata = {**self._notes, "view": self._config.table_name}
        if self._parts and is_incremental:
            merged_part = self._merged()
            for delivery_no, part in self._parts.items():
                self._lake.deliveries(name).append(part, str(delivery_no))
            self._table.replace(merged_part, **metadata)
        elif self._parts:
            latest_part = self._parts[max(self._parts)]
            self._table.replace(
                latest_part.without(DELIVERY_NO),
                **metadata | {OTHER_CHANGE: latest_part.folder.name},
            )
        watermark = self._watermark() if is_incremental else None
        self._lake.watermarks.store(name, watermark)
        load_mode = "merge" if is_incremental else "overwrite"
        return LoadResult(
            name, load_mode, **self._counts, watermark=watermark and watermark.value
        )

    def _watermark(self) -> Watermark | None:
        return (
            Watermark(**self._notes["watermark"])
            if "watermark" in self._notes
            else None
        )

    def _numbered(self, batch: Sequence[_Delivery], first_no: int) -> DataFrame:
        """Union the deliveries and add arrival and delivery numbers to each record."""
        df = union_all(
            delivery.records.withColumn(DELIVERY_NO, lit(i))
            for i, delivery in enumerate(batch, first_no)
        )
        df = with_arrival_no(
            df, [delivery.source for delivery in batch], self._notes[NEXT_ARRIVAL_NO]
        )
        return nullify_malformed(
            df, [*self._config.primary_key, self._config.incremental.column]
        )

    def _write(
        self, df: DataFrame, tracker: WatermarkTracker | None
    ) -> tuple[Part, dict[str, Any]]:
        """Stage the rows to load, collecting metrics over all input rows in the same pass."""
        config, observation = self._config, Observation()
        metric_exprs: dict[str, Column] = {
            "records_read": F.count("*"),
            "last_arrival_no": F.max(ARRIVAL_NO),
        }
        if config.incremental.enabled and not config.source.deliveries:
            data_cols = df.drop(SOURCE_FILE, ARRIVAL_NO, DELIVERY_NO).columns
            position = col(ARRIVAL_NO) - self._notes[NEXT_ARRIVAL_NO]
            metric_exprs |= {
                "content": checksum(data_cols),
                "order": checksum(data_cols, position),
            }
        if tracker:
            metric_exprs["watermark"] = tracker.raised_by(tracker.value)

        def build_observed_df() -> DataFrame:
            aliased_exprs = (expr.alias(name) for name, expr in metric_exprs.items())
            return with_ingestion_metadata(df, self._run_id).observe(
                observation, *aliased_exprs
            )

        if not (tracker and config.incremental.skip_older):
            return self._table.stage(build_observed_df()), observation.get
        is_stale = tracker.value.isNotNull() & ~tracker.is_new
        is_undated = tracker.value.isNull() & ~is_malformed(df.columns)
        metric_exprs |= {
            "records_skipped": count_if(is_stale),
            "records_set_aside": count_if(is_undated),
        }
        part, undated_part = self._table.stage_split(
            build_observed_df().filter(~is_stale), is_undated, self._undated
        )
        metrics = observation.get
        if metrics["records_set_aside"]:
            self._undated.append(
                undated_part, metrics.get("content", str(self._notes[NEXT_DELIVERY_NO]))
            )
        return part, metrics

    def _without_replayed_rows(
        self, part: Part, metrics: dict[str, Any]
    ) -> Part | None:
        """Compare checksums with the previous load to keep replays idempotent.

        An exact replay returns None. A reordered replay is applied, but without its already loaded null-key rows.
        """
        previous = self._notes.get("checksums", {})
        current = {
            name: metrics[name] for name in ("content", "order") if name in metrics
        }
        self._notes["checksums"] = current
        if not current or current["content"] != previous.get("content"):
            return part
        return (
            None
            if current == previous
            else self._table.stage(
                part.read().filter(~has_null(self._config.primary_key))
            )
        )

    def _merged(self) -> Part:
        """Return the table with all staged deliveries upserted. Its first delivery is stored without deduplication."""
        config = self._config
        table = self._table
        first_no = min(self._parts)
        if not table.exists() and self._notes[NEXT_DELIVERY_NO] == first_no + 1:
            return self._parts[first_no].without(DELIVERY_NO)
        existing_schemas = [table.schema()] if table.exists() else []
        schema = reduce(
            widest_schema,
            existing_schemas + [part.schema for part in self._parts.values()],
        )
        changes_df = union_all(
            conform_to_schema(part.read(), schema) for part in self._parts.values()
        )
        if existing_schemas:
            target_df = conform_to_schema(table.read(), schema)
        else:
            is_first_delivery = col(DELIVERY_NO) == first_no
            target_df = changes_df.filter(is_first_delivery)
            changes_df = changes_df.filter(~is_first_delivery)
        upsert = UpsertLastWriteWins(
            config.primary_key, ARRIVAL_NO, config.sequence_columns
        )
        return table.stage(upsert.apply(target_df.drop(DELIVERY_NO), changes_df))
