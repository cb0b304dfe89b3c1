"""A streaming file source and helpers shared by all streaming loads."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cupel.config import Source
from cupel.errors import ConfigError
from cupel.functions import quoted
from cupel.session import session_defaults
from cupel.sources.csv_files import csv_scan
from cupel.sources.files import as_records, check_exists
from cupel.sources.json_files import json_scan
from cupel.sources.scans import BLOCK_START, FILE, Scan
from cupel.storage.lakehouse import Lakehouse
from cupel.storage.scratch import discarding_steps

BatchHandler = Callable[[DataFrame, str], object]

# Late rows are never dropped, so state grows with the data. RocksDB keeps it on disk rather than on the executor
# heap, and changelog checkpointing writes only each batch's changes.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStreamSource:
    """Streams files with a declared ``schema`` as they arrive in ``path`` or its subfolders.

    ``options`` are passed to Spark's file source; ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` limit batch size.
    With a ``poll_interval`` such as ``"1 minute"``, the query keeps running. Without one, it processes the
    available files and stops.
    """

    path: str
    schema: StructType | str
    format: str = "parquet"
    options: Mapping[str, Any] = field(default_factory=dict)
    poll_interval: str | None = None
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    @classmethod
    def of(
        cls, spark: SparkSession, source: Source, poll_interval: str | None = None
    ) -> FileStreamSource:
        """Create a streaming source from a source config, parsing files the same way as a batch run.

        A stream's schema cannot evolve. CSV may infer columns from its header, since a file with a different header
        fails the stream. Other formats would silently drop new columns, so they must declare a schema.
        """
        check_exists(spark, source)
        if source.format == "csv":
            scan = csv_scan(
                spark,
                replace(
                    source, options={"recursiveFileLookup": True, **source.options}
                ),
            )
        elif not source.schema:
            raise ConfigError(
                f"Declare source.schema to stream {source.path}; later columns would be lost otherwise"
            )
        elif source.format == "json" and source.multiline:
            raise ConfigError(
                f"A stream cannot check that the arrays in {source.path} are whole; load them by a run"
            )
        elif source.format == "json":
            scan = json_scan(
                source,
                StructType.fromDDL(source.schema),
                is_document=False,
                paths=[source.path],
            )
        else:
            scan = Scan(source.format, [source.path], source.schema, source.options)
        return cls(
            source.path,
            scan.schema,
            scan.format,
            scan.options,
            poll_interval,
            scan.finish,
        )

    def start(
        self,
        lake: Lakehouse,
        name: str,
        handler: BatchHandler,
        prepare: Callable[[DataFrame], DataFrame] = lambda stream: stream,
        with_source_file: bool = False,
    ) -> StreamingQuery:
        """Call ``handler(batch_df, label)`` for each micro-batch of the prepared stream, checkpointed under ``name``.

        A batch replayed after a restart keeps the same label, which tables use to make writes idempotent.
        """
        raw_stream = Scan(
            self.format, [self.path], self.schema, self.options, self.finish
        ).stream(lake.spark)
        stream = as_records(
            raw_stream if with_source_file else raw_stream.drop(FILE)
        ).drop(BLOCK_START)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with discarding_steps():
                handler(batch_df, f"{stream_id}/{batch_id}")

        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        writer = (
            prepare(stream)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                (lake.zone("metadata") / "checkpoints" / name).path,
            )
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with session_defaults(lake.spark, _STATE_SETTINGS):
            return writer.start()


def parse_stream_id(label: str) -> str:
    """Extract the streaming query ID from a batch label."""
    return label.partition("/")[0]


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Deduplicate the stream, emitting each distinct row only in its first batch, however late duplicates arrive."""
    return _distinct_rows(stream).filter("NOT _is_known").drop("_is_known")


def with_known_keys(
    stream: DataFrame, keys: Sequence[str], is_candidate: Column
) -> DataFrame:
    """Add a marker row for each key in a batch that an earlier batch also had. Only ``is_candidate`` rows are tracked.

    The keys are kept in Spark's state store, so the cost of a batch does not grow with the number of earlier batches.
    """
    known_keys = _distinct_rows(
        stream.filter(is_candidate).select(quoted(keys))
    ).filter("_is_known")
    return stream.withColumn("_is_known", lit(False)).unionByName(
        known_keys, allowMissingColumns=True
    )


def split_off_known_keys(
    batch_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized batch from :func:`with_known_keys` into its data rows and previously seen keys."""
    return batch_df.filter("NOT _is_known").drop("_is_known"), batch_df.filter(
        "_is_known"
    ).select(quoted(keys))


def _distinct_rows(stream: DataFrame) -> DataFrame:
    """Return each batch's distinct rows, with ``_is_known`` flagging those seen in an earlier batch.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas an aggregation combines them map-side.
    ``current_timestamp`` is constant within a batch, so a row with two different timestamps has been seen before.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(quoted(stream.columns))
        .agg((F.min("_batch_time") != F.max("_batch_time")).alias("_is_known"))
    )
