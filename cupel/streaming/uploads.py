"""Ingest uploaded files as they arrive, skipping duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, isnull, sha2, when
from pyspark.sql.streaming import StreamingQuery

from cupel.functions import asc
from cupel.operators.dedupe import mark_first
from cupel.operators.lineage import SOURCE_FILE, with_ingestion_metadata
from cupel.operators.schemas import union_all
from cupel.sources.uploads import split_records, with_format
from cupel.storage.lakehouse import Lakehouse
from cupel.storage.scratch import materialize
from cupel.streaming.inbox import (
    FileStreamSource,
    split_off_known_keys,
    with_known_keys,
)

_UPLOAD_DEDUP_KEYS = ["dataset_name", "file_format", "digest"]
_IS_LOADED = "outcome = 'loaded'"


class UploadIngestion:
    """Loads well-formed records into Bronze, quarantines malformed ones and logs the outcome of every file.

    Files with the same dataset, format and content are duplicates, regardless of file name. Content is
    compared by SHA-256 digest to keep the streaming state small.
    """

    def __init__(self, lake: Lakehouse, name: str = "upload_records") -> None:
        self._lake, self._name = lake, name
        self.records = lake.table("bronze", name)
        self.bad_records = lake.table("quarantine", name)
        self.ledger = lake.table("metadata", f"{name}_ledger")

    def start(self, source: FileStreamSource, run_id: str) -> StreamingQuery:
        """Ingest a stream of rows with ``file_id``, ``dataset_name``, ``file_name`` and ``file_text``."""

        def prepare(uploads_df: DataFrame) -> DataFrame:
            files_df = with_format(uploads_df).withColumn(
                "digest", sha2("file_text", 256)
            )
            return with_known_keys(
                files_df, _UPLOAD_DEDUP_KEYS, isnotnull("file_format")
            )

        return source.start(
            self._lake,
            self._name,
            lambda df, label: self._ingest(df, label, run_id),
            prepare,
        )

    def _ingest(self, batch_df: DataFrame, label: str, run_id: str) -> None:
        """Ingest one micro-batch. Replaying it with the same label is idempotent."""
        files_df, known_keys = split_off_known_keys(
            materialize(batch_df), _UPLOAD_DEDUP_KEYS
        )
        digests_df = files_df.select("file_id", *_UPLOAD_DEDUP_KEYS)
        marked_df = mark_first(
            digests_df,
            _UPLOAD_DEDUP_KEYS,
            asc("file_id"),
            ["file_id"],
            "is_new",
            earlier=known_keys,
        )
        outcome = (
            when(isnull("file_format"), "rejected")
            .when(col("is_new"), "loaded")
            .otherwise("repeated")
        )
        ledger_part = self.ledger.stage(
            marked_df.withColumn("outcome", outcome).drop("is_new")
        )

        new_files = files_df.drop("digest").join(
            ledger_part.read().filter(_IS_LOADED), "file_id", "left_semi"
        )
        records = with_ingestion_metadata(
            split_records(new_files.withColumnRenamed("file_name", SOURCE_FILE)), run_id
        )
        valid_part, malformed_part = self.records.stage_split(
            records, col("is_bad"), self.bad_records
        )
        self.records.append(valid_part.without("is_bad", "record_text"), label)
        self.bad_records.append(malformed_part.without("is_bad"), label)
        self.ledger.append(ledger_part, label)

    def report(self) -> DataFrame:
        """Return per-dataset counts of files by outcome and of loaded and malformed records."""
        outcomes_df = union_all(
            [
                self.ledger.read().select("dataset_name", "outcome"),
                self.records.read().selectExpr("dataset_name", "'record' AS outcome"),
                self.bad_records.read().selectExpr(
                    "dataset_name", "'bad record' AS outcome"
                ),
            ]
        )
        outcome = col("outcome")
        return outcomes_df.groupBy("dataset_name").agg(
            count_if(outcome.isin("rejected", "repeated", "loaded")).alias(
                "files_seen"
            ),
            count_if(outcome == "rejected").alias("files_rejected"),
            count_if(outcome == "repeated").alias("files_repeated"),
            count_if(outcome == "loaded").alias("files_loaded"),
            count_if(outcome == "record").alias("records_loaded"),
            count_if(outcome == "bad record").alias("bad_records"),
        )
