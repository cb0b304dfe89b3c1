"""File scan definitions shared by batch and streaming reads."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Columns for a corrupt record's raw text, and for each record's file path and split offset.
CORRUPT_RECORD = "_broken_text"
FILE = "_file"
BLOCK_START = "_block_start"

# Reader options that control file listing rather than parsing.
_LISTING_OPTIONS = (
    "recursivefilelookup",
    "pathglobfilter",
    "modifiedbefore",
    "modifiedafter",
)


@dataclass(frozen=True)
class Scan:
    """A scan of files with the same format and layout. ``finish`` post-processes the reader's output into records."""

    format: str
    paths: Sequence[str]
    schema: StructType | str
    options: Mapping[str, Any] = field(default_factory=dict)
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the records, each with its ``FILE`` and the ``BLOCK_START`` of its split."""
        return self._located(
            spark.read.load(list(self.paths), self.format, self.schema, **self.options)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream files from the first path and its subdirectories, with the same columns as :meth:`read`."""
        reader = spark.readStream.option("recursiveFileLookup", True)
        return self._located(
            reader.load(self.paths[0], self.format, self.schema, **self.options)
        )

    def _located(self, df: DataFrame) -> DataFrame:
        metadata_exprs = (
            f"_metadata.file_path AS {FILE}",
            f"_metadata.file_block_start AS {BLOCK_START}",
        )
        return self.finish(df.selectExpr("*", *metadata_exprs))


def with_corrupt_record_field(schema: StructType) -> StructType:
    """Add the field that holds a corrupt record's raw text. With no data columns, there are no records, so omit it."""
    fields = [column for column in schema if column.name != CORRUPT_RECORD]
    return StructType(fields).add(CORRUPT_RECORD, "string") if fields else StructType()


def listing_options(options: Mapping[str, Any]) -> dict[str, Any]:
    """Return the source options that control which files are listed."""
    return {
        name: value
        for name, value in options.items()
        if name.lower() in _LISTING_OPTIONS
    }
