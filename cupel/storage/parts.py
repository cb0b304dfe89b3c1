"""Stage rows in new Parquet folders, which are invisible to readers until committed to a table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import coalesce, concat, lit, raise_error
from pyspark.sql.types import StructType

from cupel.storage.location import Location, unique_name

# Folders are named as partitions of this column, so a single write can produce several of them.
_PART = "_part"


@dataclass(frozen=True)
class Part:
    """A Parquet folder and the schema to read it with."""

    folder: Location
    schema: StructType

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)

    def without(self, *columns: str) -> Part:
        """Return a view of the same files without the given columns."""
        return self.only(name for name in self.schema.names if name not in columns)

    def only(self, columns: Iterable[str]) -> Part:
        """Return a view of the same files with only the given columns."""
        return Part(self.folder, StructType([self.schema[name] for name in columns]))

    def to_record(self) -> dict[str, Any]:
        """Return the JSON-serializable metadata that a table needs to restore this part."""
        return {"folder": self.folder.name, "schema": self.schema.jsonValue()}


def write_part(df: DataFrame, parent: Location) -> Part:
    """Write all rows to one new folder."""
    folder = parent / f"{_PART}={unique_name()}"
    _writer(df).parquet(folder.path)
    return Part(folder, df.schema)


def write_numbered_parts(
    df: DataFrame, parent: Location, part_no: Column, expected: Iterable[int]
) -> dict[int, Part]:
    """Write one new folder per value of the integer ``part_no`` in a single job, and return the parts in order.

    Every part number in ``expected`` gets a folder, even if it has no rows.
    """
    suffix = f"-{unique_name()}"
    prefix = coalesce(
        part_no.cast("string"), raise_error(f"A row for {parent} has no number")
    )
    _writer(df.withColumn(_PART, concat(prefix, lit(suffix)))).parquet(
        parent.path, "append", partitionBy=_PART
    )
    written_names = (
        folder.name.removesuffix(suffix)
        for folder in parent.matches(f"{_PART}=*{suffix}")
    )
    part_numbers = sorted(
        {*expected, *(int(name.partition("=")[2]) for name in written_names)}
    )
    return {
        n: Part((parent / f"{_PART}={n}{suffix}").make_folder(), df.schema)
        for n in part_numbers
    }


def _writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's codec, or zstd if unset. Snappy barely compresses digits and hex keys."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return df.write.option("compression", codec or "zstd")
