"""Tables with Hive-style monthly partitions, which any Parquet reader can prune."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from cupel.functions import quote, utc_month
from cupel.storage.location import Location, unique_name


@dataclass(frozen=True)
class MonthlyTable:
    """A table partitioned by ``month_column``, the UTC month of ``time_column`` as ``yyyy-MM``."""

    location: Location
    time_column: str
    month_column: str

    @property
    def month(self) -> Column:
        """The expression that computes a row's month partition."""
        return utc_month(quote(self.time_column))

    def replace(self, rows: DataFrame, months: Collection[str] = ()) -> None:
        """Overwrite the whole table with ``rows``, or only the given ``months`` with their matching rows.

        An overwritten month with no rows loses its partition. New partitions are swapped in once all are written.
        The old ones are archived under ``_replaced``, which readers ignore.
        """
        staging_folder = self.location.make_temporary_folder("_draft") / "rows"
        archive_folder = self.location / "_replaced" / unique_name()
        filtered_df = rows.filter(self.month.isin(*months)) if months else rows
        # Rebalancing writes a small month as one file and splits a large one across many tasks.
        output_df = filtered_df.withColumn(self.month_column, self.month).hint(
            "rebalance", quote(self.month_column)
        )
        output_df.write.partitionBy(self.month_column).parquet(staging_folder.path)
        for folder in self.location.subfolders():
            if "=" in folder.name and (
                not months or folder.name.partition("=")[2] in months
            ):
                folder.move_to(archive_folder / folder.name)
        for folder in staging_folder.subfolders():
            folder.move_to(self.location / folder.name)

    def months(self) -> list[str]:
        """List the stored months in order, parsed from the partition folder names."""
        return [
            folder.name.partition("=")[2]
            for folder in self.location.matches(f"{self.month_column}=[0-9]*")
        ]

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. Filtering on the month prunes partitions. ``schema`` is required if the table is empty."""
        reader = self.location.spark.read
        if schema is not None:
            reader = reader.schema(
                StructType([*schema, StructField(self.month_column, StringType())])
            )
        return reader.parquet(self.location.path)
