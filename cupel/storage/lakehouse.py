"""Lakehouse zones that store the tables written by each pipeline stage."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cupel.config import validate_choice
from cupel.errors import MissingDataError
from cupel.functions import quote
from cupel.storage.location import Location, JsonRecordFile
from cupel.storage.run_log import RunLog
from cupel.storage.scratch import scratch_folder
from cupel.storage.table import Table
from cupel.storage.watermarks import Watermarks

DATA_ZONES = ("bronze", "silver", "quarantine", "gold")
ZONES = (*DATA_ZONES, "metadata")


class Lakehouse:
    """Tables stored under ``root/<zone>/<name>``, along with the run log and watermarks.

    ``zone_paths`` overrides the location of individual zones. Without a ``root``, the lakehouse uses
    a scratch directory that lasts for the lifetime of the application.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        zone_paths: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = (
            Location(spark, root) if root else scratch_folder(spark, "lakehouse")
        )
        self._zone_paths = dict(zone_paths or {})
        self.runs = RunLog(self.zone("metadata") / "runs")
        self.watermarks = Watermarks(self.zone("metadata") / "watermarks")

    def zone(self, zone: str) -> Location:
        validate_choice("zone", zone, ZONES)
        return (
            Location(self.spark, self._zone_paths[zone])
            if zone in self._zone_paths
            else self.root / zone
        )

    def table(self, zone: str, name: str) -> Table:
        return Table(self.zone(zone) / name)

    def table_names(self, zone: str) -> list[str]:
        folders = self.zone(zone).subfolders() if self.zone(zone).exists() else []
        return [folder.name for folder in folders if Table(folder).exists()]

    def store(self, zone: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its stored rows."""
        table = self.table(zone, name)
        table.replace(df)
        return table.read()

    def require(self, stage: str, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read tables from an upstream stage, failing if any are missing or unfinished."""
        self.check_finished(stage, names)
        return {name: self.table(stage, name).read() for name in names}

    def check_finished(self, stage: str, names: Sequence[str]) -> None:
        """Raise ``MissingDataError``, naming the stage to run, if any table is missing or unfinished."""
        unfinished = self._unfinished(stage)
        if unavailable := [
            name
            for name in names
            if name in unfinished or not self.table(stage, name).exists()
        ]:
            raise MissingDataError(
                f"{stage.capitalize()} is missing or unfinished for {', '.join(unavailable)}: run the {stage} stage first"
            )

    @contextmanager
    def rewriting(self, stage: str, names: Sequence[str]) -> Iterator[None]:
        """Mark tables as unfinished until the ``with`` block succeeds.

        Writes are atomic per table only. The marker survives a crash and prevents the downstream stage
        from reading a mix of new and stale tables.
        """
        self._progress(stage).write(
            {"unfinished": sorted(self._unfinished(stage).union(names))}
        )
        yield
        self._progress(stage).write(
            {"unfinished": sorted(self._unfinished(stage).difference(names))}
        )

    def deliveries(self, name: str) -> Table:
        """Return the table of all raw batches merged into a Bronze table, numbered from 0 in ``DELIVERY_NO``."""
        return Table(self.zone("bronze") / name, pointer="deliveries")

    def quarantine_history(self, name: str) -> Table:
        """Return the table of rows rejected by each batch run. For a retried run, only the latest attempt is used."""
        return Table(self.zone("quarantine") / name, pointer="history")

    def register_views(self) -> list[str]:
        """Register all tables as temporary views for ``spark.sql`` and return the view names.

        Gold views use the table name and all others use ``<zone>_<name>``, unless the table's config sets a view name.
        """
        views = []
        for zone in DATA_ZONES:
            for name in self.table_names(zone):
                table = self.table(zone, name)
                views.append(
                    table.notes().get("view")
                    or (name if zone == "gold" else f"{zone}_{name}")
                )
                table.read().createOrReplaceTempView(quote(views[-1]))
        return views

    def _progress(self, stage: str) -> JsonRecordFile:
        return JsonRecordFile(self.zone("metadata") / "progress" / f"{stage}.json")

    def _unfinished(self, stage: str) -> set[str]:
        return set(self._progress(stage).read().get("unfinished", ()))
