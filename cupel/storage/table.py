"""A table stored as plain Parquet folders, with a small JSON pointer file that lists the current ones.

Spark cannot overwrite a folder that it is reading, and a failed overwrite destroys the old data. So every write goes
to a new folder under ``data/`` and is committed by updating the pointer. A job that fails before the commit leaves the
table unchanged. Any Parquet reader can read the table from the listed folders. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from cupel.errors import MissingDataError
from cupel.operators.merge import MergeStrategy, merge
from cupel.operators.schemas import conform_to_schema, is_read_compatible, widest_schema
from cupel.storage.location import Location, JsonRecordFile
from cupel.storage.parts import Part, write_numbered_parts, write_part

_PARTITION = "partition "

# Without concurrent writers, a task that writes to two folders first sorts all its rows by folder.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


class Table:
    """Overwrite, append to, merge into and read one table. ``notes`` are metadata committed together with the rows.

    Tables at the same location with different ``pointer`` names share a data folder, and so can share files.
    """

    def __init__(self, location: Location, pointer: str = "current") -> None:
        self.location = location
        self._data = location / "data"
        self._pointer = JsonRecordFile(location / f"{pointer}.json")

    def exists(self) -> bool:
        return self._pointer.file.exists()

    def schema(self) -> StructType:
        if not (metadata := self._pointer.read()):
            raise MissingDataError(f"No table is stored at {self.location}")
        return StructType.fromJson(metadata["schema"])

    def notes(self) -> dict[str, Any]:
        return self._pointer.read().get("notes", {})

    def labels(self) -> list[str]:
        """Return the labels under which rows have been appended."""
        return list(self._folder_names())

    def folders(self) -> list[str]:
        """Return the paths of the current data folders."""
        return self._paths(self._folder_names().values())

    def read(
        self, label_filter: Callable[[str], bool] = lambda label: True
    ) -> DataFrame:
        """Read all rows, or only those whose label satisfies ``label_filter``."""
        paths = self._paths(
            name for label, name in self._folder_names().items() if label_filter(label)
        )
        return self.location.spark.read.schema(self.schema()).parquet(*paths)

    def stage(self, rows: DataFrame | Part) -> Part:
        """Write rows without committing them."""
        return rows if isinstance(rows, Part) else write_part(rows, self._data)

    def stage_each(
        self, rows: DataFrame, part_no: Column, expected: Iterable[int] = ()
    ) -> dict[int, Part]:
        """Stage one part per value of the integer ``part_no`` found in ``rows`` or ``expected``, in order."""
        return write_numbered_parts(rows, self._data, part_no, expected)

    def stage_split(
        self, rows: DataFrame, condition: Column, other: Table
    ) -> tuple[Part, Part]:
        """Stage the rows matching ``condition`` in ``other`` and the rest in this table, in a single pass.

        The files for ``other`` are moved there after the write, so it should receive the smaller share.
        """
        # Never unset this config: a write in another thread that was planned without a sort would then fail.
        if rows.sparkSession.conf.get(_OPEN_FILES, None) is None:
            rows.sparkSession.conf.set(_OPEN_FILES, "3")
        unmatched, matched = self.stage_each(
            rows, when(condition, 1).otherwise(0), expected=(0, 1)
        ).values()
        return unmatched, other.take_over(matched)

    def part(self, record: dict[str, Any]) -> Part:
        """Restore a staged part from the output of :meth:`Part.to_record`."""
        return Part(
            self._data / record["folder"], StructType.fromJson(record["schema"])
        )

    def take_over(self, part: Part) -> Part:
        """Move a part staged in another table into this table's data folder."""
        folder = self._data / part.folder.name
        part.folder.move_to(folder)
        return Part(folder, part.schema)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(schema, {}, {})

    def replace(self, rows: DataFrame | Part, **notes: Any) -> None:
        """Overwrite the table's data and schema with those of ``rows``."""
        part = self.stage(rows)
        self._publish(part.schema, {part.folder.name: part.folder.name}, notes)

    def attach(self, folder: Location, schema: StructType) -> None:
        """Replace the table's contents with an external Parquet folder, without copying its files."""
        self._publish(schema, {"attached": folder.absolute()}, {})

    def append(self, rows: DataFrame | Part, label: str, **notes: Any) -> None:
        """Append rows, replacing any previously appended under the same ``label`` so that replays are idempotent.

        The rows may omit or add columns. If they widen a column's type, the existing rows are rewritten as one folder.
        """
        part = self.stage(rows)
        folder_names = self._folder_names()
        existing_schema = self.schema() if self.exists() else part.schema
        schema = widest_schema(existing_schema, part.schema)
        if not is_read_compatible(part.schema, schema):
            part = self.stage(conform_to_schema(part.read(), schema))
        if not is_read_compatible(existing_schema, schema):
            widened_part = self.stage(
                conform_to_schema(
                    self.read(lambda other_label: other_label != label), schema
                )
            )
            folder_names = {widened_part.folder.name: widened_part.folder.name}
        self._publish(schema, folder_names | {label: part.folder.name}, notes)

    def merge(
        self,
        rows: DataFrame,
        rule: MergeStrategy,
        label: str | None = None,
        partition: Column | None = None,
        **notes: Any,
    ) -> None:
        """Merge ``rows`` into the table. They may add columns or widen column types.

        ``rows`` is read more than once, so it should be materialized. A replay of the last ``label`` is skipped. Given
        a ``partition`` expression derived from the merge keys, only the affected partitions are rewritten.
        """
        self.create(rows.schema)
        if label is not None and label == self.notes().get("last_merge"):
            return
        notes = {**self.notes(), **notes, "last_merge": label}
        schema = widest_schema(self.schema(), rows.schema)

        def merge_into(target_df: DataFrame) -> DataFrame:
            return merge(
                conform_to_schema(target_df, schema),
                conform_to_schema(rows, schema),
                rule,
            )

        if partition is None:
            self.replace(merge_into(self.read()), **notes)
        else:
            self.rewrite_partitions(partition, rows, merge_into, **notes)

    def rewrite_partitions(
        self,
        partition: Column,
        changes_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Rewrite the partitions that occur in ``changes_df`` by applying ``transform`` to their existing rows.

        ``partition`` is a low-cardinality integer expression, with one folder per value. Rows stored in a different
        layout, or with types that have since been widened, are also rewritten.
        """
        values = [
            value for (value,) in changes_df.select(partition).distinct().collect()
        ]
        affected_labels = {f"{_PARTITION}{value}" for value in values}
        schema = transform(self.read()).schema
        unchanged = {
            label: name
            for label, name in (
                self._folder_names()
                if is_read_compatible(self.schema(), schema)
                else {}
            ).items()
            if label.startswith(_PARTITION) and label not in affected_labels
        }
        rows = transform(self.read(lambda label: label not in unchanged))
        rebalanced_df = (
            rows.withColumn("_partition", partition)
            .hint("rebalance", "_partition")
            .drop("_partition")
        )
        parts = self.stage_each(rebalanced_df, partition)
        self._publish(
            schema,
            unchanged
            | {f"{_PARTITION}{n}": part.folder.name for n, part in parts.items()},
            notes,
        )

    def _folder_names(self) -> dict[str, str]:
        return self._pointer.read().get("folders", {})

    def _paths(self, names: Iterable[str]) -> list[str]:
        return [name if "/" in name else (self._data / name).path for name in names]

    def _publish(
        self,
        schema: StructType,
        folder_names: Mapping[str, str],
        notes: Mapping[str, Any],
    ) -> None:
        self._pointer.write(
            {"folders": folder_names, "notes": notes, "schema": schema.jsonValue()}
        )
