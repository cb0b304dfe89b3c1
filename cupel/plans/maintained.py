"""Tables that are maintained incrementally by a batch or streaming job.

Each ``apply`` processes one or more deliveries and rewrites each table at most once. Of the existing rows, only those
affected by the changes are shuffled. It is safe to retry after a crash at any point.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, isnotnull, lit, struct, when

from cupel.functions import any_of, column, desc, hashed_first, quote, quoted
from cupel.operators.history import HistorySpec, extend_scd2_history, build_scd2_history
from cupel.operators.joins import prefilter_by_batch_keys
from cupel.operators.merge import DELIVERY_NO, AdditiveMerge, UpsertByPriority
from cupel.operators.schemas import union_all
from cupel.storage.parts import Part
from cupel.storage.scratch import materialize
from cupel.storage.table import Table

_ACCEPTED_PART_NO = -1


@dataclass(frozen=True)
class CurrentStateTable:
    """A table with the highest-priority row per key. Rows matching ``is_rejected`` go to ``rejects`` instead."""

    table: Table
    rejects: Table
    rule: UpsertByPriority
    is_rejected: Column

    def apply(
        self, changes_df: DataFrame, label: str, by: str | None = None, **notes: object
    ) -> None:
        """Upsert changes. ``by`` optionally names a column of zero-based delivery numbers.

        A delivery's rejected rows overwrite any that it previously wrote under the same ``label``.
        """
        self.rejects.create(changes_df.schema)
        part_no = when(self.is_rejected, column(by) if by else 0).otherwise(
            _ACCEPTED_PART_NO
        )
        parts = self.table.stage_each(changes_df, part_no, expected=[_ACCEPTED_PART_NO])
        accepted_part = parts.pop(_ACCEPTED_PART_NO)
        for delivery_no, part in parts.items():
            self.rejects.append(self.rejects.take_over(part), f"{label}/{delivery_no}")
        self.table.merge(accepted_part.read(), self.rule, **notes)


@dataclass(frozen=True)
class Scd2HistoryTable:
    """A slowly changing dimension (SCD) Type 2 history table.

    ``log`` retains every change, including no-ops that created no version, because a late-arriving change
    that precedes a no-op can turn it into a real change.
    """

    versions: Table
    log: Table
    tracking: HistorySpec

    def apply(self, changes_df: DataFrame, label: str) -> None:
        """Recompute each key's versions from its earliest new change onward, leaving all other versions unchanged."""
        part = self.log.stage(self.tracking.usable(changes_df))
        self.log.append(part, label)
        if self.versions.exists():
            self.versions.replace(
                extend_scd2_history(
                    self.versions.read(), self.log.read(), part.read(), self.tracking
                )
            )
        else:
            self.versions.replace(build_scd2_history(self.log.read(), self.tracking))


@dataclass(frozen=True)
class AggregateTable:
    """Incrementally maintained sums per ``group`` over the latest row for each key, ordered by ``newest_by``.

    ``measures`` maps each summed column to the data type of its total. When a key's row changes, its previous
    contribution is retracted. A group with no remaining rows is kept with zero totals. If ``partition`` is derived
    from the group, only partitions whose totals change are rewritten.
    """

    totals: Table
    current: Table
    keys: Sequence[str]
    newest_by: Sequence[str]
    group: str
    measures: Mapping[str, str]
    partition: Column | None = None

    def apply(self, changes_df: DataFrame, by: str | None = None) -> DataFrame:
        """Merge changes and return the new totals of changed groups after each delivery in the ``by`` column."""
        self._add_noted_differences()
        previous_totals = (
            [self.totals.read().withColumn(DELIVERY_NO, lit(None))]
            if self.totals.exists()
            else []
        )
        combined_df = union_all([self.merge(changes_df, by).read(), *previous_totals])
        running_window = Window.partitionBy(quote(self.group)).orderBy(
            asc_nulls_first(DELIVERY_NO)
        )
        totals = {
            name: F.sum(quote(name)).over(running_window).cast(dtype)
            for name, dtype in self.measures.items()
        }
        updated_df = combined_df.withColumns(totals).filter(isnotnull(DELIVERY_NO))
        delivery_cols = [col(DELIVERY_NO).alias(by)] if by else []
        return updated_df.select(*delivery_cols, *quoted([self.group, *self.measures]))

    def merge(self, changes_df: DataFrame, by: str | None = None) -> Part:
        """Merge changes and return the deltas that each delivery applied to the totals."""
        self._add_noted_differences()
        self.current.create(changes_df.schema)
        incoming_df = materialize(changes_df)
        numbered_df = incoming_df.withColumn(DELIVERY_NO, column(by) if by else lit(0))
        delta_part = self.totals.stage(self._differences(numbered_df))
        # Commit a reference to the deltas with the upsert, so that the next run can apply them after a crash.
        delta_ref = delta_part.without(DELIVERY_NO).to_record()
        self.current.merge(
            incoming_df,
            UpsertByPriority(self.keys, desc(*self._row_columns)),
            differences=delta_ref,
        )
        self._add_noted_differences()
        return delta_part

    @property
    def _row_columns(self) -> list[str]:
        return [*self.newest_by, self.group, *self.measures]

    def _differences(self, incoming_df: DataFrame) -> DataFrame:
        """Compute each measure's delta per delivery and group, omitting unchanged groups."""
        sums = (
            F.sum(col("_sign") * column(name)).cast(dtype).alias(name)
            for name, dtype in self.measures.items()
        )
        deltas_df = (
            self._signed_rows(incoming_df)
            .groupBy(quote(self.group), DELIVERY_NO)
            .agg(*sums)
        )
        return deltas_df.filter(any_of(column(name) != 0 for name in self.measures))

    def _signed_rows(self, incoming_df: DataFrame) -> DataFrame:
        """Return each delivery's new current rows with ``_sign`` 1 and the rows they supersede with ``_sign`` -1."""
        existing_df = prefilter_by_batch_keys(
            self.current.read(), incoming_df, self.keys
        )
        # Each window partition has at most the existing row and one row per delivery, however often the key changed.
        key_window = Window.partitionBy(quoted(self.keys)).orderBy(
            asc_nulls_first(DELIVERY_NO)
        )
        return (
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*hashed_first(self.keys), DELIVERY_NO)
            .agg(F.max(struct(quoted(self._row_columns))).alias("_new"))
            .withColumn(
                "_old",
                F.max("_new").over(
                    key_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            .filter(f"{DELIVERY_NO} IS NOT NULL AND (_old IS NULL OR _new > _old)")
            .selectExpr(DELIVERY_NO, "stack(2, 1, _new, -1, _old) AS (_sign, _row)")
            .filter("_row IS NOT NULL")
            .select(DELIVERY_NO, "_sign", "_row.*")
        )

    def _add_noted_differences(self) -> None:
        if delta_ref := self.current.notes().get("differences"):
            self.totals.merge(
                self.totals.part(delta_ref).read(),
                AdditiveMerge([self.group]),
                delta_ref["folder"],
                self.partition,
            )
