"""Merge strategies: variants of SQL ``MERGE`` implemented with joins, unions and aggregations.

Each strategy takes the stored rows and one or more batches of changes, numbered by ``DELIVERY_NO``.
Applying several batches at once is equivalent to applying them in order, so a backlog needs only one pass.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, equal_null, lit, max_by, struct

from cupel.errors import ConfigError
from cupel.functions import SortKey, has_null, quote, quoted
from cupel.operators.dedupe import keep_first_per_key
from cupel.operators.joins import full_outer_lookup_join, lookup_join

DELIVERY_NO = "_delivery_no"


@dataclass(frozen=True)
class MergeStrategy(ABC):
    """Base class for strategies that merge changes into stored rows, matching on ``keys``."""

    keys: Sequence[str]

    def __post_init__(self) -> None:
        if not self.keys:
            raise ConfigError("A merge needs at least one key column")

    @abstractmethod
    def apply(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the merged table, with the same columns as ``stored``."""


@dataclass(frozen=True)
class UpsertLastWriteWins(MergeStrategy):
    """Update every stored row that matches an incoming key, and insert unmatched incoming rows.

    If a key has several changes, the latest by batch and ``sequence`` wins. Keys containing a null never
    match. ``row_id`` is unique and increases in arrival order. Updates preserve it, so stored duplicates stay
    distinct, and a new key takes the ``row_id`` of its first change.
    """

    row_id: str
    sequence: Sequence[str] = ()

    def apply(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        keys = quoted(self.keys)
        row_id = quote(self.row_id)
        has_null_key = has_null(self.keys)
        values = struct(
            [name for name in quoted(stored.columns) if name not in (*keys, row_id)]
        )
        write_order = struct(quoted([DELIVERY_NO, *self.sequence, self.row_id]))
        latest_df = (
            changes.filter(~has_null_key)
            .groupBy(keys)
            .agg(
                F.min(row_id).alias("_first_id"),
                max_by(values, write_order).alias("_values"),
            )
        )
        upserted_df = (
            full_outer_lookup_join(
                stored, latest_df, self.keys, spread_by=[self.row_id]
            )
            .withColumns(
                {
                    self.row_id: coalesce(row_id, "_first_id"),
                    "_values": coalesce("_values", values),
                }
            )
            .select(*keys, row_id, "_values.*")
        )
        return upserted_df.unionByName(
            changes.filter(has_null_key).drop(DELIVERY_NO)
        ).select(quoted(stored.columns))


@dataclass(frozen=True)
class UpsertByPriority(MergeStrategy):
    """Keep one row per incoming key: the first by ``order`` among its stored and incoming rows.

    Incoming keys must not be null. With a total order, the merge is idempotent and independent of batch order.
    If the changes are small enough to broadcast, rows with other keys are not shuffled.
    """

    order: Sequence[SortKey]

    def apply(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        changed_keys_df = changes.select(quoted(self.keys)).distinct()
        spread_by = [key.name for key in self.order]
        unchanged_df = lookup_join(
            stored, changed_keys_df, self.keys, spread_by=spread_by, how="left_anti"
        )
        matched_df = lookup_join(
            stored, changed_keys_df, self.keys, spread_by=spread_by, how="left_semi"
        )
        deduplicated_df = keep_first_per_key(
            matched_df.unionByName(changes.drop(DELIVERY_NO)), self.keys, self.order
        )
        return unchanged_df.unionByName(deduplicated_df).select(quoted(stored.columns))


@dataclass(frozen=True)
class ReplaceGroups(MergeStrategy):
    """Replace all rows for a key with its rows from the latest batch that contains that key.

    ``spread_by`` distinguishes rows within a key for salting. Keys must not be null. An incoming row with a null
    in the ``never_null`` column is a tombstone: it deletes its key and is not inserted.
    """

    spread_by: Sequence[str]
    never_null: str | None = None

    def apply(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        last_batch_df = changes.groupBy(quoted(self.keys)).agg(
            F.max(DELIVERY_NO).alias("_last")
        )
        inserts_df = (
            changes.filter(~has_null([self.never_null])) if self.never_null else changes
        )
        return (
            lookup_join(
                stored.unionByName(inserts_df, allowMissingColumns=True),
                last_batch_df,
                self.keys,
                spread_by=self.spread_by,
            )
            .filter(equal_null(DELIVERY_NO, "_last"))
            .select(quoted(stored.columns))
        )


@dataclass(frozen=True)
class AdditiveMerge(MergeStrategy):
    """Keep one row per key, summing each non-key column over the stored and incoming rows."""

    def apply(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(quote(field.name)).cast(field.dataType).alias(field.name)
            for field in stored.schema
            if field.name not in self.keys
        ]
        totals_df = (
            stored.unionByName(changes.drop(DELIVERY_NO))
            .groupBy(quoted(self.keys))
            .agg(*sum_exprs)
        )
        return totals_df.select(quoted(stored.columns))


def merge(stored: DataFrame, batch_df: DataFrame, rule: MergeStrategy) -> DataFrame:
    """Merge a single batch of changes into ``stored`` using the given strategy."""
    return rule.apply(stored, batch_df.withColumn(DELIVERY_NO, lit(1)))
