"""Sort orders represented as plain values so that they can be stored in configs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, xxhash64

from cupel.functions.columns import quote, quoted


class SortKey(NamedTuple):
    """A sort column and direction. Nulls always sort last so that they never rank above non-null values."""

    name: str
    descending: bool = False

    def column(self) -> Column:
        return (desc_nulls_last if self.descending else asc_nulls_last)(
            quote(self.name)
        )


def asc(*names: str) -> list[SortKey]:
    """Return ascending sort keys. Combine orders with ``+``, as in ``desc("updated_at") + asc("row_id")``."""
    return [SortKey(name) for name in names]


def desc(*names: str) -> list[SortKey]:
    """Return descending sort keys."""
    return [SortKey(name, descending=True) for name in names]


def hashed_first(keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash to the grouping ``keys`` to speed up sorting.

    Spark's sort prefix is the first eight bytes of the first column, which ids such as ``O000000123`` mostly share.
    """
    return [xxhash64(*quoted(keys)), *quoted(keys)]


def window_over(keys: Sequence[str], order: Sequence[SortKey]) -> WindowSpec:
    """Build a window partitioned by ``keys`` and sorted by ``order``."""
    return Window.partitionBy(*hashed_first(keys)).orderBy(
        *(key.column() for key in order)
    )
