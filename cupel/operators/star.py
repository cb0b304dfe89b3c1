"""Star schema table definitions. Each table is built from validated source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, day, month, struct, when, year

from cupel.functions import date_key, has_null, quote, quoted, surrogate_key, utc_date
from cupel.operators.joins import lookup_join
from cupel.operators.skew import is_broadcastable

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Dimension:
    """A dimension with one row per business key and a surrogate ``key`` derived only from the business key."""

    name: str
    source: str
    business_key: Sequence[str]
    attributes: Sequence[str]
    key: str

    dimensions = ()

    @property
    def grain(self) -> Sequence[str]:
        return self.business_key

    def build(self, tables: Tables) -> DataFrame:
        df = tables[self.source].select(quoted([*self.business_key, *self.attributes]))
        return df.withColumn(self.key, surrogate_key(self.business_key))


@dataclass(frozen=True)
class DateDimension:
    """A date dimension with one row per distinct UTC date in ``time_column``. Gaps are not filled."""

    name: str
    source: str
    time_column: str

    grain = ("date_key",)
    dimensions = ()

    def build(self, tables: Tables) -> DataFrame:
        dates_df = tables[self.source].select(
            utc_date(quote(self.time_column)).alias("date")
        )
        return with_date_attributes(dates_df.distinct().dropna())


@dataclass(frozen=True)
class Fact:
    """A fact table with one row per source row, uniquely identified by ``grain``.

    ``columns`` may include the surrogate keys of its ``dimensions`` and, if ``time_column`` is set, ``date_key``.
    Rows with no match in a dimension are kept with a null foreign key.
    """

    name: str
    source: str
    grain: Sequence[str]
    dimensions: Sequence[Dimension]
    columns: Sequence[str]
    time_column: str | None = None

    def build(self, tables: Tables, drawn_from: DataFrame | None = None) -> DataFrame:
        """Build the facts. ``drawn_from`` is a proxy for the source; see :func:`~cupel.operators.joins.lookup_join`."""
        df = tables[self.source]
        for dimension in self.dimensions:
            keys_df = dimension.build(tables).select(
                quoted([*dimension.business_key, dimension.key])
            )
            # Spark underestimates highly compressed files and would otherwise broadcast millions of long keys.
            keys_df = keys_df if is_broadcastable(keys_df) else keys_df.hint("merge")
            df = lookup_join(
                df,
                keys_df,
                dimension.business_key,
                spread_by=self.grain,
                drawn_from=drawn_from,
            )
        if self.time_column:
            df = df.withColumn("date_key", date_key(utc_date(quote(self.time_column))))
        return df.select(quoted(self.columns))


StarTable = Dimension | DateDimension | Fact


def get_source_names(star: Sequence[StarTable]) -> list[str]:
    """Return the distinct source table names of the given tables and their dimensions."""
    return list(
        dict.fromkeys(
            dependency.source
            for table in star
            for dependency in (table, *table.dimensions)
        )
    )


def differences(
    old_df: DataFrame, new_df: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Return each changed row's ``grain``, its ``change`` type and, for updates, its sorted ``changed_columns``."""
    value_cols = sorted(set(new_df.columns) - set(grain))
    before_df, after_df = (
        df.select(*quoted(grain), struct(quoted(value_cols)).alias(side))
        for side, df in {"_old": old_df, "_new": new_df}.items()
    )
    old_row, new_row = col("_old"), col("_new")
    change = (
        when(old_row.isNull(), "inserted")
        .when(new_row.isNull(), "deleted")
        .otherwise("updated")
    )
    changed = concat_ws(
        ";",
        *(when(~old_row[name].eqNullSafe(new_row[name]), name) for name in value_cols),
    )
    return (
        before_df.join(after_df, list(grain), "full")
        .filter(~old_row.eqNullSafe(new_row))
        .select(
            *quoted(grain),
            change.alias("change"),
            when(change == "updated", changed).alias("changed_columns"),
        )
    )


def is_unmatched(table: StarTable) -> Column:
    """Return a predicate for built rows that have no match in at least one dimension."""
    return has_null(dimension.key for dimension in table.dimensions)


def with_date_attributes(df: DataFrame) -> DataFrame:
    """Add date dimension attributes derived from the ``date`` column."""
    return df.withColumns(
        {
            "date_key": date_key("date"),
            "year": year("date"),
            "month": month("date"),
            "day": day("date"),
        }
    )
