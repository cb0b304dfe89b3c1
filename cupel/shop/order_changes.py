"""Tables maintained incrementally from batch or streaming order changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, lower, month, when, year, zeroifnull

from cupel.functions import MONEY_TOTAL, is_blank, utc_date, utc_month
from cupel.operators.cleaning import clean
from cupel.operators.validation import filter_by_row_checks
from cupel.plans.maintained import AggregateTable
from cupel.shop.model import ARRIVAL_ORDER_COLUMNS
from cupel.shop.tables import CONFIGS
from cupel.storage.lakehouse import Lakehouse

_PERIODS = {"order_date": utc_date, "order_month": utc_month}
_MEASURE_TYPES = {
    "order_count": "bigint",
    "revenue": MONEY_TOTAL,
    "cancelled_revenue": MONEY_TOTAL,
}


class RevenueAggregate(AggregateTable):
    """Materialized ``measures`` per ``order_date`` or ``order_month``, based on each order's latest valid row.

    The table is partitioned by month, and a partition is rewritten only if its measures change.
    """

    def __init__(
        self,
        lake: Lakehouse,
        period: str,
        measures: Sequence[str] = tuple(_MEASURE_TYPES),
    ) -> None:
        period_start = col(period).try_cast("date")
        super().__init__(
            totals=lake.table("gold", f"revenue_by_{period}"),
            current=lake.table("silver", f"orders_by_{period}"),
            keys=["order_id"],
            newest_by=["updated_at", *ARRIVAL_ORDER_COLUMNS],
            group=period,
            measures={name: _MEASURE_TYPES[name] for name in measures},
            partition=zeroifnull(year(period_start) * 100 + month(period_start)),
        )

    def entries(self, raw_changes: DataFrame) -> DataFrame:
        """Return the valid order changes in a batch or stream, with each row's contribution to the measures."""
        amount = col("order_total")
        orders = filter_by_row_checks(
            clean(raw_changes, CONFIGS["orders"]), CONFIGS["orders"]
        ).withColumns(
            {
                self.group: _PERIODS[self.group]("order_timestamp"),
                "order_count": lit(1),
                "revenue": amount,
                "cancelled_revenue": when(
                    lower("status") == "cancelled", amount
                ).otherwise(0),
            }
        )
        return orders.select(*self.keys, *self.newest_by, self.group, *self.measures)

    def read(self) -> DataFrame:
        """Return the measures for every period that has orders."""
        return self.totals.read().filter("order_count > 0")


def is_missing_order_key_or_time() -> Column:
    """Flag cleaned order changes that lack the key or timestamp needed to compare them with the stored order."""
    return is_blank("order_id") | isnull("updated_at")


def status_changes(raw_changes: DataFrame) -> DataFrame:
    """Return the cleaned order changes that have a non-empty status, with the status lowercased."""
    return (
        clean(raw_changes, CONFIGS["orders"])
        .filter("status != ''")
        .withColumn("status", lower("status"))
    )
