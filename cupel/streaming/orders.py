"""Incrementally update the shop's daily revenue and order status history from a stream of order changes."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from cupel.plans.maintained import Scd2HistoryTable
from cupel.shop.model import STATUS_TRACKING
from cupel.shop.order_changes import RevenueAggregate, status_changes
from cupel.storage.lakehouse import Lakehouse
from cupel.streaming.inbox import FileStreamSource


def daily_revenue(lake: Lakehouse) -> RevenueAggregate:
    """Return the aggregate of orders, revenue and cancelled revenue per UTC date.

    A corrected order is retracted from its previous date.
    """
    return RevenueAggregate(lake, "order_date")


def start_daily_revenue(lake: Lakehouse, source: FileStreamSource) -> StreamingQuery:
    """Update :func:`daily_revenue` from order changes that may be late, duplicated or out of order."""
    revenue = daily_revenue(lake)
    return source.start(
        lake,
        "daily_revenue",
        lambda df, _label: revenue.merge(df),
        prepare=revenue.entries,
    )


def status_history(lake: Lakehouse) -> Scd2HistoryTable:
    """Return the SCD Type 2 history table for order status."""
    history = lake.table("gold", "order_status_history")
    change_log = lake.table("silver", "order_status_changes")
    return Scd2HistoryTable(history, change_log, STATUS_TRACKING)


def start_status_history(lake: Lakehouse, source: FileStreamSource) -> StreamingQuery:
    """Update :func:`status_history` from order changes. A late-arriving change can split or merge existing versions."""
    return source.start(
        lake, "order_status_history", status_history(lake).apply, prepare=status_changes
    )
