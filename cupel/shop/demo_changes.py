"""Generate a synthetic batch of updates and inserts for testing merges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    format_string,
    get,
    lit,
    trim,
    zeroifnull,
)

from cupel.operators.sampling import exact_sample
from cupel.shop.demo_data import CITIES, STATUSES
from cupel.shop.model import SOURCE_COLUMNS
from cupel.shop.tables import Shop

CHANGED_AT = datetime(2026, 1, 1, tzinfo=UTC)

# The column to update in each dataset, and its possible values.
_UPDATED_COLUMNS = {"customers": ("city", CITIES), "orders": ("status", STATUSES)}
CHANGING_DATASETS = tuple(_UPDATED_COLUMNS)


def change_batch(
    shop: Shop,
    dataset: str,
    percent: int = 1,
    seed: int = 42,
    changed_at: datetime = CHANGED_AT,
) -> DataFrame:
    """Generate valid updates for ``percent`` of a dataset's valid rows (rounded up) and an equal number of inserts."""
    columns = SOURCE_COLUMNS[dataset]
    primary_key, (updated_column, values) = columns[0], _UPDATED_COLUMNS[dataset]
    sample_df = exact_sample(
        shop.valid(dataset), primary_key, percent, seed, "sample_no"
    )
    base_df = sample_df.withColumn("updated_at", lit(changed_at))

    # The maximum ID plus a suffix sorts after every existing ID, so it cannot collide with one.
    max_id = shop.raw(dataset).agg(F.max(trim(primary_key))).first()[0]
    inserts_df = base_df.withColumns(
        {
            primary_key: concat_ws("-", lit(max_id), "sample_no"),
            **_new_row_overrides(dataset),
        }
    )
    updates_df = base_df.withColumn(
        updated_column, _next_value_in_cycle(updated_column, values)
    )
    return updates_df.unionByName(inserts_df).select(*columns)


def _next_value_in_cycle(column_name: str, values: Sequence[str]) -> Column:
    """Return the next entry in ``values``, wrapping around, or the first if the column's value is not listed."""
    choices = lit(list(values))
    return get(
        choices,
        zeroifnull(array_position(choices, col(column_name))).cast("int") % len(values),
    )


def _new_row_overrides(dataset: str) -> dict[str, Column]:
    """Return the non-key column overrides used to derive a new row from a sampled row."""
    if dataset == "customers":
        return {
            "email": format_string("newcomer%d@example.com", "sample_no"),
            "signup_date": col("updated_at"),
        }
    return {"order_timestamp": col("updated_at"), "status": lit("processing")}
