"""Incrementally load rows changed since a dataset's watermark, then advance the watermark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, greatest, lit
from pyspark.sql.types import StringType, StructType, TimestampType

from cupel.config import DatasetConfig
from cupel.functions import column, parse_type
from cupel.operators.cleaning import cast_with_config
from cupel.storage.table import Table
from cupel.storage.watermarks import Watermark, Watermarks

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX"


class WatermarkTracker:
    """Applies a dataset's stored watermark to one delivery with the given ``schema``.

    Comparisons use ``value``, the incremental column cast to its configured type. String columns with no
    configured cast are parsed as timestamps.
    """

    def __init__(
        self, stored: Watermark | None, config: DatasetConfig, schema: StructType
    ) -> None:
        self._column = config.incremental.column
        config.check_columns(schema.names, [self._column])
        source_type = schema[self._column].dataType
        if self._column in config.type_casts:
            self._type = parse_type(config.type_casts[self._column])
        else:
            self._type = (
                TimestampType() if isinstance(source_type, StringType) else source_type
            )

        # Ignore the stored watermark if the configured column or type has changed.
        is_valid = stored is not None and (stored.column, stored.type) == (
            self._column,
            self._type.simpleString(),
        )
        self._stored_text = stored.value if is_valid else None
        self._stored = lit(self._stored_text).cast(self._type)
        self.value = cast_with_config(config, self._column, source_type, self._type)

    @property
    def is_new(self) -> Column:
        """Whether a row is at or after the watermark. Inclusive, as later deliveries may repeat the boundary value.

        If the column needs no cast, this is a simple predicate that can be pushed down to Parquet statistics.
        """
        return (
            self.value.isNotNull()
            if self._stored_text is None
            else self.value >= self._stored
        )

    def raised_by(self, value: Column) -> Column:
        """Return an aggregate expression for the next watermark as a string. The watermark never decreases."""
        maximum = greatest(F.max(value), self._stored)
        return (
            date_format(maximum, _TIMESTAMP_FORMAT)
            if self._type == TimestampType()
            else maximum.cast("string")
        )

    def watermark(self, text: str | None) -> Watermark | None:
        """Build a watermark from a :meth:`raised_by` result, or return None if the result is null."""
        return (
            None
            if text is None
            else Watermark(self._column, self._type.simpleString(), text)
        )

    def changed_rows(self, delivery_df: DataFrame) -> DataFrame:
        """Return rows at or after the watermark, with the incremental column cast and ``watermark_used`` added."""
        return delivery_df.filter(self.is_new).withColumns(
            {self._column: self.value, "watermark_used": self._stored}
        )


def advance_watermark(
    watermarks: Watermarks, config: DatasetConfig, loaded_df: DataFrame
) -> None:
    """Advance the watermark to cover rows that were loaded without a watermark filter."""
    tracker = WatermarkTracker(watermarks.get(config.name), config, loaded_df.schema)
    watermarks.store(
        config.name,
        tracker.watermark(loaded_df.agg(tracker.raised_by(tracker.value)).first()[0]),
    )


def append_changed_rows(
    table: Table,
    watermarks: Watermarks,
    config: DatasetConfig,
    delivery_df: DataFrame,
    label: str,
) -> None:
    """Append the delivery's rows at or after the watermark, then advance the watermark."""
    if label in table.labels():
        # A replay must not be filtered by the watermark it already advanced, so only repeat the watermark update.
        advance_watermark(watermarks, config, table.read())
        return
    tracker = WatermarkTracker(watermarks.get(config.name), config, delivery_df.schema)
    observation = Observation()
    next_watermark = tracker.raised_by(column(config.incremental.column)).alias(
        "watermark"
    )
    table.append(
        tracker.changed_rows(delivery_df).observe(observation, next_watermark), label
    )
    watermarks.store(config.name, tracker.watermark(observation.get["watermark"]))
