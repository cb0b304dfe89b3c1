"""Row numbers, ranks and lag/lead values that scale to groups of any size.

A window function processes each group in a single task. These operators instead range-partition the data into
equal-sized slices, process each slice independently, and propagate one summary row per slice to the others.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cupel.functions import SortKey, asc, column, constant, quote, quoted, window_over
from cupel.operators.joins import lookup_join
from cupel.operators.skew import HotKeys, find_hot_keys, get_shuffle_partitions
from cupel.storage.scratch import materialize

# The low 33 bits of monotonically_increasing_id hold the row offset within a partition.
_ROW_OFFSET_MASK = 2**33 - 1


def with_global_row_number(
    rows: DataFrame, order: Sequence[SortKey], output_col: str
) -> DataFrame:
    """Number all rows from 1. End ``order`` with a unique column, so that ties can be divided too."""
    sliced_df = _range_partition_and_sort(rows, order)
    slice_sizes = dict(sliced_df.groupBy("_slice").count().collect())
    slice_starts = accumulate(
        (slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))),
        initial=1,
    )
    row_number = get(constant(list(slice_starts), "array<bigint>"), "_slice") + col(
        "_offset"
    )
    return sliced_df.withColumn(output_col, row_number).drop("_slice", "_offset")


def with_rank(
    rows: DataFrame, sort_key: SortKey, row_id: str, output_col: str
) -> DataFrame:
    """Add a global rank by a non-null ``sort_key``: 1 plus the number of strictly earlier rows. Ties share a rank."""
    numbered_df = with_global_row_number(rows, [sort_key, *asc(row_id)], "_position")
    ranks_df = numbered_df.groupBy(quote(sort_key.name)).agg(
        F.min("_position").alias(output_col)
    )
    return lookup_join(
        numbered_df, ranks_df, [sort_key.name], spread_by=[row_id]
    ).select(*quoted(rows.columns), output_col)


def exact_percentiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles (position ``ceil(n * percent / 100)``) per group, one column per percentile.

    The remaining columns of ``rows`` break ties, so a frequent value can be spread across several tasks.
    """
    projected_df = rows.select(
        *quoted(group_cols),
        column(value_col).alias("_value"),
        xxhash64("*").alias("_tie"),
    )
    numbered_df = with_global_row_number(
        projected_df, asc(*group_cols, "_value", "_tie"), "_position"
    )
    positions_df = (
        numbered_df.groupBy(quoted(group_cols))
        .agg(F.min("_position").alias("_first"), count("*").alias("_size"))
        .withColumn("_percent", explode(lit(list(percentiles.values()))))
        .withColumn("_position", expr("_first - 1 + (_size * _percent + 99) DIV 100"))
    )
    values_df = positions_df.join(
        numbered_df.select("_position", "_value"), "_position"
    )
    return values_df.groupBy(quoted(group_cols)).agg(
        *(
            F.max(when(values_df["_percent"] == pct, values_df["_value"])).alias(name)
            for name, pct in percentiles.items()
        )
    )


@dataclass(frozen=True)
class KeyWindowSpec:
    """Window columns to add, partitioned by ``keys`` and sorted by ``order``.

    ``before`` maps each output column to a source column whose last non-null value in preceding rows it takes.
    ``after`` does the same for the next row's value of a non-null column. ``number`` names a 1-based row number column.
    """

    keys: Sequence[str]
    order: Sequence[SortKey]
    before: Mapping[str, str] = field(default_factory=dict)
    after: Mapping[str, str] = field(default_factory=dict)
    number: str | None = None


WindowScan = Callable[[DataFrame, KeyWindowSpec], DataFrame]


def apply_key_windows(
    rows: DataFrame,
    hot_keys: HotKeys,
    transform: Callable[[DataFrame, WindowScan], DataFrame],
) -> DataFrame:
    """Run ``transform(rows, scan)``, where ``scan`` applies a :class:`KeyWindowSpec` and may be called repeatedly.

    Regular keys are shuffled once and use standard window functions. Rows with ``hot_keys`` go through
    ``transform`` separately, with a scan that spreads each key across many tasks.
    """
    regular_df = rows.filter(~hot_keys.condition) if hot_keys else rows
    result_df = transform(
        regular_df.repartition(*quoted(hot_keys.keys)), _scan_regular_keys
    )
    return (
        result_df.unionByName(
            transform(rows.filter(hot_keys.condition), _scan_hot_keys)
        )
        if hot_keys
        else result_df
    )


def with_window_columns(
    rows: DataFrame, wanted: KeyWindowSpec, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Add the columns defined by a single :class:`KeyWindowSpec`.

    If computing ``rows`` requires a shuffle, pass the upstream DataFrame as ``drawn_from`` so the shuffle runs once.
    """
    hot_keys = find_hot_keys(rows if drawn_from is None else drawn_from, wanted.keys)
    if hot_keys and drawn_from is not None:
        rows = materialize(rows)
    return apply_key_windows(rows, hot_keys, lambda df, scan: scan(df, wanted))


def _scan_regular_keys(
    rows: DataFrame, wanted: KeyWindowSpec, within: Sequence[str] = ()
) -> DataFrame:
    window = window_over([*wanted.keys, *within], wanted.order)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    window_cols = {
        name: last(quote(source), ignorenulls=True).over(preceding)
        for name, source in wanted.before.items()
    }
    window_cols |= {
        name: lead(quote(source)).over(window) for name, source in wanted.after.items()
    }
    if wanted.number:
        window_cols[wanted.number] = F.row_number().over(window)
    return rows.withColumns(window_cols)


def _scan_hot_keys(rows: DataFrame, wanted: KeyWindowSpec) -> DataFrame:
    sliced_df = _range_partition_and_sort(
        rows, [*asc(*wanted.keys), *wanted.order]
    ).withColumn("_key", struct(quoted(wanted.keys)))
    # Safe to broadcast: adjacent slices share at most one key, giving at most one row per slice plus one per hot key.
    carryover_df = broadcast(_compute_slice_carryover(sliced_df, wanted))
    partitioned_df = sliced_df.repartitionById(get_shuffle_partitions(rows), "_slice")
    windowed_df = _scan_regular_keys(partitioned_df, wanted, within=["_slice"]).join(
        carryover_df, ["_key", "_slice"]
    )

    adjusted_cols = {
        name: coalesce(quote(name), windowed_df["_carried"][name])
        for name in [*wanted.before, *wanted.after]
    }
    if wanted.number:
        adjusted_cols[wanted.number] = (
            column(wanted.number) + zeroifnull("_carried._rows")
        ).cast("int")
    return windowed_df.withColumns(adjusted_cols).drop(
        "_key", "_slice", "_offset", "_carried"
    )


def _compute_slice_carryover(sliced_df: DataFrame, wanted: KeyWindowSpec) -> DataFrame:
    """Build the ``_carried`` struct per key and slice: the preceding row count and other slices' boundary values."""
    last_values = [
        max_by(quote(source), when(isnotnull(quote(source)), col("_offset"))).alias(
            name
        )
        for name, source in wanted.before.items()
    ]
    first_values = [
        min_by(quote(source), "_offset").alias(name)
        for name, source in wanted.after.items()
    ]
    boundaries_df = sliced_df.groupBy("_key", "_slice").agg(
        count("*").alias("_rows"), *last_values, *first_values
    )

    slice_window = Window.partitionBy("_key").orderBy("_slice")
    preceding = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = struct(
        F.sum("_rows").over(preceding).alias("_rows"),
        *(
            last(quote(name), ignorenulls=True).over(preceding).alias(name)
            for name in wanted.before
        ),
        *(lead(quote(name)).over(slice_window).alias(name) for name in wanted.after),
    )
    return boundaries_df.select("_key", "_slice", carryover.alias("_carried"))


def _range_partition_and_sort(rows: DataFrame, order: Sequence[SortKey]) -> DataFrame:
    """Range-partition and sort by ``order``, adding the partition ID as ``_slice`` and the row's ``_offset`` in it.

    The result is materialized because Spark would otherwise resample the range bounds on every read.
    """
    sort_cols = [key.column() for key in order]
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return materialize(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_offset": offset})
    )
