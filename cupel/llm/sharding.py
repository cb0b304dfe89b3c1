"""Assign records to weighted shards by rendezvous hashing, using only built-in DataFrame functions.

Each shard is scored from a hash of the record key and the shard index, and the highest score wins (Thaler and
Ravishankar, 1998; weights as in Schindelhauer and Schomaker, 2005). Scores are independent of the other shards, so
adding, draining or reweighting a shard only moves records into or out of that shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    ln,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cupel.errors import ConfigError
from cupel.functions import column, constant
from cupel.llm.documents import allows_repeated_names, unique_column_name
from cupel.operators.skew import find_hot_keys, get_shuffle_partitions
from cupel.storage.scratch import materialize

# Slots are assigned per hash range. This is the approximate number of ranges per shuffle partition.
_RANGES_PER_PARTITION = 16
# Bounds the broadcast table of range start slots. It has at most twice this many rows, or two per shard, and hot keys
# add at most twelve per shuffle partition.
_MAX_RANGES = 1 << 19


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return a key's shard as an index into ``weights``. A shard's expected key count is proportional to its weight.

    Keys are hashed as strings, so widening an id's type does not change its shard. Null is treated as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ConfigError("Shard weights must be finite, not negative and not all zero")
    active_shards = [
        {"shard": shard, "weight": float(weight)}
        for shard, weight in enumerate(weights)
        if weight
    ]

    def score_shard(shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key.cast("string"), shard["shard"]), 12) + 0.5
        ) / 2.0**52
        return struct(
            (ln(uniform) / shard["weight"]).alias("lot"), shard["shard"].alias("shard")
        )

    return array_max(
        transform(
            constant(active_shards, "array<struct<shard:int,weight:double>>"),
            score_shard,
        )
    )["shard"]


@allows_repeated_names
def assign_shards(
    rows: DataFrame,
    weights: Sequence[float],
    *,
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based row number within the shard.

    Slots are ordered by a hash of the key and ``tie_breakers``, giving each shard a pseudorandom order that is
    independent of partitioning. To avoid numbering a whole shard in one task, the hash space is split into ranges. One
    pass over the hashed columns counts the rows per range, and each range is offset by the total of preceding ranges.

    All rows are preserved. Rows with duplicate keys, including null, share a shard and get distinct slots. Pass
    ``tie_breakers`` to order them deterministically. Rows that still tie get adjacent slots in arbitrary order, and
    large groups of ties are numbered across multiple tasks.
    """
    order_cols = [column(name) for name in (key, *tie_breakers)]
    range_col = unique_column_name(rows, "place")
    offset_col = unique_column_name(rows, "first_slot")
    ranged_df = with_shard_ranges(rows, weights, [key, *tie_breakers], range_col)

    preceding_window = (
        Window.partitionBy(f"{range_col}.shard")
        .orderBy(range_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        ranged_df.groupBy(range_col)
        .count()
        .select(
            range_col,
            zeroifnull(F.sum("count").over(preceding_window)).alias(offset_col),
        )
    )

    row_number = F.row_number().over(
        Window.partitionBy(range_col).orderBy(xxhash64(*order_cols), *order_cols)
    )
    return (
        ranged_df.join(broadcast(offsets_df), range_col)
        .withColumns(
            {"shard": col(range_col)["shard"], "slot": col(offset_col) + row_number - 1}
        )
        .drop(range_col, offset_col)
    )


def with_shard_ranges(
    rows: DataFrame,
    weights: Sequence[float],
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct column with each row's shard, keyed on ``order_cols[0]``, and the hash range that one task numbers.

    To mitigate skew, a range with a hot key is split into the rows before its hash, several salted buckets of its own
    rows, and the rows after it. This distributes the work without changing any slot.
    """
    shard = shard_for_key(column(order_cols[0]), weights)
    row_hash = xxhash64(*map(column, order_cols))
    ranges_per_shard = min(
        _RANGES_PER_PARTITION * get_shuffle_partitions(rows), _MAX_RANGES
    ) / len(weights)
    hash_range = shiftright(
        row_hash, 64 - max(1, math.ceil(math.log2(ranges_per_shard)))
    )
    fields = [shard.alias("shard"), hash_range.alias("range")]
    if not (hot_keys := find_hot_keys(rows, order_cols)):
        return rows.withColumn(output_col, struct(*fields))

    num_hot_before = size(
        F.filter(
            constant(list(hot_keys.salts), "array<bigint>"),
            lambda hot_hash: hot_hash < row_hash,
        )
    )
    salt = when(hot_keys.condition, hot_keys.salt([output_col])).otherwise(-1)
    # Duplicate rows differ only by position. Materialize the salts to keep them stable across passes and retries.
    indexed_df = rows.withColumn(output_col, monotonically_increasing_id())
    return materialize(
        indexed_df.withColumn(
            output_col,
            struct(*fields, num_hot_before.alias("cut"), salt.alias("piece")),
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
