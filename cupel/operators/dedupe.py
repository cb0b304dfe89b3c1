"""Deduplicate by key without shuffling all rows of a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
    xxhash64,
)

from cupel.functions import (
    SortKey,
    column,
    desc,
    hashed_first,
    quote,
    quoted,
    window_over,
)
from cupel.operators.joins import lookup_join, split_by_bloom_filter
from cupel.operators.skew import SALT, HotKeys, find_hot_keys, is_broadcastable


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[SortKey],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark also applies the row number filter before the shuffle (``WindowGroupLimit``), so each input
    task shuffles at most ``n`` rows of a hot key.
    """
    return df.withColumn(
        rank_col, row_number().over(window_over(keys, order_by))
    ).filter(column(rank_col) <= n)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[SortKey]
) -> DataFrame:
    """The first row of each key in ``order``. Null keys form a group like any other."""
    return top_per_key(df, keys, order_by, 1, "_row_no").drop("_row_no")


def mark_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[SortKey],
    row_id_cols: Sequence[str],
    flag_col: str,
    earlier: DataFrame | None = None,
    is_materialized: bool = False,
) -> DataFrame:
    """Keep all rows and add a boolean ``flag_col`` marking the first row per key by ``order_by``.

    Only one row is flagged in a tie. ``row_id_cols`` are used to salt hot keys across tasks. ``earlier`` holds the
    distinct keys of previous batches; rows with one of those keys are never flagged.

    Set ``is_materialized`` if ``df`` can be scanned several times. Without ``earlier``, the key hashes are then
    counted first, so that rows with a unique key can skip the shuffle and sort.
    """
    hot_keys = find_hot_keys(df, keys)
    if earlier is None and is_materialized and not is_broadcastable(df):
        key_hash = xxhash64(*quoted(keys))
        duplicate_hashes_df = (
            df.groupBy(key_hash.alias("_hash"))
            .count()
            .filter("count > 1")
            .select("_hash")
        )
        candidates_df, unique_df = split_by_bloom_filter(
            df, key_hash, duplicate_hashes_df
        )
        return unique_df.withColumn(flag_col, lit(True)).unionByName(
            _mark_first_salted(candidates_df, hot_keys, order_by, row_id_cols, flag_col)
        )
    if earlier is None:
        return _mark_first_salted(df, hot_keys, order_by, row_id_cols, flag_col)
    # For each previously seen key, add a sentinel row that always sorts first.
    seen_keys_df = earlier.select(quoted(keys)).withColumn("_seen", lit(True))
    combined_df = df.unionByName(seen_keys_df, allowMissingColumns=True)
    return (
        _mark_first_salted(
            combined_df, hot_keys, [*desc("_seen"), *order_by], row_id_cols, flag_col
        )
        .filter("_seen IS NULL")
        .drop("_seen")
    )


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, position_col: str, count_col: str
) -> DataFrame:
    """Return the latest row per key by ``time_col``, with the key's row count in ``count_col``.

    Null timestamps are treated as oldest. Ties go to the smallest ``position_col``, a unique integer.
    """
    # Bitwise NOT reverses integer ordering and, unlike negation, cannot overflow.
    recency = struct(quote(time_col), bitwise_not(quote(position_col)))
    values = struct(quoted(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(hashed_first(keys)).agg(
        max_by(values, recency).alias("_row"), count("*").alias(count_col)
    )
    return latest_df.select(*quoted(keys), "_row.*", quote(count_col))


def map_to_survivors(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    position_col: str,
    row_id_col: str,
) -> DataFrame:
    """Add ``group_size`` and ``surviving_<row_id_col>`` to each row of a materialized DataFrame.

    The survivor is the row that :func:`keep_latest_per_key` keeps for the key.
    """
    survivor_col = f"surviving_{row_id_col}"
    survivors_df = (
        keep_latest_per_key(df, keys, time_col, position_col, "group_size")
        .filter("group_size > 1")
        .select(*quoted(keys), column(row_id_col).alias(survivor_col), "group_size")
    )
    return (
        lookup_join(df, survivors_df, keys, spread_by=[row_id_col])
        .withColumn(survivor_col, coalesce(quote(survivor_col), quote(row_id_col)))
        .fillna({"group_size": 1})
    )


def _mark_first_salted(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[SortKey],
    row_id_cols: Sequence[str],
    flag_col: str,
) -> DataFrame:
    """Flag the first row per key, numbering the rows in a single shuffle.

    Hot keys are salted, and the salt bucket holding each one's overall first row is computed separately.
    """
    if not hot_keys:
        return df.withColumn(
            flag_col, row_number().over(window_over(hot_keys.keys, order_by)) == 1
        )
    salted_df = df.withColumns(
        {SALT: hot_keys.salt(row_id_cols), "_key": struct(quoted(hot_keys.keys))}
    )
    ranked_df = salted_df.withColumn(
        "_row_no", row_number().over(window_over([*hot_keys.keys, SALT], order_by))
    )
    first_hot_rows_df = keep_first_per_key(
        salted_df.filter(hot_keys.condition), hot_keys.keys, order_by
    )
    first_salts_df = broadcast(
        first_hot_rows_df.select("_key", SALT, lit(True).alias("_wins"))
    )
    is_first = (col("_row_no") == 1) & (~hot_keys.condition | isnotnull("_wins"))
    return ranked_df.join(first_salts_df, ["_key", SALT], "left").select(
        *quoted(df.columns), is_first.alias(flag_col)
    )
