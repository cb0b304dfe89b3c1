"""Join helpers that broadcast tables known to be small and otherwise salt hot keys to mitigate skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from cupel.functions import quoted
from cupel.operators.skew import SALT, find_hot_keys, is_broadcastable

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 2**19


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, handling skewed join keys.

    The table is broadcast if it passes the size check. Otherwise, rows with hot keys are salted on ``spread_by``
    (columns that distinguish rows within a key), and only the lookup rows for those keys are replicated.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    If computing ``rows`` requires a shuffle, pass the upstream DataFrame as ``drawn_from``. Hot keys are then
    detected on that DataFrame, so the shuffle runs only once.
    """
    if is_broadcastable(table):
        return rows.join(broadcast(table), list(keys), how)
    hot_keys = find_hot_keys(rows if drawn_from is None else drawn_from, keys)
    if not hot_keys:
        return rows.join(table, list(keys), how)
    salted_table = table.withColumn(SALT, explode(hot_keys.all_salts()))
    return (
        rows.withColumn(SALT, hot_keys.salt(spread_by))
        .join(salted_table, [*keys, SALT], how)
        .drop(SALT)
    )


def full_outer_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Run a :func:`lookup_join` that also keeps unmatched ``table`` rows. The table's keys must not be null.

    A full outer join cannot be broadcast or salted, so when either is needed it runs as a left join plus an anti join.
    """
    if is_broadcastable(table) or find_hot_keys(rows, keys):
        left_joined_df = lookup_join(rows, table, keys, spread_by=spread_by)
        return left_joined_df.unionByName(
            filter_new_keys(table, rows, keys), allowMissingColumns=True
        )
    return rows.join(table, list(keys), "full")


def split_by_keys(
    rows: DataFrame, table: DataFrame, *, spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``rows`` into (matched, unmatched) by the distinct keys in ``table``. Null keys never match.

    If the keys are too large to broadcast, only the rows that pass :func:`split_by_bloom_filter` are shuffled.
    """
    keys = table.columns

    def join_to_keys(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df, table, keys, spread_by=spread_by, how=how, drawn_from=rows
        )

    if is_broadcastable(table):
        return join_to_keys(rows, "left_semi"), join_to_keys(rows, "left_anti")
    # Equal values of different types hash differently, which rules out both Bloom filtering and salting.
    if rows.select(quoted(keys)).dtypes != table.dtypes:
        return rows.join(table, keys, "left_semi"), rows.join(table, keys, "left_anti")
    key_hash = xxhash64(*quoted(keys))
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows, key_hash, table.select(key_hash)
    )
    return join_to_keys(candidates_df, "left_semi"), join_to_keys(
        candidates_df, "left_anti"
    ).unionByName(unmatched_df)


def split_by_bloom_filter(
    rows: DataFrame, key_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``rows`` into (possible matches, definite non-matches) by their 64-bit ``key_hash``.

    A Bloom filter built from the single column of ``hashes_df`` is broadcast and applied during the scan. The false
    positive rate climbs beyond a few million hashes, so possible matches still need an exact check.
    """

    def word_index(hash_col: Column) -> Column:
        return hash_col.bitwiseAND(FILTER_WORDS - 1)

    def bit_mask(hash_col: Column) -> Column:
        positions = (
            shiftright(hash_col, shift).bitwiseAND(63).cast("int")
            for shift in (46, 52, 58)
        )
        first, second, third = (
            call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    lookup_hash = col("_wanted")
    bloom_df = (
        hashes_df.toDF("_wanted")
        .groupBy(word_index(lookup_hash).alias("_word_no"))
        .agg(bit_or(bit_mask(lookup_hash)).alias("_word"))
    )
    may_match = (word_index(key_hash) == col("_word_no")) & (
        bit_mask(key_hash).bitwiseAND(bitwise_not("_word")) == 0
    )
    return rows.join(broadcast(bloom_df), may_match, "left_semi"), rows.join(
        broadcast(bloom_df), may_match, "left_anti"
    )


def filter_new_keys(
    candidates_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``candidates_df`` (one per key) whose key is not in ``existing_df``. Matching is null-safe."""
    key_struct = struct(quoted(keys)).alias("_key")
    existing_keys_df = (
        prefilter_by_batch_keys(existing_df, candidates_df, keys)
        .select(key_struct)
        .distinct()
    )
    return (
        candidates_df.select("*", key_struct)
        .join(existing_keys_df, "_key", "left_anti")
        .drop("_key")
    )


def prefilter_by_batch_keys(
    stored: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``stored`` rows whose key occurs in ``batch_df``. Matching is null-safe.

    A small batch is broadcast to filter a large table during the scan, so only affected rows reach the next shuffle.
    """
    if not is_broadcastable(batch_df):
        return stored
    key_hash = xxhash64(*quoted(keys)).alias("_hash")
    batch_hashes_df = broadcast(batch_df.select(key_hash).distinct())
    return (
        stored.select("*", key_hash)
        .join(batch_hashes_df, "_hash", "left_semi")
        .drop("_hash")
    )
