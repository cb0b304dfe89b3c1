"""Size estimation and hot-key detection, used by operators to choose join and partitioning strategies.

Every broadcast in the library either passes :func:`is_broadcastable` or has a row count independent of data volume.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cupel.functions import constant, quoted
from cupel.storage.scratch import materialize

# A key is hot if it alone would fill half of a shuffle partition, unless it has too few rows
# to slow down a task.
MIN_HOT_ROWS = 1_000
SALTS_PER_PARTITION = 8

# Hot-key detection samples this many input bytes or this fraction of the input, whichever is larger.
_SAMPLE_BYTES = 4 * 1024 * 1024
_MIN_SAMPLE_FRACTION = 0.001

# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

SALT = "_salt"


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from file listings. Unknown sizes are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether all input of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(df) <= threshold


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is broadcastable, so size checks use its usually much smaller output size."""
    return df if is_broadcastable(df) else materialize(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive work if the input is too small for Spark to split."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_input_bytes(df) < num_cores * _MIN_SPLIT_BYTES
        else df
    )


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys with too many rows for one task. ``salts`` maps each key hash to its number of salt buckets."""

    keys: Sequence[str]
    salts: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.salts)

    @property
    def condition(self) -> Column:
        """A predicate that matches rows with a hot key."""
        return xxhash64(*quoted(self.keys)).isin(list(self.salts))

    def salt(self, spread_by: Sequence[str]) -> Column:
        """Return the row's salt, hashed from ``spread_by`` so that it is deterministic across task retries."""
        return pmod(F.hash(*quoted(spread_by)), self._salt_count())

    def all_salts(self) -> Column:
        """Return an array of all salts for the row's key. Non-skewed keys have only salt 0."""
        return sequence(lit(0), self._salt_count() - 1)

    def _salt_count(self) -> Column:
        hashes = constant(list(self.salts), "array<bigint>")
        counts = constant(list(self.salts.values()), "array<int>")
        return when(
            self.condition,
            map_from_arrays(hashes, counts)[xxhash64(*quoted(self.keys))],
        ).otherwise(1)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys from a sample of the key columns. This affects only partitioning, never query results.

    There are at most two hot keys per shuffle partition, which bounds the rows collected to the driver.
    """
    if is_broadcastable(df):
        return HotKeys(keys, {})
    num_partitions = get_shuffle_partitions(df)
    fraction = min(
        1.0, max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / max(estimate_input_bytes(df), 1))
    )
    counts_df = (
        df.select(xxhash64(*quoted(keys)).alias("hash"))
        .sample(fraction, seed=1)
        .rollup("hash")
        .count()
    )
    top_counts = dict(
        counts_df.orderBy(desc("count"), "hash").take(2 * num_partitions + 1)
    )
    total = top_counts.pop(None, 0)
    hot_threshold = max(total / (2 * num_partitions), MIN_HOT_ROWS * fraction)
    salts = {
        key_hash: math.ceil(SALTS_PER_PARTITION * num_partitions * count / total)
        for key_hash, count in top_counts.items()
        if count >= hot_threshold
    }
    return HotKeys(keys, salts)
