"""Deterministic sampling with an exact sample size."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright, xxhash64

from cupel.functions import asc, column, quote
from cupel.operators.ordering import with_global_row_number

_BIN_BITS = 10


def exact_sample(
    df: DataFrame, key: str, percent: int, seed: int, row_number_col: str
) -> DataFrame:
    """Sample exactly ``percent`` of the rows, rounded up, by a hash of their unique ``key``.

    ``row_number_col`` numbers the sampled rows from 1. ``limit`` would send the whole sample through one task,
    so a histogram of the hashes determines a cutoff instead, and only rows up to that cutoff are sorted.
    """
    hashed_df = df.withColumn("_draw", xxhash64(lit(seed), quote(key)))
    hash_bin = shiftright("_draw", 64 - _BIN_BITS)
    bin_counts = dict(sorted(hashed_df.groupBy(hash_bin).count().collect()))
    sample_size = -(-sum(bin_counts.values()) * percent // 100)
    cumulative_counts = zip(bin_counts, accumulate(bin_counts.values()), strict=True)
    cutoff_bin = next(
        (
            bin_no
            for bin_no, running_total in cumulative_counts
            if running_total >= sample_size
        ),
        0,
    )
    numbered_df = with_global_row_number(
        hashed_df.filter(hash_bin <= cutoff_bin), asc("_draw", key), row_number_col
    )
    return numbered_df.filter(column(row_number_col) <= sample_size).drop("_draw")
