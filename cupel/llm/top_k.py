"""Exact maximum inner product search over fixed-point vectors.

Each tile runs a matrix multiplication followed by a top-k selection. Integer scores do not depend on summation
order, so results are deterministic across hardware and tilings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, flatten, sort_array

from cupel.llm.tiles import BLOCK_COMPONENTS, Hits, Vectors, search_in_tiles

_MAX_SCORE = 2**63 - 1


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    *,
    scale: float = 256,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x`` is quantized to
    ``floor(scale * x)``. Scores that overflow a long are clamped to plus or minus ``2 ** 63 - 1``.

    Self-matches (same id as the query) are excluded, and ties go to the smaller id. A query with fewer than ``k``
    candidates returns fewer rows, possibly none. Only vectors of the same dimension are compared. Rows with a null id
    are ignored, as are vectors that are null, empty or contain null or non-finite components. For duplicate ids, the
    shortest vector is used, breaking ties by the lexicographically smallest.
    """
    hits_df = search_in_tiles(
        queries,
        corpus,
        k,
        search=partial(_search_tile, scale=scale),
        merge=lambda hit_lists: F.slice(sort_array(flatten(hit_lists)), 1, k),
        cost_type="long",
        block_components=block_components,
    )
    return hits_df.select("query_id", "rank", "vec_id", (-col("cost")).alias("score"))


def _search_tile(
    queries: Vectors, shard: Vectors, k: int, scale: float
) -> Iterator[Hits]:
    candidates = _to_fixed_point(shard.matrix, scale)
    kth = max(len(shard) - k, 0)
    for query_chunk in queries.strips(shard):
        scores = _exact_inner_products(
            _to_fixed_point(query_chunk.matrix, scale), candidates
        )
        is_self_match = query_chunk.ids[:, None] == shard.ids
        scores[is_self_match] = -_MAX_SCORE - 1
        cutoff = np.partition(scores, kth, axis=1)[:, [kth]]
        is_tied = scores == cutoff
        is_selected = (scores > cutoff) | (
            is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= k)
        )
        row_idx, col_idx = np.nonzero(is_selected & ~is_self_match)
        yield query_chunk.ids[row_idx], shard.ids[col_idx], -scores[row_idx, col_idx]


def _to_fixed_point(matrix: np.ndarray, scale: float) -> np.ndarray:
    return np.nan_to_num(np.floor(matrix * scale))


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise integer inner products, using BLAS where float64 is exact and Python integers otherwise."""
    fits_float64 = np.abs(right).max(axis=1) * np.abs(left).sum(axis=1).max() < 2**53
    scores = (left @ np.where(fits_float64[:, None], right, 0).T).astype(np.int64)
    if not fits_float64.all():
        to_python_ints = np.frompyfunc(int, 1, 1)
        products = to_python_ints(left) @ to_python_ints(right[~fits_float64]).T
        scores[:, ~fits_float64] = np.clip(products, -_MAX_SCORE, _MAX_SCORE)
    return scores
