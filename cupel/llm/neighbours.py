"""Exact Euclidean nearest neighbour search, pruned using dot products of int8-quantised vectors.

Each vector is a scale times an int8 code, plus a residual. The error in the distance between two quantised vectors is
at most the sum of their residual norms. A pair is pruned if its lower bound exceeds the query's k-th smallest upper
bound, and only the remaining pairs are scored in double precision. The bounds always hold, so no neighbour is missed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cupel.llm.tiles import (
    BLOCK_COMPONENTS,
    Hits,
    Vectors,
    positions_within_runs,
    search_in_tiles,
)

_MAX_QUANTISED_VALUE = 127
# Safety margin on the error bound, as a fraction of the vector norm. Far larger than any float64 rounding error.
_ROUNDING_MARGIN = 1e-6


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    *,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``score`` is the Euclidean distance. Both inputs need ``vec_id`` and ``embedding``; other columns are ignored.
    Candidates with the query's own id are excluded, and ties are broken by the smaller id. A query with fewer than
    ``k`` candidates returns fewer rows, or none. Only vectors of the same dimension are compared. Rows with a null id
    are ignored, as are vectors that are null, empty or zero or contain null or non-finite components. For duplicate
    ids, the shortest vector is used, with ties broken by the smallest vector.
    """
    hits_type = "array<struct<cost:double,vec_id:long>>"

    def merge_top_k(hit_lists: pa.Array) -> pa.Array:
        merged = (
            heapq.merge(*query_lists, key=itemgetter("cost", "vec_id"))
            for query_lists in map(pa.ListScalar.as_py, hit_lists)
        )
        return pa.array(
            [list(islice(hits, k)) for hits in merged], hit_lists.type.value_type
        )

    neighbours = search_in_tiles(
        queries,
        corpus,
        k,
        search=_search_tile,
        merge=arrow_udf(merge_top_k, hits_type),
        cost_type="double",
        block_components=block_components,
    )
    return neighbours.withColumnRenamed("cost", "score")


@dataclass(frozen=True)
class QuantisedVectors:
    """Int8-quantised vectors with error bounds.

    Original row ``i`` is within ``errors[i]`` of ``scales[i] * codes[i]``, whose squared norm is ``squares[i]``.
    """

    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray


def quantise(matrix: np.ndarray) -> QuantisedVectors:
    """Quantise a matrix to int8 using a per-row scale."""
    scales = np.maximum(
        np.abs(matrix).max(axis=1) / _MAX_QUANTISED_VALUE, np.finfo(float).tiny
    )
    codes = np.rint(matrix / scales[:, None]).astype(np.int8)
    dequantised = codes * scales[:, None]
    squared_norms = np.einsum("ij,ij->i", dequantised, dequantised)
    errors = np.linalg.norm(matrix - dequantised, axis=1) + _ROUNDING_MARGIN * np.sqrt(
        squared_norms
    )
    return QuantisedVectors(codes, scales, squared_norms, errors)


def compute_distance_bounds(
    left: QuantisedVectors, right: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of lower and upper bounds on the true pairwise distances."""
    # BLAS has no int8 kernel. float32 represents the integer results exactly as long as they stay below 2 ** 24.
    dtype = (
        np.float32
        if left.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    dot_products = (left.codes.astype(dtype) @ right.codes.astype(dtype).T) * np.outer(
        left.scales, right.scales
    )
    distances = np.sqrt(
        np.maximum(np.add.outer(left.squares, right.squares) - 2 * dot_products, 0)
    )
    errors = np.add.outer(left.errors, right.errors)
    return distances - errors, distances + errors


def _search_tile(queries: Vectors, shard: Vectors, k: int) -> Iterator[Hits]:
    queries = queries[queries.matrix.any(axis=1)]
    shard = _drop_excess_duplicates(shard[shard.matrix.any(axis=1)], k)
    quantised_shard = quantise(shard.matrix)
    kth = min(k, len(shard)) - 1
    for query_batch in queries.strips(shard):
        lower, upper = compute_distance_bounds(
            quantise(query_batch.matrix), quantised_shard
        )
        is_self_match = query_batch.ids[:, None] == shard.ids
        upper[is_self_match] = np.inf
        is_pruned = lower > np.partition(upper, kth, axis=1)[:, [kth]]
        query_indices, candidate_indices = np.nonzero(~(is_pruned | is_self_match))
        squared_distances = np.zeros(len(query_indices))
        for query_values, candidate_values in zip(
            query_batch.matrix.T, shard.matrix.T, strict=True
        ):
            squared_distances += (
                query_values[query_indices] - candidate_values[candidate_indices]
            ) ** 2
        yield query_batch.ids[query_indices], shard.ids[candidate_indices], np.sqrt(
            squared_distances
        )


def _drop_excess_duplicates(shard: Vectors, k: int) -> Vectors:
    """Keep the first ``k + 1`` copies of each vector, enough to fill the top ``k`` after excluding a self-match."""
    row_bytes = (
        np.ascontiguousarray(shard.matrix)
        .view(f"V{shard.matrix.shape[1] * shard.matrix.itemsize}")
        .ravel()
    )
    order = np.argsort(row_bytes, kind="stable")
    return shard[np.sort(order[positions_within_runs(row_bytes[order]) <= k])]
