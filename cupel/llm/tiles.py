"""Block nested-loop join shared by both vector searches. A tile is one (query block, corpus shard) pair.

Neither side is broadcast or collected, so both can be arbitrarily large. Each tile returns a top-k list per query,
and these lists are merged by tree aggregation.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from cupel.errors import ConfigError
from cupel.llm.documents import allows_repeated_names
from cupel.llm.ragged import to_list_array, parent_indices, find_run_starts
from cupel.operators.skew import find_hot_keys

# Target number of vector components on each side of a tile, and the limit on scores a task holds in memory.
BLOCK_COMPONENTS = 1 << 21
_MAX_SCORES_PER_CHUNK = 1 << 20
# Number of top-k lists combined at each node of the merge tree.
FAN_IN = 16
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class Vectors:
    """Vectors of the same dimension, stored as rows of a float64 matrix, with unique ids in ascending order."""

    ids: np.ndarray
    matrix: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.matrix[rows])

    def strips(self, candidates: Vectors) -> Iterator[Vectors]:
        """Yield chunks of these vectors small enough that their scores against all ``candidates`` fit in memory."""
        if len(candidates):
            step = max(1, _MAX_SCORES_PER_CHUNK // len(candidates))
            yield from (
                self[start : start + step] for start in range(0, len(self), step)
            )


# Parallel arrays of query ids, candidate ids and costs (lower is better).
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@allows_repeated_names
def search_in_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    search: Callable[[Vectors, Vectors, int], Iterator[Hits]],
    merge: Callable[[Column], Column],
    cost_type: str,
    block_components: int,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``cost`` for the ``k`` lowest-cost candidates of each query.

    ``search`` must yield at least the top ``k`` hits per query within one tile. ``merge`` combines an array of sorted
    ``(cost, vec_id)`` lists into a single sorted list of at most ``k`` entries.
    """
    if k < 1:
        raise ConfigError("k must be at least 1")
    num_blocks = _count_blocks(queries, block_components)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        _count_blocks(corpus, block_components), math.ceil(parallelism / num_blocks)
    )

    def assign_tiles(
        rows: DataFrame,
        is_query: bool,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return (
            prepare_vectors_for_tiling(rows)
            .withColumns(
                {
                    "is_query": lit(is_query),
                    bucket_col: pmod(xxhash64("vec_id"), lit(num_buckets)),
                }
            )
            .withColumn(
                replica_col,
                explode(sequence(lit(0).cast("long"), lit(num_replicas - 1))),
            )
        )

    def search_tile(key: tuple, tile: pa.Table) -> pa.Table:
        queries_by_dim = _group_by_dimension(tile.filter(tile["is_query"]))
        corpus_by_dim = _group_by_dimension(tile.filter(pc.invert(tile["is_query"])))
        hit_batches = [
            _select_top_k_hits(hits, k)
            for dim in queries_by_dim.keys() & corpus_by_dim
            for hits in search(queries_by_dim[dim], corpus_by_dim[dim], k)
        ]
        return _group_hits_by_query(hit_batches, key[-1].as_py(), np.dtype(cost_type))

    num_tasks = min(num_blocks * num_shards, _MAX_TASKS)
    top_k_df = (
        assign_tiles(queries, True, "block", num_blocks, "shard", num_shards)
        .unionByName(
            assign_tiles(corpus, False, "shard", num_shards, "block", num_blocks)
        )
        .withColumn(
            "task", ((col("block") * num_shards + col("shard")) % num_tasks).cast("int")
        )
        .repartitionById(num_tasks, "task")
        .groupBy("task", "block", "shard")
        .applyInArrow(
            search_tile,
            f"query_id long, shard long, hits array<struct<cost:{cost_type},vec_id:long>>",
        )
    )
    while num_shards > 1:
        grouped = top_k_df.groupBy("query_id", expr(f"shard DIV {FAN_IN} AS shard"))
        top_k_df = grouped.agg(collect_list("hits").alias("hits")).withColumn(
            "hits", merge(col("hits"))
        )
        num_shards = math.ceil(num_shards / FAN_IN)
    ranked_df = top_k_df.select("query_id", posexplode("hits").alias("position", "hit"))
    return ranked_df.select(
        "query_id", (col("position") + 1).alias("rank"), "hit.vec_id", "hit.cost"
    )


def prepare_vectors_for_tiling(rows: DataFrame) -> DataFrame:
    """Drop rows missing an id or a vector. Deduplicate hot ids early, since all rows of an id go to the same tile."""
    vectors_df = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    vectors_df = vectors_df.filter(isnotnull("vec_id"))
    hot_keys = find_hot_keys(vectors_df, ["vec_id"])
    vectors_df = vectors_df.filter(size("embedding") > 0)
    if not hot_keys:
        return vectors_df
    is_finite = forall(
        "embedding", lambda component: F.abs(component) <= sys.float_info.max
    )
    min_embedding = F.min(struct(size("embedding"), "embedding"))["embedding"]
    return vectors_df.filter(~hot_keys.condition).union(
        vectors_df.filter(hot_keys.condition & is_finite)
        .groupBy("vec_id")
        .agg(min_embedding)
    )


def _count_blocks(rows: DataFrame, block_components: int) -> int:
    total_components = rows.agg(
        F.sum(array_size(col("embedding").cast("array<double>")))
    ).first()[0]
    return max(1, math.ceil((total_components or 0) / block_components))


def _group_by_dimension(rows: pa.Table) -> dict[int, Vectors]:
    """Group vectors by dimension, dropping those with null or non-finite components.

    For duplicate ids, keep the shortest vector, breaking ties by the lexicographically smallest.
    """
    dims = pc.list_value_length(rows["embedding"]).to_numpy()
    vectors_by_dim = {}
    seen_ids = np.empty(0, np.int64)
    for dim in np.unique(dims):
        group = rows.filter(dims == dim)
        vectors = Vectors(
            group["vec_id"].to_numpy(),
            pc.list_flatten(group["embedding"]).to_numpy().reshape(-1, dim),
        )
        vectors = vectors[
            np.isfinite(vectors.matrix).all(axis=1) & ~np.isin(vectors.ids, seen_ids)
        ]
        has_duplicate_ids = len(np.unique(vectors.ids)) < len(vectors)
        vectors = vectors[
            np.lexsort(
                [*vectors.matrix.T[::-1], vectors.ids]
                if has_duplicate_ids
                else [vectors.ids]
            )
        ]
        vectors_by_dim[int(dim)] = vectors[find_run_starts(vectors.ids)]
        seen_ids = np.concatenate([seen_ids, vectors.ids])
    return vectors_by_dim


def _select_top_k_hits(hits: Hits, k: int) -> Hits:
    """Return the ``k`` lowest-cost hits per query, sorted by cost and then by candidate id."""
    query_ids, vec_ids, costs = hits
    order = np.lexsort((vec_ids, costs, query_ids))
    order = order[positions_within_runs(query_ids[order]) < k]
    return query_ids[order], vec_ids[order], costs[order]


def positions_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of consecutive equal values."""
    offsets = np.append(find_run_starts(values), len(values))
    return np.arange(len(values)) - offsets[parent_indices(offsets)]


def _group_hits_by_query(
    hit_batches: list[Hits], shard: int, cost_type: np.dtype
) -> pa.Table:
    empty_hits = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, cost_type))
    query_ids, vec_ids, costs = map(
        np.concatenate, zip(empty_hits, *hit_batches, strict=True)
    )
    starts = find_run_starts(query_ids)
    hits = to_list_array(
        pa.StructArray.from_arrays([costs, vec_ids], ["cost", "vec_id"]),
        np.append(starts, len(costs)),
    )
    return pa.table(
        {
            "query_id": query_ids[starts],
            "shard": np.full(len(starts), shard),
            "hits": hits,
        }
    )
