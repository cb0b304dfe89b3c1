"""Connect similar members within groups of any size, without enumerating all pairs.

Each group is hash-partitioned into blocks, and a task compares one pair of blocks (a tile) at a time. It skips pairs
that are already connected, and returns fewer edges than it has members.

The first pass compares every block with block 0 of its group. Members that connect to the largest component of block
0 are marked ``settled``, since comparing them with each other cannot change the components. The second pass compares
only unsettled members with the remaining blocks. A million near duplicates therefore take linear work, and no edge
needed for connectivity is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from cupel.llm.tasks import iter_sorted_groups
from cupel.operators.joins import lookup_join
from cupel.operators.skew import get_shuffle_partitions
from cupel.storage.scratch import materialize

# Takes a tile and returns a function that filters candidate row indices to those similar to a given row.
Comparison = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

_TILE_KEY = ("group", "left", "right")
_TILES_PER_BATCH = 200
# Compare each member with this many candidates first. In a dense group, that connects it to most of the others.
_INITIAL_COMPARISONS = 16


def find_spanning_edges(members: DataFrame, compare: Comparison) -> DataFrame:
    """Return edges ``high > low`` between ids that give the same components as all similar pairs within groups.

    ``members`` must be materialized, with one row per ``group`` and ``id``. It also needs ``blocks`` (the group's
    block count), ``load`` (the row's size as a fraction of one block) and any columns that ``compare`` reads.
    """
    members = members.withColumn("block", _assign_block(col("blocks")))
    later_blocks = sequence(least(lit(1), col("blocks") - 1), col("blocks") - 1)
    first_pass_tiles = members.withColumns(
        {"left": lit(0), "leads": col("block") == 0}
    ).withColumn(
        "right", explode(when(col("leads"), later_blocks).otherwise(array("block")))
    )
    results = materialize(
        _map_tiles(first_pass_tiles, lambda tile: _link_first_block(tile, compare))
    )

    unsettled = results.filter(~col("settled")).select("group", "id", "settled")
    if not unsettled.isEmpty():
        remaining = members.filter("block > 0 AND blocks > 2").join(
            unsettled, ["group", "id"], "left"
        )
        remaining = materialize(remaining.fillna({"settled": True}))
        block_counts = (
            remaining.filter(~col("settled"))
            .groupBy("group")
            .agg(block_count().alias("left_blocks"))
        )
        remaining = lookup_join(
            remaining, block_counts, ["group"], spread_by=["id"], how="inner"
        )
        probes = remaining.filter(~col("settled")).withColumns(
            {"left": _assign_block(col("left_blocks")), "leads": lit(True)}
        )
        candidates = remaining.withColumns({"right": col("block"), "leads": lit(False)})
        second_pass_tiles = probes.withColumn(
            "right", explode(later_blocks)
        ).unionByName(
            candidates.withColumn(
                "left", explode(sequence(lit(0), col("left_blocks") - 1))
            )
        )
        results = results.union(
            materialize(
                _map_tiles(
                    second_pass_tiles, lambda tile: _link_later_block(tile, compare)
                )
            )
        )
    edges = results.filter("id != leader")
    return edges.select(
        greatest("id", "leader").alias("high"), least("id", "leader").alias("low")
    )


def block_count() -> Column:
    """Return an aggregate expression that computes a group's block count from its members' loads."""
    return least(ceil(F.sum("load")), count("*")).cast("int")


def _assign_block(n_blocks: Column) -> Column:
    return pmod(F.hash("id", "group"), n_blocks)


def _map_tiles(
    df: DataFrame, link_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]
) -> DataFrame:
    """Apply ``link_fn`` to each tile, with the rows flagged ``leads`` sorted first."""

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(
            map(link_fn, iter_sorted_groups(batches, _TILE_KEY)), _TILES_PER_BATCH
        ):
            columns = list(map(np.concatenate, zip(*results, strict=True)))
            yield pa.record_batch(columns, ["group", "id", "leader", "settled"])

    partitioned_df = df.repartition(
        get_shuffle_partitions(df), *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY, desc("leads"), "id")
    return partitioned_df.mapInArrow(
        link_tiles, "group long, id long, leader long, settled boolean"
    )


def _link_first_block(
    tile: pa.RecordBatch, compare: Comparison
) -> tuple[np.ndarray, ...]:
    """Connect the similar members of block 0 and one other block.

    Block 0 is processed first, so that all tiles containing it agree on its largest component.
    """
    labels = np.arange(len(tile))
    find_similar = compare(tile)
    first_block_size = tile["leads"].true_count
    for row in range(1, first_block_size):
        _merge_components(labels, row, np.arange(row), find_similar)
    largest_component_root = np.bincount(
        labels[:first_block_size], minlength=1
    ).argmax()
    for row in range(first_block_size, len(tile)):
        _merge_components(labels, row, np.arange(row), find_similar)

    is_whole_group = tile["blocks"][0].as_py() <= 2
    is_settled = (
        (labels == labels[largest_component_root]) & (first_block_size > 0)
    ) | is_whole_group
    is_settled[:first_block_size] = True
    return _build_link_results(
        tile, labels, is_settled, ~is_settled | (labels != np.arange(len(tile)))
    )


def _link_later_block(
    tile: pa.RecordBatch, compare: Comparison
) -> tuple[np.ndarray, ...]:
    """Connect the unsettled probe rows to similar members of a block.

    A pair of unsettled members is compared only once, with the member of the earlier block as the probe.
    """
    row_indices = np.arange(len(tile))
    find_similar = compare(tile)
    n_probes = tile["leads"].true_count
    is_settled = tile["settled"].to_numpy(zero_copy_only=False)
    block_ids = tile["block"].to_numpy()
    initial_labels = np.where(is_settled, is_settled.argmax(), row_indices)
    labels = initial_labels.copy()
    for row in range(n_probes):
        is_candidate = (block_ids > block_ids[row]) | (
            is_settled & (block_ids < block_ids[row])
        )
        _merge_components(
            labels, row, row_indices[n_probes:][is_candidate[n_probes:]], find_similar
        )
    return _build_link_results(
        tile,
        labels,
        is_settled,
        (initial_labels == row_indices) & (labels != row_indices),
    )


def _merge_components(
    labels: np.ndarray, row: int, candidates: np.ndarray, find_similar: Callable
) -> None:
    """Merge the components of ``row`` and all similar ``candidates``. A label is a component's lowest row index."""
    for chunk in (candidates[:_INITIAL_COMPARISONS], candidates[_INITIAL_COMPARISONS:]):
        chunk = chunk[labels[chunk] != labels[row]]
        if len(chunk) and len(matches := find_similar(row, chunk)):
            is_merged = np.zeros(len(labels), bool)
            is_merged[labels[matches]] = is_merged[labels[row]] = True
            labels[is_merged[labels]] = is_merged.argmax()


def _build_link_results(
    tile: pa.RecordBatch,
    labels: np.ndarray,
    is_settled: np.ndarray,
    output_mask: np.ndarray,
) -> tuple:
    ids = tile["id"].to_numpy()
    return tuple(
        column[output_mask]
        for column in (tile["group"].to_numpy(), ids, ids[labels], is_settled)
    )
