"""Exact substring deduplication: remove repeats of earlier text using suffix automata built from reference shards.

Matching every document against automata of the whole corpus would be quadratic. Instead, anchors route each window
of words to the one shard that can contain an earlier copy:

1. A window's anchor is its minimizer (its smallest word n-gram hash), so equal windows have equal anchors. A window
   whose anchor occurs only once is unique, which filters out most text.
2. The first document containing an anchor is the anchor's reference document (``home``). The passages of a
   reference document that are routed to itself form one reference shard.
3. Every other passage is matched against its reference shard's automaton. The most heavily used automata are
   broadcast, up to a size limit. The rest are built after a shuffle on ``home``, with hot keys salted across tasks.
4. A window with no match in its reference shard may still be duplicated elsewhere. Such windows are retried with
   the hash of the whole window as their anchor, until none remain.

Hashes are only used for routing, and automata compare the actual words. Collisions affect runtime, not correctness.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import accumulate, batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.errors import ConfigError
from cupel.llm.documents import (
    ROW_KEY,
    allows_repeated_names,
    row_key_columns,
    unique_column_name,
    text_or_empty,
    join_aggregated_findings,
)
from cupel.llm.ragged import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
)
from cupel.llm.suffix_automaton import SuffixAutomaton
from cupel.llm.tasks import (
    broadcast,
    map_slices,
    to_record_batch,
    slice_batches,
    with_computed_columns,
)
from cupel.llm.words import (
    WHITESPACE_TRANSLATION,
    run_hashes,
    split_words,
    sliding_windows,
)
from cupel.operators.joins import lookup_join
from cupel.operators.skew import find_hot_keys, get_shuffle_partitions
from cupel.storage.scratch import release_materialized, materialize

# A passage is identified by its row key and the index of its first word in that row.
_PASSAGE_KEY = (*ROW_KEY, "start")
_PASSAGE_SCHEMA = "doc_id long, text_hash long, start int"
# A span of words to remove if text is null, otherwise an unresolved passage that needs another pass.
_MATCH_RESULT_SCHEMA = f"{_PASSAGE_SCHEMA}, end int, text binary"

_MAX_BROADCAST_SHARDS = 2_000
_MATCH_RESULTS_PER_BATCH = 2_000
_WINDOWS_PER_CHUNK = 1 << 15


class Passage(NamedTuple):
    """Consecutive windows of one row whose anchors share a reference document (``home``)."""

    home: int
    doc_id: int
    text_hash: int
    start: int
    text: bytes


@allows_repeated_names
def remove_repeated_spans(
    docs: DataFrame,
    *,
    min_words: int = 20,
    shard_words: int = 200_000,
    broadcast_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove duplicate word spans, adding ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is in a window of ``min_words``
    words that also starts earlier, either in a document with a smaller id or in the same document. All windows are
    evaluated against the original input. ``removed_spans`` lists the maximal runs of removed words as ``start`` and
    exclusive ``end``. ``kept_text`` omits those words and their trailing whitespace, and is otherwise unchanged.

    An automaton holds at most twice ``shard_words`` words, regardless of text length. ``broadcast_bytes`` limits the
    total text size of the broadcast automata. Neither affects the result.

    All rows are preserved. Null text is treated as empty. Rows with the same id and text count as one document and
    get the same result. Rows with the same id and different texts are ordered by the ``xxhash64`` of their texts. Rows
    with a null id cannot be ordered, so they are left unchanged and never cause removals in other rows.
    """
    if min_words < 1 or shard_words < 1:
        raise ConfigError("min_words and shard_words must be at least 1")
    passages_df = docs.select(
        *row_key_columns(),
        lit(0).alias("start"),
        text_or_empty().cast("binary").alias("text"),
    )
    passages_df = passages_df.where(isnotnull("doc_id"))
    # Anchors of 2/5 of a window are long enough to rarely repeat by chance, and each covers about seven windows.
    anchor_words = max(1, 2 * min_words // 5)
    spans: list[DataFrame] = []
    while not spans or not passages_df.isEmpty():
        routed_df = _route_passages(
            passages_df, min_words, anchor_words, shard_words, seed=len(spans)
        )
        results_df = materialize(
            _match_routed_passages(routed_df, min_words, shard_words, broadcast_bytes)
        )
        release_materialized(routed_df)
        spans.append(results_df.where(isnull("text")).drop("text"))
        passages_df = results_df.where(isnotnull("text")).drop("end")
        anchor_words = min_words

    spans_col = unique_column_name(docs, "spans")
    all_spans_df = reduce(lambda left, right: left.union(right), spans)
    annotated_df = join_aggregated_findings(
        docs, all_spans_df, collect_set(struct("start", "end")), spans_col
    )
    added_ddl = "n_words long, n_removed long, removed_spans array<struct<start:int,end:int>>, kept_text string"
    return with_computed_columns(
        annotated_df, ["text", spans_col], _remove_spans, added_ddl
    ).drop(spans_col)


def _route_passages(
    passages: DataFrame, min_words: int, anchor_words: int, shard_words: int, seed: int
) -> DataFrame:
    """Route segments with repeated anchors to reference shards, and return materialized :class:`Passage` rows."""
    extract_anchors = partial(
        _extract_anchors, min_words=min_words, anchor_words=anchor_words, seed=seed
    )
    anchors_df = materialize(
        map_slices(
            passages,
            extract_anchors,
            f"{_PASSAGE_SCHEMA}, anchor long, first int, count int",
        )
    )
    references_df = (
        anchors_df.groupBy("anchor")
        .agg(F.min("doc_id").alias("home"), count("*").alias("places"))
        .where("places > 1")
        .drop("places")
    )
    routes_df = materialize(
        lookup_join(
            anchors_df,
            references_df,
            ["anchor"],
            spread_by=["doc_id", "first"],
            how="inner",
        )
        .groupBy(*_PASSAGE_KEY)
        .agg(sort_array(collect_set(struct("first", "count", "home"))).alias("routes"))
    )
    release_materialized(anchors_df)
    split_passages = partial(
        _split_by_shard, min_words=min_words, shard_words=shard_words
    )
    joined_df = passages.join(routes_df, list(_PASSAGE_KEY))
    routed_df = materialize(
        map_slices(
            joined_df, split_passages, f"home long, {_PASSAGE_SCHEMA}, text binary"
        )
    )
    release_materialized(routes_df)
    return routed_df


def _extract_anchors(
    passages: pa.RecordBatch, min_words: int, anchor_words: int, seed: int
) -> list:
    """Return one row per anchor occurrence, with the ``first`` index and ``count`` of the windows that selected it."""
    words = split_words(passages["text"], WHITESPACE_TRANSLATION)
    positions, offsets = sliding_windows(words.offsets, min_words)
    hashes = run_hashes(words.hashes(seed), anchor_words)
    for chunk_start in range(0, len(positions), _WINDOWS_PER_CHUNK):
        chunk = positions[chunk_start : chunk_start + _WINDOWS_PER_CHUNK]
        chunk += sliding_window_view(hashes, min_words - anchor_words + 1)[
            chunk
        ].argmin(axis=1)
    run_starts = find_run_starts(positions)
    rows = parent_indices(offsets)[run_starts]
    keys = passages.select(_PASSAGE_KEY).take(rows).columns
    return [
        *keys,
        hashes[positions[run_starts]],
        run_starts - offsets[rows],
        np.diff(run_starts, append=len(positions)),
    ]


def _split_by_shard(passages: pa.RecordBatch, min_words: int, shard_words: int) -> list:
    """Extract runs of adjacent windows with the same reference document, split into segments that fit in a shard."""
    words = split_words(passages["text"], WHITESPACE_TRANSLATION)
    rows = passages["routes"].value_parent_indices().to_numpy()
    first_windows, counts, shard_ids = (
        field.to_numpy() for field in passages["routes"].flatten().flatten()
    )
    # The cumulative number of skipped windows stays constant if and only if routes are adjacent.
    run_starts = find_run_starts(
        rows,
        shard_ids,
        first_windows - lengths_to_offsets(counts)[:-1],
        first_windows // shard_words,
    )
    rows = rows[run_starts]
    first_windows = first_windows[run_starts]
    lengths = np.add.reduceat(counts, run_starts) + min_words - 1

    first_words = words.offsets[rows] + first_windows
    byte_ranges = zip(
        words.starts[first_words].tolist(),
        words.ends[first_words + lengths - 1].tolist(),
        strict=True,
    )
    data = to_bytes_and_offsets(passages["text"])[0].tobytes()
    doc_ids, text_hashes, starts = passages.select(_PASSAGE_KEY).take(rows).columns
    return [
        shard_ids[run_starts],
        doc_ids,
        text_hashes,
        starts.to_numpy() + first_windows,
        [data[start:end] for start, end in byte_ranges],
    ]


def _match_routed_passages(
    routed_df: DataFrame, min_words: int, shard_words: int, broadcast_bytes: int
) -> DataFrame:
    """Match passages against their reference shards, and return duplicate spans and unresolved passages."""
    schema = StructType.fromDDL(_MATCH_RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    is_reference = col("doc_id") == col("home")
    broadcast_ids = _select_broadcast_shards(routed_df, broadcast_bytes)
    is_broadcast = (
        expr(f"home IN ({', '.join(map(str, broadcast_ids))})")
        if broadcast_ids
        else lit(False)
    )

    automata = {shard_id: SuffixAutomaton() for shard_id in broadcast_ids}
    for passage in sorted(
        set(
            _iter_passages(
                routed_df.where(is_broadcast & is_reference).toArrow().to_batches()
            )
        )
    ):
        if len(automata[passage.home]) < shard_words:
            automata[passage.home].add(passage.text.split())
    broadcast_automata = broadcast(routed_df.sparkSession, automata)

    def to_batches(results: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(results, _MATCH_RESULTS_PER_BATCH):
            yield to_record_batch(list(zip(*chunk, strict=True)), arrow_schema)

    def match_broadcast_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for passage in _iter_passages(batches):
            yield from _match_passage(
                passage,
                broadcast_automata.value[passage.home],
                min_words,
                joins_shard=False,
            )

    def match_shuffled_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard_id, passages in groupby(_iter_passages(batches), attrgetter("home")):
            automaton = SuffixAutomaton()
            for passage, _duplicates in groupby(passages):
                joins_shard = (
                    passage.doc_id == shard_id and len(automaton) < shard_words
                )
                yield from _match_passage(passage, automaton, min_words, joins_shard)

    map_side_df = routed_df.where(is_broadcast & ~is_reference)
    shuffle_df = routed_df.where(~is_broadcast | is_reference)
    hot_keys = find_hot_keys(shuffle_df, ["home"])
    salts = when(is_reference, hot_keys.all_salts()).otherwise(
        array(hot_keys.salt(_PASSAGE_KEY))
    )
    partitioned_df = (
        shuffle_df.withColumn("salt", explode(salts))
        .repartition(get_shuffle_partitions(routed_df), "home", "salt")
        .drop("salt")
        .sortWithinPartitions("home", *_PASSAGE_KEY)
    )
    return partitioned_df.mapInArrow(
        lambda batches: to_batches(match_shuffled_shards(batches)), schema
    ).union(
        map_side_df.mapInArrow(
            lambda batches: to_batches(match_broadcast_shards(batches)), schema
        )
    )


def _select_broadcast_shards(routed_df: DataFrame, broadcast_bytes: int) -> list[int]:
    """Return the ids of the shards with the most routed text per shard byte, up to ``broadcast_bytes`` in total."""
    candidates = (
        routed_df.groupBy("home")
        .agg(
            expr("sum(if(doc_id = home, length(text), 0)) AS own"),
            expr("sum(length(text)) AS demand"),
        )
        .where((col("own") < col("demand")) & (col("own") <= broadcast_bytes))
        .orderBy(col("own") / col("demand"), "home")
        .take(_MAX_BROADCAST_SHARDS)
    )
    cumulative_bytes = accumulate(shard.own for shard in candidates)
    return [
        shard.home
        for shard, total in zip(candidates, cumulative_bytes, strict=True)
        if total <= broadcast_bytes
    ]


def _iter_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[Passage]:
    for batch in slice_batches(batches, "text"):
        yield from map(
            Passage,
            *(
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in Passage._fields
            ),
        )


def _match_passage(
    passage: Passage, automaton: SuffixAutomaton, min_words: int, joins_shard: bool
) -> Iterator[tuple]:
    """Yield the maximal spans of windows that match the automaton.

    If ``joins_shard`` is set, the passage is added to the automaton and unmatched windows are first occurrences.
    Otherwise they are unresolved, and are yielded with their text for another pass.
    """
    words = passage.text.split()
    match_lengths = automaton.add(words) if joins_shard else automaton.match(words)
    start = 0
    for is_duplicate, run in groupby(
        length >= min_words for length in match_lengths[min_words - 1 :]
    ):
        num_windows = len(list(run))
        end = start + num_windows + min_words - 1
        if is_duplicate or not joins_shard:
            text = None if is_duplicate else b" ".join(words[start:end])
            yield passage.doc_id, passage.text_hash, passage.start + start, passage.start + end, text
        start += num_windows


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    """Merge each text's overlapping or adjacent spans and remove the words they cover."""
    words = split_words(texts, WHITESPACE_TRANSLATION)
    rows = parent_indices(words.offsets)
    num_words = len(words.codes)
    base_offsets = words.offsets[spans.value_parent_indices().to_numpy()]
    starts, ends = (
        np.bincount(base_offsets + field.to_numpy(), minlength=num_words + 1)
        for field in spans.flatten().flatten()
    )
    is_removed = np.cumsum(starts - ends)[:num_words] > 0

    run_offsets = np.append(find_run_starts(rows, is_removed), num_words)
    removed_runs = np.flatnonzero(is_removed[run_offsets[:-1]])
    starts = run_offsets[removed_runs]
    ends = run_offsets[removed_runs + 1]
    rows = rows[starts]
    merged_spans = pa.StructArray.from_arrays(
        [starts - words.offsets[rows], ends - words.offsets[rows]], ["start", "end"]
    )
    span_offsets = np.searchsorted(starts, words.offsets)

    data, text_offsets = to_bytes_and_offsets(texts)
    gap_starts = words.starts[starts]
    gap_sizes = (
        np.minimum(np.append(words.starts, len(data))[ends], text_offsets[rows + 1])
        - gap_starts
    )
    kept_texts = to_binary_array(
        np.delete(data, concat_ranges(gap_starts, gap_sizes)),
        text_offsets - lengths_to_offsets(gap_sizes)[span_offsets],
    )
    return [
        words.counts,
        np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        to_list_array(merged_spans, span_offsets),
        kept_texts,
    ]
