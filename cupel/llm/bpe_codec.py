"""Vectorised byte-level BPE for batches of text, using speculative encoding followed by verification.

Greedy longest matching proposes tokens for each distinct word. A token sequence is the BPE encoding of its bytes
if and only if the same holds for every adjacent pair (Berglund and van der Merwe, 2023), so all adjacent pairs
are checked at once. Only words with an incompatible pair are re-encoded by merging from single bytes.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cupel.llm.pretokenizer import Pretokenizer
from cupel.llm.ragged import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
)

_NO_TOKEN = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max
# One long word would stall the whole vectorised batch, so words above this size are merged individually using a heap.
_MAX_VECTORIZED_WORD_BYTES = 96


class Codec:
    """Byte-level BPE encoder and decoder for a single vocabulary.

    During encoding, a buffer holds each token's id at the position of its first byte and ``_NO_TOKEN`` elsewhere.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: np.ndarray,
        special_ids: Mapping[bytes, int],
    ) -> None:
        """Build lookup tables from ``tokens`` (bytes by id) and ``merges`` (``left, right, merged`` rows by rank)."""
        self._pretokenizer = Pretokenizer(special_ids)
        self._special_ids = dict(special_ids)
        self._tokens = pa.array(tokens, pa.large_binary())
        regular_ids = {
            token: token_id
            for token_id, token in enumerate(tokens)
            if special_ids.get(token) != token_id
        }
        self._byte_ids = np.array([regular_ids[bytes([byte])] for byte in range(256)])

        self._lefts, self._rights, self._merged = merges.T
        self._pairs = pd.Index(self._lefts * len(tokens) + self._rights)
        self._made_at = np.full(len(tokens), -1)
        self._made_at[self._merged] = np.arange(len(merges))

        # Exclude tokens that BPE does not produce from their own bytes, so the trie never proposes them.
        data, offsets = to_bytes_and_offsets(self._tokens)
        ids = np.array(
            [
                token_id
                for token, token_id in regular_ids.items()
                if 0 < len(token) <= _MAX_VECTORIZED_WORD_BYTES
            ]
        )
        id_buffer = np.full(len(data), _NO_TOKEN)
        self._merge_in_lockstep(data, offsets[ids], offsets[ids + 1], id_buffer)
        self._edges, self._ends_here = _build_trie(
            {tokens[i]: i for i in ids[id_buffer[offsets[ids]] == ids]}
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as a list of token ids. Null is treated as an empty string."""
        data, text_offsets = to_bytes_and_offsets(texts)
        word_offsets = self._pretokenizer.word_offsets(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids_by_word.values,
            ids_by_word.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._tokens))
        data, offsets = to_bytes_and_offsets(
            self._tokens.take(pa.array(flat_ids, mask=is_unknown))
        )
        texts = to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        return [
            text.decode(errors="replace")
            for text in texts.to_numpy(zero_copy_only=False)
        ]

    def compatible(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check, for each token pair, whether BPE encodes their concatenated bytes as that same pair.

        The merges that produced the two tokens are undone in reverse rank order. A pair is incompatible if the tokens
        at the boundary would have merged before the merge just undone. On equal ranks, the leftmost merge goes first.
        """
        is_compatible = np.ones(len(left_ids), bool)
        pair_indices = np.arange(len(left_ids))
        rank_limits = np.full(len(left_ids), _NO_MERGE_RANK)
        while len(pair_indices):
            has_conflict = self._ranks(left_ids, right_ids) < rank_limits
            is_compatible[pair_indices[has_conflict]] = False
            left_ranks = self._made_at[left_ids]
            right_ranks = self._made_at[right_ids]
            left_is_later = left_ranks > right_ranks
            active = np.flatnonzero(
                ~has_conflict & (np.maximum(left_ranks, right_ranks) >= 0)
            )
            rank_limits = np.where(left_is_later, left_ranks, right_ranks + 1)[active]
            pair_indices = pair_indices[active]
            left_ids = left_ids[active]
            right_ids = right_ids[active]
            left_is_later = left_is_later[active]
            left_ids[left_is_later] = self._rights[rank_limits[left_is_later]]
            right_ids[~left_is_later] = self._lefts[rank_limits[~left_is_later] - 1]
        return is_compatible

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(words)
        starts, ends = offsets[:-1], offsets[1:]
        id_buffer = np.full(len(data), _NO_TOKEN)
        is_long = ends - starts > _MAX_VECTORIZED_WORD_BYTES
        self._propose(data, starts[~is_long], ends[~is_long], id_buffer)

        positions = np.flatnonzero(id_buffer != _NO_TOKEN)
        proposed_ids = id_buffer[positions]
        word_indices = parent_indices(offsets)[positions]
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        needs_fallback = np.zeros(len(words), bool)
        needs_fallback[
            word_indices[
                pair_starts[
                    ~self.compatible(
                        proposed_ids[pair_starts], proposed_ids[pair_starts + 1]
                    )
                ]
            ]
        ] = True

        self._merge_in_lockstep(
            data, starts[needs_fallback], ends[needs_fallback], id_buffer
        )
        if is_long.any():
            ranks = dict(
                zip(self._pairs.tolist(), range(len(self._pairs)), strict=True)
            )
            for start, end in zip(starts[is_long], ends[is_long], strict=True):
                id_buffer[start:end] = self._merge_on_heap(data[start:end], ranks)
        for token, token_id in self._special_ids.items():
            if (
                word_index := pc.index(words, pa.scalar(token, words.type)).as_py()
            ) >= 0:
                id_buffer[starts[word_index] : ends[word_index]] = [token_id] + [
                    _NO_TOKEN
                ] * (len(token) - 1)

        positions = np.flatnonzero(id_buffer != _NO_TOKEN)
        return to_list_array(
            id_buffer[positions].astype(np.int32), np.searchsorted(positions, offsets)
        )

    def _propose(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        id_buffer: np.ndarray,
    ) -> None:
        """Split each word by greedy longest-prefix matching and write the proposed token ids to ``id_buffer``."""
        while len(starts):
            match_ends = starts.copy()
            word_indices = np.arange(len(starts))
            positions = starts
            nodes = np.zeros(len(starts), np.int64)
            while len(word_indices):
                nodes = self._edges.get_indexer(nodes * 256 + data[positions]) + 1
                positions = positions + 1
                token_ids = self._ends_here[nodes]
                matches = np.flatnonzero(token_ids != _NO_TOKEN)
                (
                    id_buffer[starts[word_indices[matches]]],
                    match_ends[word_indices[matches]],
                ) = (token_ids[matches], positions[matches])
                active = np.flatnonzero((nodes > 0) & (positions < ends[word_indices]))
                word_indices = word_indices[active]
                positions = positions[active]
                nodes = nodes[active]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]

    def _merge_in_lockstep(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        id_buffer: np.ndarray,
    ) -> None:
        """Run exact BPE on all words at once. Each step applies every word's lowest-rank merge, leftmost on ties."""
        positions = concat_ranges(starts, ends - starts)
        word_indices = parent_indices(lengths_to_offsets(ends - starts))
        id_buffer[positions] = self._byte_ids[data[positions]]
        ranks = np.full(len(positions), _NO_MERGE_RANK)
        stale = np.arange(len(positions))
        while len(positions):
            stale = stale[(stale >= 0) & (stale < len(positions) - 1)]
            stale = stale[word_indices[stale] == word_indices[stale + 1]]
            ranks[stale] = self._ranks(
                id_buffer[positions[stale]], id_buffer[positions[stale + 1]]
            )

            word_starts = find_run_starts(word_indices)
            min_ranks, merge_indices = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), word_starts),
                1 << 32,
            )
            keep_mask = np.repeat(
                min_ranks != _NO_MERGE_RANK, np.diff(word_starts, append=len(ranks))
            )
            min_ranks, merge_indices = (
                min_ranks[min_ranks != _NO_MERGE_RANK],
                merge_indices[min_ranks != _NO_MERGE_RANK],
            )
            (
                id_buffer[positions[merge_indices]],
                id_buffer[positions[merge_indices + 1]],
            ) = (self._merged[min_ranks], _NO_TOKEN)
            keep_mask[merge_indices + 1], ranks[merge_indices] = False, _NO_MERGE_RANK

            active = np.flatnonzero(keep_mask)
            positions = positions[active]
            word_indices = word_indices[active]
            ranks = ranks[active]
            merge_indices = np.searchsorted(active, merge_indices)
            stale = np.concatenate([merge_indices - 1, merge_indices])

    def _merge_on_heap(self, word: np.ndarray, ranks: Mapping[int, int]) -> array:
        """Run exact BPE on a single word of any length, using a min-heap for ``O(n log n)`` time."""
        id_buffer = array("i", self._byte_ids[word])
        vocab_size = len(self._tokens)
        prev_pos = array("i", range(-1, len(word)))
        next_pos = array("i", range(1, len(word) + 1))

        def get_merge_rank(pos: int) -> int | None:
            is_pair = pos >= 0 and next_pos[pos] < len(id_buffer)
            return (
                ranks.get(id_buffer[pos] * vocab_size + id_buffer[next_pos[pos]])
                if is_pair
                else None
            )

        heap = [
            rank << 32 | pos
            for pos in range(len(id_buffer))
            if (rank := get_merge_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_merge_rank(pos) == rank:
                id_buffer[pos], id_buffer[next_pos[pos]] = (
                    int(self._merged[rank]),
                    _NO_TOKEN,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_merge_rank(changed_pos)) is not None:
                        heapq.heappush(heap, rank << 32 | changed_pos)
        return id_buffer

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left_ids * len(self._tokens) + right_ids)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)


def _build_trie(tokens: Mapping[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Build a byte trie and return its edges and the token id at each node (``_NO_TOKEN`` if non-terminal).

    Edges are encoded as ``node * 256 + byte``, and edge ``i`` leads to node ``i + 1``.
    """
    edges: dict[int, int] = {}
    terminal_nodes = []
    for token in tokens:
        node = 0
        for byte in token:
            node = edges.setdefault(node * 256 + byte, len(edges) + 1)
        terminal_nodes.append(node)
    node_token_ids = np.full(len(edges) + 1, _NO_TOKEN)
    node_token_ids[terminal_nodes] = list(tokens.values())
    return pd.Index(list(edges)), node_token_ids
