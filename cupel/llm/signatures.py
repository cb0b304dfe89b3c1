"""b-bit MinHash signatures of word shingles (Li and König, 2010), with exact verification of candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from cupel.llm.ragged import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
)
from cupel.llm.words import (
    LOWER_WHITESPACE_TRANSLATION,
    mix64,
    run_hashes,
    split_words,
    sliding_windows,
)

SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, bands array<long>"

# A pair is verified exactly unless its estimated similarity is this many standard deviations below the threshold.
_MARGIN_STDDEVS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Texts are near duplicates if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive words) is
    at least ``threshold``. A signature stores the low ``bits`` of each of ``permutations`` MinHash values. Texts
    become a candidate pair if all ``band_rows`` untruncated MinHash values match in at least one band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 256
    bits: int = 2
    band_rows: int = 6

    @property
    def is_valid(self) -> bool:
        has_valid_sizes = (
            self.permutations % 64 == 0
            and 1 <= self.band_rows <= self.permutations
            and 1 <= self.bits <= 8
        )
        return has_valid_sizes and self.shingle_words >= 1 and 0 < self.threshold <= 1

    @property
    def bands(self) -> int:
        return self.permutations // self.band_rows

    @property
    def miss_probability(self) -> float:
        """The probability that a pair exactly at the threshold shares no band. Much lower for more similar pairs."""
        return (1 - self.threshold**self.band_rows) ** self.bands

    def sketch(self, texts: pa.Array) -> list:
        """Compute each text's distinct shingle count, shingle set digest, packed signature and LSH band keys."""
        words = split_words(texts, LOWER_WHITESPACE_TRANSLATION)
        hashes, starts, offsets = self._shingle_starts(words.hashes(), words.offsets)
        shingles, offsets = _deduplicate_lists(
            run_hashes(hashes, self.shingle_words)[starts], offsets
        )
        digests = [
            xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]

        min_hashes = self._minima(shingles, offsets)
        bit_planes = (
            min_hashes.astype(np.uint8)[:, None, :]
            >> np.arange(self.bits, dtype=np.uint8)[:, None]
        ) & 1
        packed_bits = np.packbits(bit_planes)
        band_keys = (
            min_hashes[:, : self.bands * self.band_rows]
            .reshape(-1, self.band_rows)
            .sum(axis=1)
            .view(np.int64)
        )
        row_offsets = np.arange(len(texts) + 1)
        signatures = to_binary_array(
            packed_bits, row_offsets * self.bits * self.permutations // 8
        )
        return [
            np.diff(offsets),
            digests,
            signatures,
            to_list_array(band_keys, row_offsets * self.bands),
        ]

    def estimator(
        self, signatures: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that estimates a row's Jaccard similarity to candidates from matching MinHash values."""
        bit_planes = (
            to_bytes_and_offsets(signatures)[0]
            .view(np.uint64)
            .reshape(len(signatures), self.bits, -1)
        )
        bit_planes = np.ascontiguousarray(bit_planes.transpose(1, 2, 0))
        collision_prob = 0.5**self.bits

        def estimate_similarity(row: int, candidates: np.ndarray) -> np.ndarray:
            mismatches = np.bitwise_or.reduce(
                bit_planes.take(candidates, axis=2) ^ bit_planes[:, :, [row]]
            )
            match_rate = (
                1 - np.bitwise_count(mismatches).sum(axis=0) / self.permutations
            )
            return (match_rate - collision_prob) / (1 - collision_prob)

        return estimate_similarity

    def compare_signatures(
        self, batch: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that keeps candidates whose estimated similarity meets the threshold minus a margin."""
        estimate_similarity = self.estimator(batch["signature"])
        collision_prob = 0.5**self.bits
        match_rate = collision_prob + (1 - collision_prob) * self.threshold
        stddev = math.sqrt(match_rate * (1 - match_rate) / self.permutations) / (
            1 - collision_prob
        )
        return lambda row, candidates: candidates[
            estimate_similarity(row, candidates)
            >= self.threshold - _MARGIN_STDDEVS * stddev
        ]

    def compare_sets(
        self, batch: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that keeps candidates whose exact similarity (on words, not hashes) meets the threshold."""
        prefilter = self.compare_signatures(batch)
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        shingles, offsets = self._numbered_sets(batch["text"])
        sizes = np.diff(offsets)
        is_in_row = np.zeros(shingles.max(initial=0) + 1, bool)

        def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
            candidates = prefilter(row, candidates)
            row_shingles = shingles[offsets[row] : offsets[row + 1]]
            is_in_row[row_shingles] = True
            overlap = lengths_to_offsets(
                is_in_row[
                    shingles[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
            )
            is_in_row[row_shingles] = False
            overlap = np.diff(overlap[lengths_to_offsets(sizes[candidates])])
            return candidates[
                threshold.denominator * overlap
                >= threshold.numerator * (sizes[row] + sizes[candidates] - overlap)
            ]

        return verify_candidates

    def _shingle_starts(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Zero-pad non-empty texts shorter than a shingle. Return the words, shingle starts and their offsets."""
        word_counts = np.diff(offsets)
        pad_lengths = np.where(
            word_counts > 0, np.maximum(self.shingle_words - word_counts, 0), 0
        )
        padded_words = np.insert(words, np.repeat(offsets[1:], pad_lengths), 0)
        return padded_words, *sliding_windows(
            lengths_to_offsets(word_counts + pad_lengths), self.shingle_words
        )

    def _numbered_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text's shingle set as integer ids, which are equal if and only if the words are equal."""
        words = split_words(texts, LOWER_WHITESPACE_TRANSLATION)
        codes, starts, offsets = self._shingle_starts(
            words.codes + np.int64(1), words.offsets
        )
        shingle_ids = codes[starts]
        for shift in range(1, self.shingle_words):
            _, shingle_ids = np.unique(
                shingle_ids * (len(words.vocabulary) + 1) + codes[starts + shift],
                return_inverse=True,
            )
        return _deduplicate_lists(shingle_ids, offsets)

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of MinHash values per text, rehashed so that the low bits are as random as the high bits."""
        salts = mix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty_rows]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(offsets) - 1, self.permutations), np.uint64)
        for column, multiplier in enumerate(salts.astype(np.uint32) | 1):
            min_hashes[non_empty_rows, column] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(min_hashes ^ salts)


def _deduplicate_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each list in place and return the deduplicated values and their offsets."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    unique_indices = find_run_starts(values, parent_indices(offsets))
    return values[unique_indices], np.searchsorted(unique_indices, offsets)
