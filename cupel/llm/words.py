"""Tokenize batches of text into dictionary-encoded words, and hash word n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from cupel.llm.ragged import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE = 0x20

# Byte translation tables for tokenization: any byte mapped to a space is a word delimiter.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_WHITESPACE_TRANSLATION = WHITESPACE_TRANSLATION.lower()
LOWER_ALPHANUMERIC_TRANSLATION = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

# Constants from the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Words:
    """A tokenized batch, where text ``i`` contains the words in the range ``offsets[i]:offsets[i + 1]``.

    Word ``j`` is ``vocabulary[codes[j]]`` and spans bytes ``starts[j]:ends[j]`` of the batch.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_hashes = [
            xxh3_64_intdigest(word, seed)
            for word in self.vocabulary.to_numpy(zero_copy_only=False)
        ]
        return np.array(vocab_hashes, np.uint64)[self.codes]


def split_words(texts: pa.Array, translation: bytes) -> Words:
    """Split texts into words after applying the byte translation table. Null texts produce no words."""
    data, text_offsets = to_bytes_and_offsets(texts)
    data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    is_word_byte = data != _SPACE
    is_mid_word = np.zeros(len(data) + 1, bool)
    is_mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_mid_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1
    encoded = to_binary_array(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )


def sliding_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each ``width``-word window within a single text, and the per-text window offsets."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], window_counts), lengths_to_offsets(window_counts)


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= _GOLDEN_RATIO
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
