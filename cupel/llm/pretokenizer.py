r"""Vectorized pre-tokenization: split a batch of texts into the words that byte-level BPE operates on.

The word boundaries match those of the standard regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed by comparing the classes of adjacent characters, which is many times faster than regex matching.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from cupel.llm.ragged import concat_ranges

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _BLANK = range(5)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class Pretokenizer:
    """Splits UTF-8 texts into words. Each special token is a single word and terminates the preceding text."""

    def __init__(self, special_tokens: Iterable[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or rb"(?!)")
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)

    def word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all words, given the byte offsets of the texts."""
        raw_bytes = data.tobytes()
        special_spans = self._special_spans(raw_bytes, text_offsets)
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[text_offsets] = is_boundary[special_spans] = True

        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(raw_bytes.decode().encode("utf-32-le"), np.uint32)
        char_classes = self._kinds_of(code_points)
        is_whitespace = char_classes == _BLANK
        char_starts_word = np.ones(len(code_points), bool)
        char_starts_word[1:] = (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        # The last whitespace character before a word is split from its run, and prefixes the word if it is a space.
        char_starts_word[:-1] |= (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[char_offsets[1:]]
        )

        is_word_start = is_boundary.copy()
        is_word_start[char_offsets[char_starts_word]] = True
        _split_contractions(data, is_word_start, is_boundary)
        is_word_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(is_word_start)

    def _special_spans(self, raw_bytes: bytes, text_offsets: np.ndarray) -> np.ndarray:
        text_spans = (
            pairwise(text_offsets.tolist()) if self._special.search(raw_bytes) else ()
        )
        spans = [
            match.span()
            for start, end in text_spans
            for match in self._special.finditer(raw_bytes, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        if char_classes.all():
            return char_classes
        for code_point in np.unique(code_points[char_classes == _UNKNOWN]).tolist():
            self._kinds[code_point] = _classify_character(chr(code_point))
        return self._kinds.take(code_points)


def _classify_character(character: str) -> int:
    """Classify a character with ``tokenizers``, which defines the format. Python's Unicode version may differ."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, sample_char in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample_char + character)) == 1:
            return char_class
    return _BLANK


def _split_contractions(
    data: np.ndarray, is_word_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    """Update ``is_word_start`` in place so that a leading apostrophe and its contraction suffix form one word."""
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[is_word_start[apostrophes]]
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for shift, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + shift]]
            matches = matches[data[matches + shift] == byte]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
