"""Interpolated Kneser-Ney bigram language models for toxic and non-toxic text.

Both models back off from a bigram to its last word (counted by distinct preceding words), and from the word to its
stem (counted by distinct word forms). Stem backoff lets the models generalise to unseen word forms.

Independently estimated models would differ by chance on every rare n-gram, and in a long text that noise outweighs the
few informative words. The classes therefore share their counts. An n-gram's count is split between them in the same
ratio as its backoff, unless its own occurrences show that it is significantly more toxic. Only evidence of toxicity is
accepted, so padding a text with harmless phrases dilutes the toxic signal but cannot cancel it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from cupel.llm.ragged import parent_indices
from cupel.llm.words import LOWER_ALPHANUMERIC_TRANSLATION, split_words

DISCOUNT = 0.75
STEM_LETTERS = 4
# An n-gram gets its own class split if its toxic odds exceed this multiple of its backoff's odds, with this much
# evidence in nats. The multiple allows for languages and topics that are unevenly distributed across the classes.
_CHANCE_ODDS_RATIO = 6.0
_MIN_EVIDENCE = 4.0
# Uniform base probabilities that end the backoff chain: for a stem, and for a word given its stem.
_UNSEEN_STEM_PROBABILITY = 1e-6
_UNSEEN_SUFFIX_PROBABILITY = 1e-3

_OUTER_PUNCTUATION_PATTERN = re.compile(r"^\W+|(?<=\w)\W+$")

Table = Mapping[str, np.ndarray]


class Tokens(NamedTuple):
    """A tokenized batch. ``codes`` and ``previous`` are indices into the hash arrays ``words`` and ``stems``.

    The last hash is 0, the start-of-text sentinel.
    """

    words: np.ndarray
    stems: np.ndarray
    codes: np.ndarray
    previous: np.ndarray
    offsets: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split on ASCII punctuation and whitespace, strip other leading and trailing punctuation, and case-fold."""
    split = split_words(texts, LOWER_ALPHANUMERIC_TRANSLATION)
    word_hashes, stem_hashes = [], []
    for word in split.vocabulary.to_numpy(zero_copy_only=False):
        stem = word[:STEM_LETTERS]
        if not word.isascii():
            folded = word.decode(errors="replace").casefold()
            folded = (
                folded
                if folded.isalnum()
                else _OUTER_PUNCTUATION_PATTERN.sub("", folded) or folded
            )
            word = folded.encode()
            stem = folded[:STEM_LETTERS].encode()
        word_hashes.append(xxh3_64_intdigest(word))
        stem_hashes.append(xxh3_64_intdigest(stem))
    hashes = np.array([[*word_hashes, 0], [*stem_hashes, 0]], np.uint64).view(np.int64)
    return Tokens(
        *hashes,
        split.codes,
        lag_codes(split.codes, split.offsets, len(word_hashes)),
        split.offsets,
    )


def lag_codes(codes: np.ndarray, offsets: np.ndarray, start_code: int) -> np.ndarray:
    """Return the previous code for each token, or ``start_code`` for the first token of a text."""
    previous = np.roll(codes, 1)
    previous[offsets[offsets < len(codes)]] = start_code
    return previous


class ClassModels:
    """Per-class language models. Two-row arrays hold the toxic values first and the non-toxic values second.

    Looking up an unknown key returns index -1, so each such array stores the default value in its last column.
    """

    def __init__(
        self, bigrams: Table, words: Table, stems: Table, toxic_share: float
    ) -> None:
        """Build the models from shared counts. The probability mass of any pruned entries goes to the backoff.

        All tables have ``count`` and its ``toxic`` portion. ``bigrams`` also has ``previous``, ``word`` and the number
        of distinct preceding ``toxic_contexts``. ``words`` also has ``word``, ``stem`` and ``occurrences``.
        """
        self._base_share = min(max(toxic_share, 1e-6), 1 - 1e-6)
        self._stems = pd.Index(stems["stem"])
        self._words = pd.Index(words["word"])

        stem_shares = _estimate_toxic_shares(
            stems, stems["toxic"], np.full(len(self._stems), self._base_share)
        )
        counts, backoff_mass, totals = self._unconditional(stems["count"], stem_shares)
        self._stem_probabilities = (
            counts + backoff_mass * _UNSEEN_STEM_PROBABILITY
        ) / totals

        backoff_shares = np.append(stem_shares, self._base_share)[
            self._stems.get_indexer(words["stem"])
        ]
        word_shares = _estimate_toxic_shares(
            words, words["toxic"], backoff_shares, floor=self._base_share
        )
        counts, backoff_mass, totals = self._unconditional(words["count"], word_shares)
        self._word_probabilities = counts / totals
        self._word_backoff = backoff_mass * _UNSEEN_SUFFIX_PROBABILITY / totals

        context_ids, word_ids = self._words.get_indexer(
            bigrams["previous"]
        ), self._words.get_indexer(bigrams["word"])
        is_known = (context_ids >= 0) & (word_ids >= 0)
        bigrams, context_ids, word_ids = (
            {k: v[is_known] for k, v in bigrams.items()},
            context_ids[is_known],
            word_ids[is_known],
        )
        self._bigrams = pd.Index(context_ids << 32 | word_ids)
        shares = _estimate_toxic_shares(
            bigrams,
            bigrams["toxic_contexts"],
            word_shares[word_ids],
            floor=self._base_share,
        )
        self._bigram_counts = self._class_counts(bigrams["count"], shares)

        vocab_size = len(self._words) + 1
        discounted_totals = np.bincount(
            context_ids, bigrams["count"] - DISCOUNT, vocab_size
        )
        self._context_rests = np.append(words["occurrences"], 1) - discounted_totals
        class_totals = [
            np.bincount(context_ids, counts[:-1], vocab_size)
            for counts in self._bigram_counts
        ]
        self._context_totals = np.array(class_totals) + self._context_rests

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return the per-class probability of each token given the previous token."""
        word_ids = self._words.get_indexer(tokens.words)
        stem_probs = self._stem_probabilities[:, self._stems.get_indexer(tokens.stems)]
        unigram_probs = (
            self._word_probabilities[:, word_ids] + self._word_backoff * stem_probs
        )
        bigram_ids = self._bigrams.get_indexer(
            word_ids[tokens.previous] << 32 | word_ids[tokens.codes]
        )
        backoff_counts = self._context_rests[word_ids][
            tokens.previous
        ] * unigram_probs.take(tokens.codes, axis=1)
        totals = self._context_totals[:, word_ids].take(tokens.previous, axis=1)
        return (self._bigram_counts.take(bigram_ids, axis=1) + backoff_counts) / totals

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log-likelihood per word for each class, or NaN if it has no words."""
        tokens = tokenize(texts)
        text_indices = parent_indices(tokens.offsets)
        word_counts = np.diff(tokens.offsets)
        sums = np.array(
            [
                np.bincount(text_indices, log_probs, len(texts))
                for log_probs in np.log(self.probabilities(tokens))
            ]
        )
        return sums / np.where(word_counts > 0, word_counts, np.nan)

    def _class_counts(self, counts: np.ndarray, toxic_shares: np.ndarray) -> np.ndarray:
        """Return per-class discounted counts, scaled as if the whole corpus belonged to that class."""
        scales = np.array(
            [
                toxic_shares / self._base_share,
                (1 - toxic_shares) / (1 - self._base_share),
            ]
        )
        return np.pad((counts - DISCOUNT) * scales, [(0, 0), (0, 1)])

    def _unconditional(
        self, counts: np.ndarray, toxic_shares: np.ndarray
    ) -> tuple[np.ndarray, float, np.ndarray]:
        """Return the class counts, backoff mass and per-class totals for a unigram level (words or stems)."""
        class_counts = self._class_counts(counts, toxic_shares)
        backoff_mass = max(DISCOUNT * len(counts), 1.0)
        return (
            class_counts,
            backoff_mass,
            class_counts.sum(axis=1, keepdims=True) + backoff_mass,
        )


def _estimate_toxic_shares(
    table: Table, toxic_contexts: np.ndarray, backoff: np.ndarray, floor: float = 1.0
) -> np.ndarray:
    """Estimate the fraction of each n-gram's count to assign to the toxic class.

    ``toxic_contexts`` counts toxic occurrences after distinct words, so duplicate texts add no evidence. If an
    n-gram is significantly less toxic than its backoff, its share is reduced, but only down to ``floor``.
    """
    count = table["count"]
    observed = table["toxic"] / table["count"]
    smoothed = (table["toxic"] + backoff / 2) / (count + 1 / 2)
    threshold = (
        _CHANCE_ODDS_RATIO * backoff / (_CHANCE_ODDS_RATIO * backoff + 1 - backoff)
    )
    effective_count = count * np.minimum(
        toxic_contexts / np.maximum(table["toxic"], 1e-9), 1
    )
    is_more_toxic = (observed > threshold) & (
        effective_count * _bernoulli_kl_divergence(observed, threshold) >= _MIN_EVIDENCE
    )
    is_less_toxic = (observed < backoff) & (
        count * _bernoulli_kl_divergence(observed, backoff) >= _MIN_EVIDENCE
    )
    reduced = np.minimum(backoff, np.where(observed > 1 / 2, smoothed, floor))
    return np.select([is_more_toxic, is_less_toxic], [smoothed, reduced], backoff)


def _bernoulli_kl_divergence(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the KL divergence of two Bernoulli distributions: the evidence per observation that they differ."""
    observed = np.clip(observed, 1e-12, 1 - 1e-12)
    expected = np.clip(expected, 1e-12, 1 - 1e-12)
    return observed * np.log(observed / expected) + (1 - observed) * np.log(
        (1 - observed) / (1 - expected)
    )
