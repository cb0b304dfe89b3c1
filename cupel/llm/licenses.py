"""Detect license statements with ordered signature rules, in a single scan with no shuffle.

Text is normalised to a sequence of words, so matching ignores case, punctuation, comment markers and line breaks. A
single Aho-Corasick pass finds the keywords, and only rules whose keywords are all present are evaluated. Overlapping
detections are resolved by priority and containment.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import yaml
from pyspark.sql import DataFrame

from cupel.errors import ConfigError
from cupel.llm.documents import allows_repeated_names
from cupel.llm.tasks import broadcast, with_computed_columns
from cupel.llm.words import LOWER_ALPHANUMERIC_TRANSLATION

_RULES_FILE = Path(__file__).with_name("license_rules.yaml")
_DETECTION_SCHEMA = "struct<label:string,kind:string,start:long,end:long,confidence:double,pinned:boolean>"


@dataclass(frozen=True)
class Rule:
    """A regex rule that matches whole lowercase words separated by single spaces.

    The rule is evaluated only if each of its ``keywords`` is a prefix of a word in the text. A rule without a
    ``label`` is never reported and only suppresses others. A ``pinned`` rule neither suppresses nor is suppressed.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    kind: str = "notice"
    priority: int = 0
    confidence: float = 0.9
    pinned: bool = False


class Detection(NamedTuple):
    """A rule match spanning word offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    rule: Rule
    start: int
    end: int


@allows_repeated_names
def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    *,
    pinned: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the detections in the full ``text`` ordered by position.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each detection has a ``label``,
    its rule's ``kind`` and ``confidence``, and the word offsets ``start`` and ``end`` (exclusive). It is suppressed
    if it overlaps a higher-priority detection or is contained in one of equal priority; for identical spans, the
    earlier rule takes precedence. ``rules`` defaults to :func:`standard_rules`. ``pinned`` maps phrases to labels
    that are reported at every occurrence and never suppressed.

    Each row is scanned independently, regardless of its id, in time linear in its length. Null or empty text has no
    words and no detections.
    """
    pinned_rules = [
        _build_pinned_rule(phrase, label) for phrase, label in (pinned or {}).items()
    ]
    rules = [*pinned_rules, *(standard_rules() if rules is None else rules)]
    if not rules or not all(rule.keywords for rule in rules):
        raise ConfigError(
            "A scan needs rules, and each rule or pinned phrase at least one word"
        )
    scanner = broadcast(docs.sparkSession, LicenseScanner(rules))

    def scan_batch(texts: pa.Array) -> list:
        results = [
            scanner.value.scan(text or b"")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        detections = [
            [
                (rule.label, rule.kind, start, end, rule.confidence, rule.pinned)
                for rule, start, end in matches
            ]
            for _, matches in results
        ]
        return [[n_words for n_words, _ in results], detections]

    return with_computed_columns(
        docs, ["text"], scan_batch, f"n_words long, licenses array<{_DETECTION_SCHEMA}>"
    )


@cache
def standard_rules() -> tuple[Rule, ...]:
    """Load the rules from ``license_rules.yaml`` in file order."""
    config = yaml.safe_load(_RULES_FILE.read_text(encoding="utf-8"))

    def expand_shorthands(pattern: str) -> str:
        return re.sub(
            r"<(\w+)>",
            lambda match: f"(?:{expand_shorthands(config['shorthands'][match[1]])})",
            pattern,
        )

    return tuple(
        Rule(
            label,
            tuple(keywords.split()),
            expand_shorthands(pattern),
            tier["kind"],
            tier["priority"],
            tier["confidence"],
        )
        for tier in config["tiers"]
        for label, keywords, pattern in tier["rules"]
    )


class LicenseScanner:
    """Match text against a compiled list of license rules."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = list(rules)
        # Capture inside a lookahead so that matches of the same rule can overlap.
        self._patterns = [re.compile(f" (?=({rule.pattern}) )") for rule in rules]
        self._gated_by = defaultdict(list)
        self._keywords = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            self._gated_by[rule.keywords[0]].append(rule_index)
            for keyword in rule.keywords:
                self._keywords.add_word(f" {keyword}", keyword)
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the text's word count and its labelled detections, ordered by position."""
        words = text.translate(LOWER_ALPHANUMERIC_TRANSLATION).split()
        normalised_text = b" ".join([b"", *words, b""]).decode(errors="replace")
        detections = [
            d
            for index in self.rules_to_try(normalised_text)
            for d in self._matches(index, normalised_text)
        ]
        retained = [d for d in detections if d.rule.pinned]
        retained += _suppress_detections(
            [d for d in detections if not d.rule.pinned], len(words)
        )
        return len(words), sorted(
            (d for d in retained if d.rule.label), key=lambda d: (d.start, d.end)
        )

    def rules_to_try(self, normalised_text: str) -> list[int]:
        """Return the indices of the rules whose keywords all occur after a space in ``normalised_text``."""
        matched_keywords = {
            keyword for _, keyword in self._keywords.iter(normalised_text)
        }
        candidates = (
            index
            for keyword in matched_keywords
            for index in self._gated_by.get(keyword, ())
        )
        return sorted(
            index
            for index in candidates
            if matched_keywords.issuperset(self._rules[index].keywords)
        )

    def _matches(self, rule_index: int, normalised_text: str) -> Iterator[Detection]:
        char_offset = word_offset = 0
        for match in self._patterns[rule_index].finditer(normalised_text):
            word_offset = word_offset + normalised_text.count(
                " ", char_offset, match.start()
            )
            char_offset = match.start()
            yield Detection(
                self._rules[rule_index],
                word_offset,
                word_offset + match[1].count(" ") + 1,
            )


def _suppress_detections(
    detections: list[Detection], n_words: int
) -> Iterator[Detection]:
    """Yield the detections that remain after resolving overlaps. The input must be in rule order."""
    is_covered = bytearray(n_words)
    sorted_detections = sorted(
        detections, key=lambda d: (-d.rule.priority, d.start, -d.end)
    )
    for _, priority_group in groupby(sorted_detections, lambda d: d.rule.priority):
        max_end = 0
        for detection in [
            d for d in priority_group if not any(is_covered[d.start : d.end])
        ]:
            if detection.end > max_end:
                max_end = detection.end
                is_covered[detection.start : max_end] = b"\x01" * (
                    max_end - detection.start
                )
                yield detection


def _build_pinned_rule(phrase: str, label: str) -> Rule:
    words = [
        word.decode()
        for word in phrase.encode().translate(LOWER_ALPHANUMERIC_TRANSLATION).split()
    ]
    return Rule(label, tuple(words), " ".join(words), kind="phrase", pinned=True)
