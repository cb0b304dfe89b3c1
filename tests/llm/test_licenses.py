import re
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cupel.llm.licenses import Rule, LicenseScanner, scan_licenses, standard_rules
from cupel.llm.queries import BASE_PHRASES, license_scan
from tests.llm.support import ASCII_LOWER, EDGE_CASE_TEXTS, documents
from tests.support import sort_rows, get_executed_plan, collect_sorted


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(standard_rules())


def labels(scanner, text):
    return [detection.rule.label for detection in scanner.scan(text.encode())[1]]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2"]),
        ("# SPDX-License-Identifier: MIT-0", ["mit-0"]),
        (" * Licensed under the Apache\n * License, Version 2.0", ["apache-2"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["gpl-3"],
        ),
        (
            "GNU Lesser General Public License as published by the Free Software Foundation; version 2.1",
            ["lgpl-2.1"],
        ),
        ("the GNU Affero General Public License v3", ["agpl-3"]),
        ("Dual: GPLv2 or the BSD 3-Clause license", ["gpl-2", "bsd-3-clause"]),
        ("CC BY-NC-SA 4.0", ["cc-by-nc-sa"]),
        ("https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa"]),
        (
            "Attribution - Pas d’Utilisation Commerciale. Tous droits réservés.",
            ["cc-by-nc", "all-rights-reserved"],
        ),
        (
            "This file is not licensed under the GPL. It is compatible with the MIT license.",
            [],
        ),
        ("Wir fahren mit License plates; submit licenses by Friday.", []),
    ],
)
def test_assigns_most_specific_license_label(scanner, text, expected):
    assert labels(scanner, text) == expected


def test_resolves_overlaps_by_priority_then_containment_then_order():
    def make_rule(label, pattern, priority=0, **options):
        return Rule(label, (pattern[0],), pattern, priority=priority, **options)

    rules = [
        make_rule("inner", "b c"),
        make_rule("outer", "a b c"),
        make_rule("twin", "a b c"),
        make_rule("crossing", "c d"),
    ]
    assert labels(LicenseScanner(rules), "a b c d, b c") == [
        "outer",
        "crossing",
        "inner",
    ]
    assert labels(LicenseScanner([*rules, make_rule("urgent", "a", 1)]), "a b c d") == [
        "urgent",
        "inner",
        "crossing",
    ]
    assert labels(
        LicenseScanner(
            [*rules, make_rule(None, "c", 1), make_rule("pin", "b c", pinned=True)]
        ),
        "a b c d",
    ) == ["pin"]


@given(data=st.data())
@settings(
    max_examples=12,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    derandomize=True,
)
@pytest.mark.parametrize("first", range(0, len(standard_rules()), 40))
def test_keyword_prefilter_has_no_false_negatives(scanner, first, data):
    for rule_index, rule in list(enumerate(standard_rules()))[first : first + 40]:
        example = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert rule_index in scanner.rules_to_try(f" {example} ")


def test_keyword_prefilter_skips_all_rules_for_unrelated_text(scanner):
    assert (
        len({rule.pattern for rule in standard_rules()}) == len(standard_rules()) > 250
    )
    assert scanner.rules_to_try(" the quick brown fox jumps over the lazy dog ") == []


def test_scan_reports_word_offsets_without_shuffle(spark):
    scanned_df = scan_licenses(
        documents(spark, [(1, "© 2020 – released under the MIT license.")])
    )
    expected = {
        "label": "mit",
        "kind": "notice",
        "start": 3,
        "end": 8,
        "confidence": 0.9,
        "pinned": False,
    }
    assert collect_sorted(scanned_df, "n_words", "licenses") == [(8, [expected])]
    assert "Exchange" not in get_executed_plan(scanned_df)


def test_finds_all_base_phrase_matches_in_edge_case_long_and_duplicate_rows(
    spark, tmp_path
):
    def brute_force(doc_id, text):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )
        phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
        matches = [
            (i, label)
            for i in range(len(words))
            for phrase, label in phrases
            if words[i : i + len(phrase)] == phrase
        ]
        starts = [i for i, _ in matches]
        matched_labels = ",".join(sorted({label for _, label in matches}))
        return (
            doc_id,
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            matched_labels,
        )

    random = Random(10)
    fragments = [
        "not ",
        "UNDER the MIT",
        " license",
        "Apache License, Version 2",
        ".0 ",
        "CC BY-NC",
        "-SA ",
        *"_é\n",
    ]
    texts = ["".join(random.choices(fragments, k=12)) for _ in range(300)] + [
        *EDGE_CASE_TEXTS,
        "cc by nc, " * 30_000,
    ]
    rows = [*enumerate(texts), (None, "cc by nc"), (None, "cc by nc")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = collect_sorted(license_scan(spark, str(tmp_path)))
    assert [row[:6] for row in result] == sort_rows(brute_force(*row) for row in rows)
    for *_, base_labels, all_labels, score in result:
        assert set(base_labels.split(",")) - {""} <= set(all_labels.split(","))
        assert 0 <= score <= 1 and bool(score) == bool(all_labels)
