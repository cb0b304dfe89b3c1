from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from cupel.llm import substrings
from cupel.llm.substrings import remove_repeated_spans
from cupel.llm.suffix_automaton import SuffixAutomaton
from cupel.llm.words import run_hashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    split_words,
)
from tests.support import LARGE_SCALE_CONF, sort_rows, collect_sorted, settings

PASSAGES = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


def brute_force(rows, min_words):
    def sort_key(row):
        return row[0], xxh64_intdigest((row[1] or "").encode(), seed=42) ^ 1 << 63

    seen, removed_by_row = set(), {}
    for row in sorted({row for row in rows if row[0] is not None}, key=sort_key):
        words, removed_by_row[row] = split_words(row[1]), set()
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            if window in seen:
                removed_by_row[row].update(range(start, start + min_words))
            seen.add(window)
    for row in rows:
        words, removed_indices = split_words(row[1]), removed_by_row.get(row, ())
        yield row[0], len(words), len(removed_indices), [
            word for index, word in enumerate(words) if index not in removed_indices
        ]


def assert_equals_brute_force(spark, rows, min_words, **options):
    deduplicated_df = remove_repeated_spans(
        documents(spark, rows), min_words=min_words, **options
    )
    actual = [
        (*row[:3], split_words(row[3]))
        for row in collect_sorted(
            deduplicated_df, "doc_id", "n_words", "n_removed", "kept_text"
        )
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, min_words))


@given(st.lists(PASSAGES, max_size=4), PASSAGES)
def test_matching_statistics_equal_brute_force(passages, query_words):
    def longest_suffix_match(words, indexed_passages):
        text = b"".join(words)
        haystack = b"|".join(map(b"".join, indexed_passages))
        return max(
            len(text) - start
            for start in range(len(text) + 1)
            if text[start:] in haystack
        )

    automaton = SuffixAutomaton()
    for index, words in enumerate(passages):
        ends = range(1, len(words) + 1)
        assert automaton.add(words) == [
            longest_suffix_match(words[:end], [*passages[:index], words[: end - 1]])
            for end in ends
        ]
    assert automaton.match(query_words) == [
        longest_suffix_match(query_words[:end], passages)
        for end in range(1, len(query_words) + 1)
    ]


def test_keeps_first_occurrence_and_preserves_surrounding_whitespace(spark):
    rows = [
        (2, "so\tit is\nsaid  here,\n\nend it is said"),
        (1, "it is said"),
        (3, "It is said x x x x"),
    ]
    deduplicated_df = remove_repeated_spans(documents(spark, rows), min_words=3)
    assert collect_sorted(deduplicated_df, "doc_id", "kept_text", "removed_spans") == [
        (1, "it is said", []),
        (2, "so\there,\n\nend ", [{"start": 1, "end": 4}, {"start": 6, "end": 9}]),
        (3, "It is said x ", [{"start": 4, "end": 7}]),
    ]


@pytest.mark.parametrize(
    ("configuration", "options"),
    [({}, {}), (LARGE_SCALE_CONF, {"broadcast_bytes": 0, "shard_words": 12_000})],
    ids=["broadcast", "shuffled"],
)
def test_matches_brute_force_on_repeated_passages_near_duplicates_and_edge_cases(
    spark, configuration, options
):
    rng = Random(2)
    hot_passage = prose(rng, 25)
    original = prose(rng, 400)
    long_passage = prose(rng, 20_000)
    texts = [
        [*prose(rng, rng.randrange(4)), *hot_passage, *prose(rng, 2)]
        for _ in range(1500)
    ]
    texts += [replace_random_words(rng, original, 0.03) for _ in range(20)] + [
        prose(rng, 300, vocabulary=2) for _ in range(20)
    ]
    texts += [
        long_passage,
        [*prose(rng, 200_000), *long_passage],
        hot_passage[:19],
        hot_passage[:20],
    ]
    rng.shuffle(texts)
    rows = list(enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS], -5))
    duplicate_text = " ".join(prose(rng, 30))
    rows += (
        [(9000, duplicate_text)] * 3
        + [(9001, f"{duplicate_text}! {index}") for index in range(3)]
        + [(None, duplicate_text)] * 2
    )
    with settings(spark, configuration):
        assert_equals_brute_force(spark, rows, 20, **options)


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        substrings, "run_hashes", lambda hashes, width: run_hashes(hashes, width) % 97
    )
    rng = Random(3)
    assert_equals_brute_force(
        spark,
        [(doc_id, " ".join(prose(rng, 25, vocabulary=3))) for doc_id in range(8)],
        5,
    )
