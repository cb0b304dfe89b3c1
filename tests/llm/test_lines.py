import string
from collections import defaultdict
from random import Random

import pytest

from cupel.llm.lines import drop_common_lines
from tests.llm.support import ASCII_LOWER, EDGE_CASE_TEXTS, documents
from tests.support import (
    LARGE_SCALE_CONF,
    sort_rows,
    get_executed_plan,
    collect_sorted,
    settings,
)


def brute_force(rows, min_documents):
    def normalize(line):
        return line.strip(string.whitespace).translate(ASCII_LOWER)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if not normalize(line)
            or len(doc_ids_by_line[normalize(line)]) < min_documents
        ]
        yield doc_id, text, len(lines), len(lines) - len(kept_lines), "\n".join(
            kept_lines
        )


def test_drops_all_occurrences_of_common_lines_ignoring_ascii_case_and_padding(spark):
    rows = [
        (1, "Menu\nfirst\n\nMENU"),
        (2, "\tmenu \r\nÉté\n\n"),
        (3, "été\nmenu"),
        (4, "été\nown\nown\nown"),
    ]
    assert collect_sorted(
        drop_common_lines(documents(spark, rows), min_documents=3).drop("text")
    ) == [
        (1, 4, 2, "first\n"),
        (2, 4, 1, "Été\n\n"),
        (3, 2, 1, "été"),
        (4, 4, 0, "été\nown\nown\nown"),
    ]


@pytest.mark.parametrize(
    "configuration", [{}, LARGE_SCALE_CONF], ids=["broadcast", "shuffled"]
)
def test_matches_brute_force_on_edge_case_long_and_duplicate_rows(spark, configuration):
    random = Random(1)
    line_pool = [
        "a",
        "A ",
        "b",
        "É",
        "é",
        "",
        " ",
        "\xa0",
        "İ",
        "c\r",
        *map(str, range(40)),
    ]
    rows = [
        (doc_id, "\n".join(random.choices(line_pool, k=random.randrange(9))))
        for doc_id in range(60)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 100), (200, "\n".join(["a", "mine"] * 50_000))]
    rows += (
        [(300, "twice")] * 5
        + [(300, "twice\na")]
        + [(None, f"nameless\na\n{i}") for i in range(5)]
    )
    with settings(spark, configuration):
        cleaned_df = drop_common_lines(documents(spark, rows), min_documents=4)
        assert collect_sorted(cleaned_df) == sort_rows(brute_force(rows, 4))
    assert "Python" not in get_executed_plan(
        cleaned_df
    ) and "Arrow" not in get_executed_plan(cleaned_df)


def test_keeps_lines_shorter_than_min_length(spark):
    docs = documents(spark, [(1, "}\nfooter"), (2, "}\nfooter")])
    assert collect_sorted(
        drop_common_lines(docs, min_documents=2, min_length=2), "kept_text"
    ) == [("}",), ("}",)]
