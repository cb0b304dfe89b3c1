from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from cupel import ConfigError
from cupel.llm.mixing import (
    MixTarget,
    mix_to_targets,
    classify_topic_by_markers,
    word_count,
)
from tests.llm.support import documents
from tests.support import (
    LARGE_SCALE_CONF,
    make_df,
    get_executed_plan,
    collect_sorted,
    settings,
)

COLUMNS = "doc_id long, text string, source string, lang string, topic string, size int"


def mix(spark, rows, targets, **options):
    return mix_to_targets(
        make_df(spark, COLUMNS, rows), targets, tokens=col("size"), **options
    )


@pytest.mark.parametrize(
    ("configuration", "cells_per_task"),
    [({}, 100), (LARGE_SCALE_CONF, 1)],
    ids=["one task", "shuffled"],
)
def test_meets_marginal_targets_with_correlated_dimensions(
    spark, monkeypatch, configuration, cells_per_task
):
    monkeypatch.setattr("cupel.llm.mixing.CELLS_PER_TASK", cells_per_task)
    random, rows = Random(9), []
    for doc_id in range(30_000):
        source = random.choices(["web", "books", None], [6, 3, 1])[0]
        lang = random.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (doc_id, None, source, lang, random.choice("xxy"), random.randrange(100))
        )
    topic_target = MixTarget({"x": 0.25, "y": 0.25, "absent": 0.5})
    targets = {
        "source": MixTarget(exponent=0),
        "lang": MixTarget({"en": 0.4}),
        "topic": topic_target,
    }
    with settings(spark, configuration):
        mixed_df = mix(spark, rows, targets, budget=0.15)
        result = mixed_df.collect()
    assert "Python" not in get_executed_plan(
        mixed_df
    ) and "Arrow" not in get_executed_plan(mixed_df)

    token_budget = 0.15 * sum(row[-1] for row in rows)
    expected_shares = Counter()
    sampled_shares = Counter()
    for row in result:
        for value in (row.source, row.lang, row.topic):
            expected_shares[value] += row.size * row.probability / token_budget
            sampled_shares[value] += row.size * row.sampled / token_budget
    target_shares = {
        "web": 1 / 3,
        "books": 1 / 3,
        None: 1 / 3,
        "en": 0.4,
        "de": 0.6,
        "x": 0.5,
        "y": 0.5,
    }
    assert len(result) == len(rows)
    assert expected_shares == pytest.approx(target_shares, abs=0.002)
    assert sampled_shares == pytest.approx(target_shares, abs=0.03)


def test_exponent_smooths_source_shares_and_edge_case_rows_use_cell_probability(spark):
    rows = [
        (1, "x", "big", None, None, 450),
        (1, "x", "big", None, None, 450),
        (2, None, "small", None, None, 100),
    ]
    rows += [
        (None, "y", "small", None, None, None),
        (3, "", "big", None, None, -5),
        (4, "", "empty", None, None, 0),
    ]
    mixed_df = mix(spark, rows, {"source": MixTarget(exponent=0.5)}, budget=0.36)
    assert dict(collect_sorted(mixed_df, "doc_id", "probability")) == pytest.approx(
        {1: 0.3, 2: 0.9, None: 0.9, 3: 0.3, 4: 0.36}
    )
    assert mixed_df.distinct().count() == 5


def test_treats_non_finite_token_counts_as_zero(spark):
    rows = [
        (1, "900", "big"),
        (2, "100", "small"),
        (3, "NaN", "big"),
        (4, "Infinity", "small"),
    ]
    docs = make_df(spark, "doc_id long, text string, source string", rows)
    mixed_df = mix_to_targets(
        docs,
        {"source": MixTarget(exponent=0.5)},
        tokens=col("text").cast("double"),
        budget=0.36,
    )
    assert dict(collect_sorted(mixed_df, "doc_id", "probability")) == pytest.approx(
        {1: 0.3, 2: 0.9, 3: 0.3, 4: 0.9}
    )


def test_warns_and_samples_entire_source_with_too_few_tokens(spark):
    rows = [
        (1, "", "big", None, None, 990),
        (2, "", "small", None, None, 10),
        (3, "", "banned", None, None, 1000),
    ]
    with pytest.warns(UserWarning, match="cannot meet these targets"):
        mixed_df = mix(
            spark, rows, {"source": MixTarget({"banned": 0}, exponent=0)}, budget=0.495
        )
    assert dict(collect_sorted(mixed_df, "doc_id", "probability")) == pytest.approx(
        {1: 0.5, 2: 1, 3: 0}
    )
    assert collect_sorted(mixed_df.filter("doc_id > 1"), "doc_id", "sampled") == [
        (2, True),
        (3, False),
    ]


def test_derives_word_count_and_topic_from_text(spark):
    docs = documents(
        spark, enumerate([None, " ", "a\xa0b\vc = d | e", "x = 1 " * 100_000])
    )
    topic = classify_topic_by_markers(
        col("text"), {"table": ["|"], "code": ["{", "="]}, "prose"
    )
    result_df = docs.select("doc_id", word_count(col("text")), topic)
    assert collect_sorted(result_df) == [
        (0, 0, "prose"),
        (1, 0, "prose"),
        (2, 6, "table"),
        (3, 300_000, "code"),
    ]


def test_rejects_shares_summing_to_more_than_one():
    with pytest.raises(ConfigError, match="add up"):
        MixTarget({"a": 0.7, "b": 0.7})
