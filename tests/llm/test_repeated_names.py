"""Test that duplicate columns (e.g. after a join) pass through without affecting results. All text is synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from cupel.llm import (
    bpe,
    licenses,
    lines,
    mixing,
    near_duplicates,
    neighbours,
    sharding,
    substrings,
    top_k,
    toxicity,
)
from cupel.llm.queries import resolve_vocabulary_path
from tests.support import make_df, collect_sorted

COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars long, toxic int"
)
ROWS = [
    (1, "a b c\nunder the MIT License", "en", "web", 27, 0),
    (2, "a b c\nunder the MIT License", "de", "web", 27, 0),
    (3, "d e f", "en", None, 5, 1),
    (None, None, None, None, None, None),
]
DUPLICATE_COLUMNS = ["doc_id", "TEXT", "lang", "note", "note"]

OPERATORS = {
    "bpe": lambda docs: bpe.decode(
        bpe.encode(docs, resolve_vocabulary_path()), resolve_vocabulary_path()
    ),
    "licenses": licenses.scan_licenses,
    "lines": lambda docs: lines.drop_common_lines(docs=docs, min_documents=2),
    "mixing": lambda docs: mixing.mix_to_targets(
        docs, {"lang": mixing.MixTarget()}, tokens=length("text")
    ),
    "sharding": lambda docs: sharding.assign_shards(docs, [1, 1]),
    "substrings": lambda docs: substrings.remove_repeated_spans(docs, min_words=3),
    "toxicity": lambda docs: toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, docs)
    ),
}


def assert_duplicate_columns_pass_through(operator, docs):
    baseline_df = operator(docs)
    result_df = operator(
        docs.select("*", *(lit("mine").alias(name) for name in DUPLICATE_COLUMNS))
    )
    assert sorted(result_df.columns) == sorted(
        [*baseline_df.columns, *DUPLICATE_COLUMNS]
    )
    rows = [
        tuple(value for value in row if value != "mine") for row in result_df.collect()
    ]
    assert rows and sorted(rows, key=repr) == sorted(
        map(tuple, baseline_df.collect()), key=repr
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_resolves_duplicate_names_to_first_column(spark, name):
    assert_duplicate_columns_pass_through(
        OPERATORS[name], make_df(spark, COLUMNS, ROWS)
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_resolves_duplicate_names_to_first_column(spark, tmp_path, name):
    docs = make_df(spark, COLUMNS, ROWS)
    stage = dict(corpus_pipeline.STAGES)[name]
    for table in ("documents", "labels"):
        docs.write.parquet(f"{tmp_path}/{table}.parquet")
    assert_duplicate_columns_pass_through(
        lambda df: stage(spark, df, str(tmp_path)), docs
    )


@pytest.mark.parametrize(
    "search", [neighbours.nearest_neighbours, top_k.top_inner_products]
)
def test_search_resolves_duplicate_names_to_first_column(spark, search):
    vectors_df = make_df(
        spark, "vec_id long, embedding array<double>", [(1, [1.0]), (2, [2.0])]
    )
    ambiguous_df = vectors_df.selectExpr("*", "0 AS vec_id", "'mine' AS embedding")
    assert collect_sorted(search(ambiguous_df, ambiguous_df), "query_id", "vec_id") == [
        (1, 2),
        (2, 1),
    ]
