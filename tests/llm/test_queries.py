"""Test the operators on full tables against reference SQL, the tokenizers library and held-out labels."""

import os
import zlib
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cupel.llm import (
    bpe,
    licenses,
    lines,
    mixing,
    queries,
    sharding,
    substrings,
    toxicity,
)
from tests.llm.support import documents
from tests.support import assert_matches_sql, make_df, collect_sorted

WITH_SQL = [
    "nearest_neighbours",
    "top_inner_products",
    "line_dedup",
    "substring_dedup",
    "near_duplicate_groups",
]
WITHOUT_SQL = [
    "bpe_round_trip",
    "shard_assignment",
    "license_scan",
    "source_mix",
    "toxicity_scores",
]

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = "row lines dropped spans place first_slot tokens draw text_hash found_doc_id _salt _0 count a.b".split()


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_shop, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "embeddings"):
        queries.read_table(spark, sample_shop, name).limit(0).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, sample_shop, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_shop),
        sample_shop,
        queries.get_reference_sql(name),
    )


@pytest.mark.parametrize("name", WITH_SQL + WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, name):
    assert collect_sorted(getattr(queries, name)(spark, empty_corpus)) == []


def test_bpe_round_trip_matches_tokenizers_library(spark, sample_shop):
    def compute_count_and_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    tokenizer = Tokenizer.from_file(queries.resolve_vocabulary_path())
    texts = collect_sorted(
        queries.read_table(spark, sample_shop, "documents"), "doc_id", "text"
    )
    assert collect_sorted(queries.bpe_round_trip(spark, sample_shop)) == [
        (doc_id, *compute_count_and_digests(text)) for doc_id, text in texts
    ]


def test_shard_assignment_reports_sizes_and_rebalances_only_to_new_shard(
    spark, sample_shop
):
    texts = dict(
        collect_sorted(
            queries.read_table(spark, sample_shop, "documents"), "doc_id", "text"
        )
    )
    for doc_id, size, crc, strategy, shard, _, rebalanced_shard in collect_sorted(
        queries.shard_assignment(spark, sample_shop)
    ):
        text = texts.pop(doc_id).encode()
        assert (
            (size, crc, strategy) == (len(text) + 1, zlib.crc32(text), "key")
            and shard < 8
            and rebalanced_shard in (shard, 8)
        )
    assert not texts


def test_toxicity_classifier_has_high_recall_and_precision_on_held_out_documents(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    outcomes = collect_sorted(
        held_out_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_shop, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_shop}/documents.parquet")
    labels = collect_sorted(
        queries.read_table(spark, sample_shop, "labels"), "doc_id", "toxic"
    )
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, toxic in labels
    ]
    make_df(spark, "doc_id long, toxic int", flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline_scores = collect_sorted(queries.toxicity_scores(spark, sample_shop))
    assert (
        collect_sorted(queries.toxicity_scores(spark, str(tmp_path))) == baseline_scores
    )


def even_mix(docs):
    return mixing.mix_to_targets(docs, {"text": mixing.MixTarget()}, tokens=lit(1))


def untrained_scores(docs):
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    )


@pytest.mark.parametrize(
    ("operator", "added"),
    [
        (lines.drop_common_lines, ["n_lines", "n_dropped", "kept_text"]),
        (
            substrings.remove_repeated_spans,
            ["n_words", "n_removed", "removed_spans", "kept_text"],
        ),
        (licenses.scan_licenses, ["n_words", "licenses"]),
        (untrained_scores, ["toxicity", "log_ratio"]),
        (
            lambda docs: bpe.encode(docs, queries.resolve_vocabulary_path()),
            ["token_ids"],
        ),
        (lambda docs: sharding.assign_shards(docs, [1, 2]), ["shard", "slot"]),
        (even_mix, ["probability", "sampled"]),
    ],
)
def test_preserves_extra_columns_and_overwrites_conflicting_output_columns(
    spark, operator, added
):
    docs = documents(spark, [(1, "some text"), (2, None)])
    conflicting_df = docs.withColumns(
        {name: lit(name) for name in [*INTERNAL_COLUMN_NAMES, *map(str.upper, added)]}
    )
    result_df = operator(conflicting_df)
    assert sorted(result_df.columns) == sorted(
        ["doc_id", "text", *INTERNAL_COLUMN_NAMES, *added]
    )
    passthrough_values = dict(
        zip(INTERNAL_COLUMN_NAMES, INTERNAL_COLUMN_NAMES, strict=True)
    )
    expected = [
        row.asDict() | passthrough_values
        for row in operator(docs).orderBy("doc_id").collect()
    ]
    assert [row.asDict() for row in result_df.orderBy("doc_id").collect()] == expected
