from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cupel import ConfigError
from cupel.llm.linking import find_spanning_edges
from cupel.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from cupel.llm.signatures import MinHash
from tests.llm.support import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    split_words,
)
from tests.support import LARGE_SCALE_CONF, make_df, sort_rows, collect_sorted, settings


def shingles(text, width):
    words = split_words((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def connected_components(nodes, edges):
    def find_root(node):
        return node if parents[node] == node else find_root(parents[node])

    parents = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def brute_force(rows, width):
    doc_shingles = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in doc_shingles
            if shingle_set and doc_id is not None
        ],
        2,
    )
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = connected_components([doc_id for doc_id, _ in rows], edges)
    return sort_rows(
        (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    )


@pytest.mark.parametrize(
    ("width", "configuration", "block_rows"),
    [(5, {}, 2048), (2, LARGE_SCALE_CONF, 8)],
    ids=["one block", "many blocks"],
)
def test_matches_brute_force_on_chains_clusters_and_edge_case_rows(
    spark, width, configuration, block_rows
):
    random = Random(4)
    cluster_doc = prose(random, 150)
    long_doc = prose(random, 200_000)
    chain_doc = prose(random, 400)
    texts = [
        replace_random_words(random, cluster_doc, random.random() * 0.2 / width)
        for _ in range(90)
    ]
    texts += [chain_doc[start : start + 100] for start in range(0, 300, 10)]
    texts += [
        long_doc,
        replace_random_words(random, long_doc, 0.01),
        *(prose(random, 30) for _ in range(30)),
    ]
    random.shuffle(texts)
    rows = list(
        enumerate(
            [
                *map(" ".join, texts),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "ONE",
                "one two",
                "é",
                "É",
                "a " * 9,
            ],
            -3,
        )
    )
    rows += [rows[0], (None, "one"), (None, "one"), (900, "one"), (900, "one two")]
    with settings(spark, configuration):
        groups_df = group_near_duplicates(
            documents(spark, rows), MinHash(shingle_words=width), block_rows=block_rows
        )
        assert collect_sorted(groups_df) == brute_force(rows, width)


def test_deduplicates_pairs_at_threshold_and_identical_rows(spark):
    rows = [
        *enumerate(["a b c d e", "A b c d", "p q r s", "p q r", "same", None, None], 1),
        (5, "same"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows).withColumn("dropped", lit("mine")),
        MinHash(shingle_words=1),
    )
    assert collect_sorted(deduplicated_df, "doc_id", "dropped") == [
        (doc_id, "mine") for doc_id in (1, 3, 4, 5, 6, 7)
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 50, 80, 100])
def test_jaccard_estimates_are_corrected_for_hash_collisions(bits, shared):
    def make_text_pair(pair_id):
        words = [f"{pair_id}-{i}" for i in range(100)]
        return " ".join(words[: (100 + shared) // 2]), " ".join(
            words[(100 - shared) // 2 :]
        )

    minhash = MinHash(shingle_words=1, bits=bits)
    signatures = minhash.sketch(
        pa.array([text for pair_id in range(200) for text in make_text_pair(pair_id)])
    )[2]
    assert len(signatures[0].as_py()) == 32 * bits
    estimate_jaccard = minhash.estimator(signatures)
    estimates = [
        estimate_jaccard(row, np.array([row + 1]))[0] for row in range(0, 400, 2)
    ]
    assert np.mean(estimates) == pytest.approx(shared / 100, abs=0.015)


def test_large_near_duplicate_group_stays_connected_with_linear_comparison_count(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(tile):
        values = tile["value"].to_numpy()

        def find_similar(row, candidates):
            comparisons.add(len(candidates))
            return candidates[abs(values[candidates] - values[row]) <= 1]

        return find_similar

    values = [0] * 4000 + [1, 2, 3, 10, 11, 20]
    rows = [
        (7, member_id, 100, 1 / 40, value) for member_id, value in enumerate(values)
    ]
    members_df = make_df(
        spark, "group long, id long, blocks int, load double, value int", rows
    )
    edges = collect_sorted(find_spanning_edges(members_df, make_matcher))
    assert list(connected_components(range(len(values)), edges).values()) == [
        0
    ] * 4003 + [4003, 4003, 4005]
    assert comparisons.value < 60 * len(values) and len(edges) < 3 * len(values)


def test_rejects_lsh_bands_with_high_false_negative_rate(spark):
    assert MinHash().miss_probability < 1e-5
    with pytest.raises(ConfigError, match="too many rows"):
        group_near_duplicates(documents(spark, []), MinHash(threshold=0.5))
