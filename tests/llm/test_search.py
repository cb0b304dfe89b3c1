import math
from random import Random

import numpy as np
import pytest

from cupel.llm.neighbours import compute_distance_bounds, nearest_neighbours, quantise
from cupel.llm.tiles import prepare_vectors_for_tiling
from cupel.llm.top_k import top_inner_products
from tests.support import make_df, sort_rows, get_executed_plan, collect_sorted

COLUMNS = "vec_id long, embedding array<double>, score string"
MAX_LONG = 2**63 - 1


def distance(one, other):
    sum_of_squares = 0.0
    for a, b in zip(one, other, strict=True):
        sum_of_squares += (a - b) * (a - b)
    return math.sqrt(sum_of_squares)


def negated_product(one, other):
    product = sum(
        math.floor(256 * a) * math.floor(256 * b)
        for a, b in zip(one, other, strict=True)
    )
    return -max(-MAX_LONG, min(MAX_LONG, product))


def brute_force(rows, cost, sign, k):
    vectors = {}
    for vec_id, vector, _ in rows:
        if (
            vec_id is not None
            and vector
            and all(x is not None and math.isfinite(x) for x in vector)
        ):
            vectors[vec_id] = min(
                vector, vectors.get(vec_id, vector), key=lambda v: (len(v), v)
            )
    vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if any(vector) or cost is not distance
    }
    for query_id, query in vectors.items():
        candidates = [
            item
            for item in vectors.items()
            if item[0] != query_id and len(item[1]) == len(query)
        ]
        if query_id % 5 == 0:
            hits = sorted(
                (cost(query, vector), vec_id) for vec_id, vector in candidates
            )[:k]
            yield from (
                (query_id, rank, vec_id, sign * score)
                for rank, (score, vec_id) in enumerate(hits, 1)
            )


@pytest.mark.parametrize(
    "block_components", [10**6, 80], ids=["one block", "deep tree"]
)
@pytest.mark.parametrize(
    ("search", "cost", "sign"),
    [(nearest_neighbours, distance, 1), (top_inner_products, negated_product, -1)],
)
def test_matches_brute_force_on_ties_duplicates_and_edge_case_vectors(
    spark, search, cost, sign, block_components
):
    random = Random(7)
    vectors = [
        [random.gauss(0, 1) * 10 ** random.randint(-3, 1) for _ in range(6)]
        for _ in range(120)
    ]
    vectors += [[float(random.randint(-1, 1)) for _ in range(6)] for _ in range(60)] + [
        [0.5] * 6
    ] * 70
    random.shuffle(vectors)
    edge_cases = [None, [], [1.0, None] * 3, [1.0], [2.0], [1.0] * 2]
    edge_cases += [[value] * 6 for value in (0.0, math.nan, math.inf, 1e15, -1e30)]
    rows = [
        *enumerate(vectors, -20),
        *((1000 + 5 * i, vector) for i, vector in enumerate(edge_cases)),
    ]
    rows = [
        (*row, "mine") for row in [*rows, rows[0], (-15, [-9.0] * 6), (None, [0.5] * 6)]
    ]
    corpus_df = make_df(spark, COLUMNS, rows)
    result_df = search(
        corpus_df.filter("vec_id % 5 = 0"),
        corpus_df,
        4,
        block_components=block_components,
    )
    assert collect_sorted(result_df) == sort_rows(brute_force(rows, cost, sign, 4))
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, search, size):
    corpus_df = make_df(
        spark, COLUMNS, [(vec_id, [1.0, 2.0], None) for vec_id in range(size)]
    )
    result_df = search(corpus_df.filter("vec_id = 0"), corpus_df, 10)
    assert collect_sorted(result_df, "rank", "vec_id") == [
        (i, i) for i in range(1, size)
    ]


@pytest.mark.parametrize("length", [64, 2000])
def test_quantised_distance_bounds_are_valid_and_tight(length):
    matrix = np.random.default_rng(8).normal(size=(1010, length))
    queries, corpus = matrix[:10], matrix[10:]
    assert quantise(corpus).codes.dtype == np.int8
    lower, upper = compute_distance_bounds(quantise(queries), quantise(corpus))
    exact = np.array([np.linalg.norm(corpus - query, axis=1) for query in queries])
    assert (lower <= exact).all() and (exact <= upper).all()
    assert ((upper - lower) / exact).max() < 0.05


def test_deduplicates_hot_key_to_shortest_then_smallest_finite_vector_before_tiling(
    spark, at_scale
):
    invalid_rows = [
        (7, vector)
        for vector in ([], None, [None], [float("nan")], [float("-inf"), 0.0])
    ]
    hot_key_rows = [(7, [float(i % 50), 1.0]) for i in range(3000)] + [
        (7, [-1.0, 0.0, 0.0])
    ]
    other_rows = [(8, [0.0, 2.0]), (9, [9.0, 9.0])]
    vectors_df = make_df(
        spark,
        "vec_id long, embedding array<double>",
        invalid_rows + hot_key_rows + other_rows,
    )
    assert collect_sorted(prepare_vectors_for_tiling(vectors_df)) == [
        (7, [0.0, 1.0]),
        *other_rows,
    ]
    assert collect_sorted(
        nearest_neighbours(vectors_df.filter("vec_id = 8"), vectors_df, k=1)
    ) == [(8, 1, 7, 1.0)]
