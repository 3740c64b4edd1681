"""Tests for k-d tree vector search against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest

from docketry.llm.kd_tree import NO_SCORE, Euclidean, InnerProduct, KdTree
from docketry.llm.vector_search import quantize, search_top_k
from docketry.runtime import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import collect_rows

SCORE_FUNCTIONS = {
    InnerProduct: lambda a, b: a * b,
    Euclidean: lambda a, b: -((a - b) ** 2),
}
INVALID_VECTOR_ROWS = [
    (-1, None),
    (-2, [1, None]),
    (-3, [math.nan]),
    (-4, [-math.inf, 1]),
    (None, [9, 9]),
]


def create_quantized_df(spark, rows):
    df = create_small_df(spark, rows, "vec_id bigint, embedding array<float>")
    return quantize(with_conflicting_columns(df), 4)


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
def test_search_matches_brute_force_with_ties_and_edge_case_vectors(spark, metric):
    rng = random.Random(0)
    rows = [(n, [rng.randrange(-12, 12) / 8 for _ in range(3)]) for n in range(1200)]
    rows += [(n, [1, 1, -1]) for n in range(1200, 1800)]
    rows += [(1800, []), (1810, [0.5])]
    rows += [(1820, [0, 0, 0, 2.0**27, 0.25]), (1821, [1, 0, 0, 2.0**26, 1])]
    vectors_df = create_quantized_df(spark, [*rows, rows[0], *INVALID_VECTOR_ROWS])
    top_k_df = search_top_k(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, metric, 700, block_rows=50
    )

    quantized = {
        n: [math.floor(4 * x) for x in [*vector, 0, 0, 0, 0, 0][:5]]
        for n, vector in rows
    }
    expected = []
    for query_id in range(0, 1830, 10):
        candidate_ids = quantized.keys() - {query_id}
        ranked = sorted(
            (-sum(map(SCORE_FUNCTIONS[metric], quantized[query_id], quantized[n])), n)
            for n in candidate_ids
        )
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:5], start=1)
        ]
    assert sorted(collect_rows(top_k_df)) == expected


@pytest.mark.parametrize("n_vectors", [0, 1, 3])
def test_search_returns_all_candidates_when_fewer_than_k(spark, n_vectors):
    vectors_df = create_quantized_df(spark, [(n, [-1.0 * n]) for n in range(n_vectors)])
    assert search_top_k(
        vectors_df, vectors_df, 5, shard_rows=1
    ).count() == n_vectors * (n_vectors - 1)


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
def test_bounding_boxes_and_score_lower_bound_prune_comparisons(metric):
    points = np.random.default_rng(0).integers(-999, 999, (20_000, 3)).astype(float)
    tree = KdTree(np.arange(20_000), points, leaf_size=16)
    query_ids = np.arange(20)
    cold_start = tree.search(query_ids, points[:20], np.full(20, NO_SCORE), 5, metric)
    warm_start = tree.search(
        query_ids, points[:20], cold_start.scores[:, -1], 5, metric
    )
    assert (warm_start.ids == cold_start.ids).all()
    assert warm_start.n_compared < cold_start.n_compared < 0.1 * 20 * 20_000
