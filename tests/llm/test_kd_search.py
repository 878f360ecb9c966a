import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.similarity import kd_tree
from riskloom.llm.similarity.kd_search import top_inner_products
from riskloom.llm.similarity.kd_tree import NO_FLOOR, KdTree
from riskloom.operators.rows import small_frame
from tests.llm.corpus import sort_rows, collect_sorted_tuples

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_vectors_df(spark, rows):
    conflicting_columns = {
        name: F.lit("extra") for name in ("vector", "shard", "score", "floor")
    }
    return small_frame(spark, rows, "vec_id long, embedding array<double>").withColumns(
        conflicting_columns
    )


def brute_force_top_k(query, query_id, candidates, k):
    exact_scores = [
        (vec_id, sum(a * b for a, b in zip(query, vector, strict=False)))
        for vec_id, vector in candidates
    ]
    clamped_scores = [
        (vec_id, min(max(score, -(2**63)), 2**63 - 1)) for vec_id, score in exact_scores
    ]
    return sorted(
        (hit for hit in clamped_scores if hit[0] != query_id),
        key=lambda hit: (-hit[1], hit[0]),
    )[:k]


def run_tree_search(
    tree: KdTree, queries: np.ndarray, query_ids: np.ndarray, min_scores: list[int]
) -> list[list[tuple]]:
    query_indices, ids, scores = tree.search(
        queries, query_ids, np.array(min_scores), k=10
    )
    return [
        list(zip(ids[query_indices == i], scores[query_indices == i], strict=True))
        for i in range(len(queries))
    ]


@pytest.mark.parametrize(
    ("width", "spread"),
    [(2, 1000), (3, 2), (40, 100), (3, 2**26), (3, 2**30), (3, 2**63)],
    ids=[
        "prunable",
        "ties",
        "wide",
        "at the limit of doubles",
        "beyond doubles",
        "beyond 64 bits",
    ],
)
def test_tree_search_matches_brute_force_with_and_without_min_score(width, spread):
    rng = np.random.default_rng(width)
    ids = rng.permutation(600)
    points = rng.integers(-spread, spread, (600, width))
    tree = KdTree(ids, points, leaf_size=4)
    candidates = list(zip(ids.tolist(), points.tolist(), strict=True))
    expected = [
        brute_force_top_k(query, query_id, candidates, 10)
        for query_id, query in candidates[:25]
    ]
    assert run_tree_search(tree, points[:25], ids[:25], [NO_FLOOR] * 25) == expected
    expected_filtered = [
        [hit for hit in hits if hit[1] >= hits[3][1]] for hits in expected
    ]
    assert (
        run_tree_search(tree, points[:25], ids[:25], [hits[3][1] for hits in expected])
        == expected_filtered
    )


def test_bounding_boxes_prune_most_comparisons_in_low_dimensions(monkeypatch):
    ids = np.arange(20_000)
    points = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    original_products = kd_tree._products
    comparison_counts = []

    def products_spy(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        comparison_counts.append(len(queries) * len(candidates))
        return original_products(queries, candidates)

    monkeypatch.setattr(kd_tree, "_products", products_spy)
    run_tree_search(
        KdTree(ids, points, leaf_size=64), points[:100], ids[:100], [NO_FLOOR] * 100
    )
    assert sum(comparison_counts) < 100 * len(points) / 10


def test_sharded_search_matches_brute_force_with_many_duplicate_vectors(
    spark, small_batches
):
    rng = np.random.default_rng(1)
    valid_rows = [
        (n, [0.9, 0.9, -0.5] if n % 3 == 0 else rng.normal(size=3).tolist())
        for n in range(-20, 400)
    ]
    valid_rows += [
        (500, []),
        (510, [2.0]),
        (520, [0.1, 0.1, 0.1, 7.0]),
        (530, [-0.0001, 0.0, 0.0]),
    ]
    valid_rows += [(540, [1e7, 0.0, -1e7]), (550, [1e7, 1.0, -1e7]), (560, [-1e15])]
    invalid_rows = [
        (600, None),
        (610, [1.0, None]),
        (620, [math.nan]),
        (630, [math.inf]),
        (None, [9.0]),
    ]
    vectors_df = make_vectors_df(spark, [*valid_rows, *valid_rows[:30], *invalid_rows])
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), k=10, shard_values=100
    )
    quantized_vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    expected = [
        (query_id, rank, *hit)
        for query_id, query in quantized_vectors
        if query_id % 10 == 0
        for rank, hit in enumerate(
            brute_force_top_k(query, query_id, quantized_vectors, 10), 1
        )
    ]
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == sort_rows(expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, [1.0]), (2, [-0.5])], [(1, 1, 2, -1024 * 512), (2, 1, 1, -1024 * 512)]),
    ],
    ids=["empty", "two rows"],
)
def test_handles_fewer_than_k_candidates(spark, rows, expected):
    assert (
        collect_sorted_tuples(
            top_inner_products(
                make_vectors_df(spark, rows), make_vectors_df(spark, rows)
            ),
            *RESULT_COLUMNS,
        )
        == expected
    )
