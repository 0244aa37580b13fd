"""Test top-k search against brute force."""

import numpy as np
import pytest

from orderlake.llm.kd_tree import KdTree
from orderlake.llm.queries import nearest_embeddings
from orderlake.llm.top_k import top_k
from tests.compare import assert_rows_equal, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import run_reference_sql, table


def test_nearest_neighbors_match_reference_sql(spark, corpus):
    assert_rows_equal(
        collect_dicts(nearest_embeddings(spark, corpus)),
        run_reference_sql(corpus, "nearest_embeddings"),
    )


@pytest.mark.parametrize(("metric", "kind"), [("dot", "long"), ("euclidean", "double")])
def test_multi_round_sharded_search_with_ties_matches_brute_force(spark, metric, kind):
    vectors = np.random.default_rng(1).integers(-3, 4, (600, 3)).astype(kind)
    vectors[::3] = vectors[0]
    vectors_df = table(
        spark,
        list(enumerate(vectors.tolist())),
        f"vec_id long, embedding array<{kind}>",
    )
    sizes = {"shard_rows": 30, "block_rows": 20, "leaf_size": 4}
    actual = collect_sorted_tuples(
        top_k(
            vectors_df, vectors_df.filter("vec_id % 10 = 0"), 7, metric=metric, **sizes
        )
    )
    expected = []
    for query_id in range(0, 600, 10):
        query_vector = vectors[query_id]
        scores = (
            vectors @ query_vector
            if metric == "dot"
            else -((vectors - query_vector) ** 2).sum(axis=1)
        )
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:7], 1)
        ]
    assert actual == expected


@pytest.mark.parametrize("metric", ["dot", "euclidean"])
def test_bounding_boxes_and_score_thresholds_prune_search(metric):
    rng = np.random.default_rng(2)
    tree = KdTree.build(np.arange(4000), rng.normal(size=(4000, 3)), 16)
    queries = rng.normal(size=(50, 3))
    min_scores = np.full(50, -np.inf)
    _, scores, leaf_visits = tree.search(metric, 5, queries, min_scores)
    assert leaf_visits < 0.05 * 50 * 256
    _, bounded_scores, bounded_visits = tree.search(metric, 5, queries, scores[:, 0])
    assert (
        bounded_visits < leaf_visits
        and (bounded_scores[:, 0] == scores[:, 0]).all()
        and np.isinf(bounded_scores[:, 1:]).all()
    )


def test_skips_invalid_vectors_and_zero_pads_short_vectors(spark):
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("inf"), 0.0], [1e200]]
    rows = [(1, [1.0, 2.0]), (2, [3.0]), (2, [3.0]), (3, []), (None, [9.0])]
    rows += enumerate(invalid_vectors, 4)
    vectors_df = table(spark, rows, "vec_id long, embedding array<double>")
    actual = collect_sorted_tuples(
        top_k(vectors_df, vectors_df.filter("vec_id != 3"), 5)
    )
    assert actual == [(1, 1, 2, 3), (1, 2, 3, 0), (2, 1, 1, 3), (2, 2, 3, 0)]


def test_large_integer_scores_are_exact_and_empty_inputs_return_no_rows(spark):
    vectors_df = table(spark, [(1, [2**29 + 1])], "vec_id long, embedding array<long>")
    assert collect_sorted_tuples(top_k(vectors_df, vectors_df, skip_own=False)) == [
        (1, 1, 1, (2**29 + 1) ** 2)
    ]
    assert (
        top_k(vectors_df.limit(0), vectors_df).isEmpty()
        and top_k(vectors_df, vectors_df.limit(0)).isEmpty()
    )
