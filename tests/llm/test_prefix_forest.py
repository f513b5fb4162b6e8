"""Tests for LSH forest nearest neighbour search against brute force."""

import math
import tracemalloc

import numpy as np
import pytest

from spellclock.llm.prefix_forest import (
    LshForest,
    ForestConfig,
    find_nearest_neighbours,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    )


def test_meets_recall_target_across_shards_with_varying_norms_and_duplicate_vectors(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = (
        rng.standard_normal((6000, 32)) * rng.lognormal(0, 0.3, (6000, 1))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors))
    config = ForestConfig(shard_bytes=4_000_000, block_queries=50)
    result_pdf = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 50 = 0"), 20, config
    ).toPandas()

    recalls = []
    for query_id, neighbours in result_pdf.sort_values("rank").groupby("query_id"):
        assert neighbours["rank"].tolist() == list(range(1, 21))
        assert neighbours.score.to_numpy() == pytest.approx(
            vectors[neighbours.vec_id].astype(float) @ vectors[query_id], rel=1e-12
        )
        recalls.append(
            len(
                set(neighbours.vec_id) & set(brute_force.nearest(vectors, query_id, 20))
            )
            / 20
        )
    assert len(recalls) == 120 and np.mean(recalls) >= 0.9


def test_query_on_clustered_vectors_scores_few_candidates():
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.standard_normal((100, 64)), 50, axis=0
    ) + 0.2 * rng.standard_normal((5000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidates, _ = LshForest(vectors, ForestConfig()).candidates(
        vectors[0], 10, np.arange(5000) == 0
    )
    assert (
        len(candidates) < 100
        and len(set(brute_force.nearest(vectors, 0, 10)) - set(candidates)) <= 1
    )


def test_batched_queries_match_individual_queries():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 24))
    vectors[:600] = vectors[0] + 0.1 * rng.standard_normal((600, 24))
    vectors[600:1200] = vectors[600]
    query_rows = np.arange(0, 3000, 150)
    row_indices = np.arange(3000)
    forest = LshForest(vectors, ForestConfig(), ids=-row_indices)

    batch_candidates, (query_indices, rows, scores) = forest.candidates(
        vectors[query_rows], 10, row_indices == query_rows[:, None]
    )
    for query_index, query_row in enumerate(query_rows):
        single_candidates, _ = forest.candidates(
            vectors[query_row], 10, row_indices == query_row
        )
        assert (
            batch_candidates[batch_candidates // 3000 == query_index] % 3000
        ).tolist() == single_candidates.tolist()
        exact_scores = np.einsum(
            "ij,j->i", vectors[single_candidates], vectors[query_row]
        )
        top_k = np.lexsort((-single_candidates, -exact_scores))[:10]
        assert (
            rows[query_indices == query_index].tolist()
            == single_candidates[top_k].tolist()
        )
        assert (
            scores[query_indices == query_index].tolist()
            == exact_scores[top_k].tolist()
        )


def test_batched_queries_share_vector_fetches():
    fetch_sizes = []

    class SpyArray(np.ndarray):
        def take(self, indices, axis):
            fetch_sizes.append(len(indices))
            return np.asarray(self).take(indices, axis)

    vectors = np.random.default_rng(0).standard_normal((5000, 64))
    forest = LshForest(vectors.view(SpyArray), ForestConfig())
    candidates, _ = forest.candidates(vectors[:32], 10, np.eye(32, 5000, dtype=bool))
    assert 0 < sum(fetch_sizes) < len(candidates) / 10


def test_search_over_duplicates_does_not_materialize_all_tree_entries_at_once():
    vectors = np.ones((10_000, 8))
    config = ForestConfig()
    forest = LshForest(vectors, config)
    tracemalloc.start()
    try:
        candidates, _ = forest.candidates(vectors[0], 10, np.arange(10_000) == 0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(candidates) == 9999 and peak_bytes < 8 * config.trees * len(vectors)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0, 0]),
        (13, [1, None]),
        (14, [1, math.nan]),
        (15, [math.inf, 1]),
    ]
    valid_rows = [
        (1, [1, 0]),
        (3, [2, 1]),
        (2, [2, -1]),
        (2, [2, -1]),
        (4, [-1, 0]),
        (5, [1, 1, 1]),
    ]
    embeddings_df = embeddings(spark, [*valid_rows, *invalid_rows, (None, [9, 9])])
    queries_df = embeddings_df.where("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)")
    assert_same_rows(
        find_nearest_neighbours(embeddings_df, queries_df, 5),
        [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1])])
    assert (
        find_nearest_neighbours(empty_df, single_row_df).collect()
        == find_nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )
