"""Test top-k search against brute-force dot products of all queries with all vectors."""

import numpy as np
import pytest

from lakesync.llm.impact_index import ImpactShard
from lakesync.llm.impact_search import (
    build_impact_index,
    quantize_embeddings,
    search_top_k,
)
from tests.support import assert_same_rows

EMBEDDINGS = "vec_id long, embedding array<double>, score string"


@pytest.mark.parametrize("magnitude", [0, 1, 30, 5_000, 10**8])
def test_shard_returns_exact_top_k_and_breaks_ties_by_lowest_id(magnitude):
    vectors = np.random.default_rng(magnitude).integers(
        -magnitude, magnitude + 1, size=(600, 12)
    )
    vectors[300:450], vectors[3] = vectors[0], 0
    scores = vectors[:30] @ vectors.T
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :7]
    actual = [
        hit
        for hits in ImpactShard.build(np.arange(600), vectors).search(vectors[:30], 7)
        for hit in zip(*hits)
    ]
    assert_same_rows(
        actual,
        [
            (query, row, scores[query, row])
            for query in range(30)
            for row in top_k[query]
        ],
    )


def test_queries_terminate_early_and_rescore_few_candidates():
    vectors = np.floor(8 * np.random.default_rng(0).laplace(size=(2_000, 64))).astype(
        np.int64
    )
    shard = ImpactShard.build(np.arange(2_000), vectors)
    assert (np.diff(np.abs(shard.impacts)) <= 0).all()
    candidate_batches = list(shard.possible_members(vectors[:50], 10))
    assert (
        len(candidate_batches) < 3
        and sum(len(rows) for _, rows in candidate_batches) < 0.06 * 50 * 2_000
    )


def test_search_returns_global_top_k_across_shards_and_query_blocks(frame):
    embeddings = np.random.default_rng(1).normal(size=(200, 6)) / 20
    vectors_df = quantize_embeddings(
        frame(
            EMBEDDINGS, *((n, vec.tolist(), "mine") for n, vec in enumerate(embeddings))
        )
    )
    index = build_impact_index(vectors_df, shard_vectors=30)
    result_df = search_top_k(
        index, vectors_df.filter("vec_id < 25"), 5, block_queries=9
    )
    scores = np.floor(64 * embeddings) @ np.floor(64 * embeddings).T
    expected = []
    for query in range(25):
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores[query], kind="stable")
            if vec_id != query
        ][:5]
        expected += [
            (query, rank, vec_id, int(scores[query, vec_id]))
            for rank, vec_id in enumerate(top_k, start=1)
        ]
    assert_same_rows(result_df, expected)


def test_zero_pads_short_vectors_and_drops_overflowing_vectors(frame):
    rows = [
        (0, [1.0, 1.0, -0.001], ""),
        (1, [0.5], ""),
        (2, [], ""),
        (3, [1e300], ""),
        (4, [0.0, 0.0, 1.0, 9.0], ""),
    ]
    vectors_df = quantize_embeddings(frame(EMBEDDINGS, *rows))
    result_df = search_top_k(
        build_impact_index(vectors_df, shard_vectors=1), vectors_df.filter("vec_id = 0")
    )
    assert_same_rows(result_df, [(0, 1, 1, 2048), (0, 2, 2, 0), (0, 3, 4, -64)])
