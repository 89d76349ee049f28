"""Tests that the LSH forest similarity join matches a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import pytest

from lakesync.llm import jobs
from lakesync.llm.forest_search import JoinSettings
from lakesync.llm.minhash import LshForest
from lakesync.llm.similarity_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_clusters,
)
from tests.llm.corpus import documents, edited, edge_case_rows, prose, split_words
from tests.support import assert_same_rows, find_connected_groups, sample_dir


def find_similar_pairs(rows):
    shingles = {}
    for doc_id, text, *_ in rows:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        }
    pairs = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(shingles.items()), 2)
    )
    return [pair for pair in pairs if pair[2] >= 0.8]


def expected_clusters(rows):
    edges = [pair[:2] for pair in find_similar_pairs(rows)]
    cluster_ids = {
        doc_id: min(component)
        for component in find_connected_groups(edges)
        for doc_id in component
    }
    degree = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (doc_id, cluster_ids.get(doc_id, doc_id), degree[doc_id]) for doc_id, *_ in rows
    ]


def generate_near_duplicates():
    """Generate a large cluster straddling the similarity threshold, a chain, duplicates, and a pair at the threshold."""
    cluster = [edited(prose(1, 150), seed, seed % 4) for seed in range(70)]
    chain = [prose(2, 150)]
    for seed in range(12):
        chain.append(edited(chain[-1], seed, 2))
    at_threshold = [
        "a b c d e f g h",
        "a b c d e f g h i",
        "two words",
        "two\nwords ",
        "two other words",
    ]
    return documents(
        *map(prose, range(3, 20)),
        *reversed(chain),
        *cluster,
        *cluster[:9],
        *at_threshold,
    )


def test_jaccard_join_job_matches_brute_force(spark):
    rows = spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet").collect()
    assert_same_rows(
        jobs.jaccard_join(spark, sample_dir("sf0.001")).drop("copy_of"),
        expected_clusters(rows),
    )


def test_cluster_spanning_many_tiles_counts_each_edge_once(docs, as_if_huge):
    clusters_df = similarity_clusters(
        docs(generate_near_duplicates()), JoinSettings(block_texts=9)
    )
    assert_same_rows(
        clusters_df.drop("copy_of"), expected_clusters(generate_near_duplicates())
    )


def test_deduplicating_large_candidate_group_preserves_connectivity(docs):
    deduped_df = drop_near_duplicates(
        docs(generate_near_duplicates()), JoinSettings(block_texts=3)
    )
    assert_same_rows(
        deduped_df.select("doc_id"),
        {
            (cluster_id,)
            for _, cluster_id, _ in expected_clusters(generate_near_duplicates())
        },
    )


def test_similar_pairs_use_first_doc_id_per_text(docs):
    first_doc_by_text = {
        text: (doc_id, text)
        for doc_id, text, *_ in reversed(generate_near_duplicates())
    }
    assert_same_rows(
        similar_pairs(docs(generate_near_duplicates())),
        find_similar_pairs(first_doc_by_text.values()),
    )


def test_prefix_shortens_only_as_needed_for_observed_similarities():
    settings = JoinSettings(recall=0.9999)
    assert settings.needed_prefix(Counter({98: 10_000}), 8) == 8
    assert settings.needed_prefix(Counter({84: 10_000}), 8) == 7
    assert (
        settings.needed_prefix(Counter({80: 10_000}), 8)
        == settings.shortest_prefix()
        == 6
    )
    assert settings.needed_prefix(Counter(), 8) == 6
    with pytest.raises(ValueError, match="cannot reach"):
        JoinSettings(threshold=0.1, forest=LshForest(trees=2)).shortest_prefix()


def test_keeps_one_row_per_cluster_for_edge_cases(docs):
    df = docs(edge_case_rows(), "class_id", "text_hash", "signature")
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    expected = [(doc_id, "mine") for doc_id in (-5, 1, 4, 5, None, None, 6, 7, 8, 10)]
    assert_same_rows(deduped_df.select("doc_id", "class_id"), expected)


def test_empty_input_returns_no_clusters(docs):
    assert similarity_clusters(docs([])).collect() == []
