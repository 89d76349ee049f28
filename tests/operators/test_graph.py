"""Tests for hierarchy traversal and connected components against pure-Python reference implementations."""

import random
from collections import defaultdict

import pytest

from lakesync.operators.graph import (
    connected_components,
    find_descendants,
    edges_by_shared_value,
)
from tests.support import assert_same_rows, find_connected_groups

HIERARCHY_SCHEMA = "id int, parent int, is_root boolean"


def traverse_to_roots(rows):
    parents = {key: parent for key, parent, _ in rows}
    roots = {key for key, _, is_root in rows if is_root}
    for key in parents:
        node, depth = key, 0
        while node in parents and node not in roots and depth <= len(rows):
            node, depth = parents[node], depth + 1
        if node in roots:
            yield key, node, depth


def test_find_descendants_handles_long_chains_and_cycles(frame):
    chain = [(n, n - 1, n in (0, 150)) for n in range(200)]
    cycle = [(300 + n, 300 + (n + 1) % 5, False) for n in range(5)]
    rooted_cycle = [(400 + n, 400 + (n + 1) % 5, n == 2) for n in range(5)]
    rows = [
        *chain,
        *cycle,
        *rooted_cycle,
        (500, 500, False),
        (501, None, False),
        (502, 999, False),
        (503, 300, False),
    ]
    assert_same_rows(
        find_descendants(frame(HIERARCHY_SCHEMA, *rows), "id", "parent", "is_root"),
        traverse_to_roots(rows),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_find_descendants_handles_skewed_parent_key(frame):
    rng = random.Random(1)
    rows = [
        (n, 1 if n % 3 == 2 else rng.randrange(max(n, 1)), n % 50 == 0)
        for n in range(300)
    ]
    assert_same_rows(
        find_descendants(frame(HIERARCHY_SCHEMA, *rows), "id", "parent", "is_root"),
        traverse_to_roots(rows),
    )


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_are_independent_of_partitioning(frame, links_per_task):
    rng = random.Random(2)
    chain = [(n, n + 1) for n in range(100)]
    star = [(-(2**63), 200 + n) for n in range(100)]
    edges = [
        *chain,
        *star,
        *[(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(100)],
        (700, 700),
    ]
    components = defaultdict(set)
    for node, component_id in connected_components(
        frame("a bigint, b bigint", *edges), links_per_task
    ).collect():
        components[component_id].add(node)
    assert set(map(frozenset, components.values())) == find_connected_groups(edges)


def test_shared_value_produces_star_edges_instead_of_all_pairs(spark):
    values_df = spark.range(100).selectExpr("id", "'shared' AS value")
    assert_same_rows(
        edges_by_shared_value(values_df, "id"), [(0, n) for n in range(1, 100)]
    )
