"""Iterative graph algorithms: hierarchy traversal and connected components.

Both need a number of iterations logarithmic in the longest path. Each iteration is checkpointed to
the shared scratch directory, so plans stay short and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, min_by

from lakesync.functions.columns import (
    columns_except,
    quote_identifier,
    quote_identifiers,
)
from lakesync.operators.skew import find_hot_keys, join_lookup, get_min_segment_rows
from lakesync.sources.scratch import ScratchDirectory, materialize

# Approximate maximum number of edges that one task holds in memory during labelling.
EDGES_PER_TASK = 100_000

_JUMPS_PER_PASS = 3


def find_descendants(
    df: DataFrame, node_col: str, parent_col: str, is_root_col: str
) -> DataFrame:
    """Return the roots and all nodes that reach a root by following ``parent_col``.

    The result has ``node_col``, the nearest ``root`` and the ``depth`` below it. A null or unknown
    parent ends a path, and a cycle without a root produces no rows.

    Uses pointer jumping: each node advances to its ancestor's ancestor, multiplying the distance
    covered per iteration. Once an iteration resolves no new nodes, the rest are orphans or cycles.
    """
    initial_state = df.filter(
        f"{quote_identifier(is_root_col)} OR {quote_identifier(parent_col)} IS NOT NULL"
    ).selectExpr(
        f"{quote_identifier(node_col)} AS node",
        f"if({quote_identifier(is_root_col)}, {quote_identifier(node_col)}, {quote_identifier(parent_col)}) AS ancestor",
        f"if({quote_identifier(is_root_col)}, 0L, 1L) AS depth",
        f"{quote_identifier(is_root_col)} AS arrived",
    )
    metric_exprs = {
        "arrived": count_if("arrived"),
        "underway": expr("count_if(NOT arrived)"),
    }
    with ScratchDirectory(df.sparkSession) as scratch:
        state, metrics = scratch.save(initial_state, **metric_exprs)
        resolved_count = 0
        while metrics["underway"] and metrics["arrived"] > resolved_count:
            resolved_count = metrics["arrived"]
            state, metrics = scratch.save(
                _jump_to_ancestors(state).hint("rebalance"), **metric_exprs
            )
        return materialize(
            state.filter("arrived").drop("arrived").toDF(node_col, "root", "depth")
        )


def edges_by_shared_value(df: DataFrame, node_col: str) -> DataFrame:
    """Build edges (``a``, ``b``) connecting nodes that have equal values in all other columns.

    Each node is linked to the smallest in its group, so n nodes sharing a value produce n - 1 edges.
    """
    value_cols = columns_except(df, [node_col])
    quoted_node = quote_identifier(node_col)
    hubs = df.groupBy(*quote_identifiers(value_cols)).agg(
        F.min(quoted_node).alias("a"), F.max(quoted_node).alias("_greatest")
    )
    joined = join_lookup(
        df, hubs.filter("a < _greatest").drop("_greatest"), value_cols, "inner"
    )
    return joined.selectExpr("a", f"{quoted_node} AS b").filter("a != b").distinct()


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the integer edges (``a``, ``b``) with a member of its component (``group``).

    In each iteration, every task labels the components within its own partition. Each node takes
    the lowest-ranked label from any task, with ranks rehashed per iteration, and nodes with the same
    label are contracted into one. Regardless of the graph's shape, each iteration is expected to
    eliminate a constant fraction of the nodes.
    """
    metric_exprs = {"links": count("*")}
    with ScratchDirectory(edges.sparkSession) as scratch:
        edges, metrics = scratch.save(
            edges.selectExpr("bigint(a) AS a", "bigint(b) AS b"), **metric_exprs
        )
        label_history = []
        while metrics["links"]:
            num_tasks = _task_count(
                edges.sparkSession, metrics["links"], edges_per_task
            )
            labels = scratch.save(
                _label_nodes(edges, num_tasks, seed=len(label_history))
            ).rows
            edges, metrics = scratch.save(
                _contract_edges(edges, labels), **metric_exprs
            )
            label_history.append(labels)

        # Each iteration's components are the nodes of the next, so propagate the final labels backwards.
        components = (
            label_history.pop() if label_history else edges.toDF("node", "group")
        )
        for labels in reversed(label_history):
            joined = join_lookup(labels, components.toDF("group", "_final"), "group")
            components = joined.select(
                "node", coalesce("_final", "group").alias("group")
            )
        return materialize(components)


def _jump_to_ancestors(state: DataFrame) -> DataFrame:
    """Advance unresolved nodes to higher ancestors, dropping those whose path ends without a root."""
    unresolved = state.filter("NOT arrived")
    hot_keys = find_hot_keys(unresolved, "ancestor")
    next_state = state
    for _ in range(_JUMPS_PER_PASS):
        ancestors = next_state.toDF("ancestor", "_next", "_further", "_arrives")
        advanced = join_lookup(unresolved, ancestors, hot_keys, "inner").selectExpr(
            "node", "_next", "depth + _further", "_arrives"
        )
        next_state = state.filter("arrived").union(advanced)
    return next_state


def _task_count(spark: SparkSession, num_edges: int, edges_per_task: int) -> int:
    """Return enough tasks to respect ``edges_per_task``, or more if cores and data volume allow."""
    useful_parallelism = min(
        ceil(num_edges / get_min_segment_rows(spark)),
        spark.sparkContext.defaultParallelism,
    )
    return max(ceil(num_edges / edges_per_task), useful_parallelism)


def _label_nodes(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Assign each ``node`` a ``group``: the lowest-ranked node connected to it within any one partition.

    Range partitioning colocates a node's edges unless there are too many for one task.
    """
    return (
        edges.repartitionByRange(num_tasks, "a", "b")
        .selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS a_rank", f"xxhash64({seed}, b) AS b_rank"
        )
        .mapInArrow(
            _make_partition_labeller(), "node bigint, label bigint, rank bigint"
        )
        .groupBy("node")
        .agg(min_by("label", "rank").alias("group"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its component label, then drop self-loops and duplicate edges."""
    labelled = edges
    for endpoint in ("a", "b"):
        labelled = join_lookup(
            labelled,
            labels.toDF(endpoint, f"_{endpoint}"),
            find_hot_keys(edges, endpoint),
        )
    return (
        labelled.filter("_a != _b")
        .selectExpr("least(_a, _b) AS a", "greatest(_a, _b) AS b")
        .distinct()
    )


def _make_partition_labeller() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a per-partition union-find, nested so it is pickled by value and workers need not import this package."""

    def label_partition(batches):
        batches = list(batches)
        if not batches:
            return
        a, b, a_rank, b_rank = (
            values.to_numpy() for values in pa.Table.from_batches(batches).columns
        )
        # Index nodes by rank, which is unique because the hash is a bijection on 64-bit integers.
        ranks, first_indices, endpoints = np.unique(
            np.r_[a_rank, b_rank], return_index=True, return_inverse=True
        )
        nodes = np.r_[a, b][first_indices]
        left = endpoints[: len(a)]
        right = endpoints[len(a) :]
        parent = np.arange(len(nodes))
        while len(left):
            # Union each root with its lowest-ranked neighbour, then apply path compression.
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            unmerged = parent[left] != parent[right]
            left = parent[left[unmerged]]
            right = parent[right[unmerged]]
        yield pa.record_batch(
            {"node": nodes, "label": nodes[parent], "rank": ranks[parent]}
        )

    return label_partition
