"""Find similar pairs of distinct texts with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

1. Each text has a path in each trie of the forest. The paths are sorted, so that each leaf is adjacent to the
   one with which it shares its longest prefix. Most leaves share too short a prefix and are filtered out.
2. Texts under the same node are candidates, and are verified exactly. The first pass uses the full depth. Recall
   is estimated from the matches found, and the prefix is shortened until the estimate reaches the target.

Candidate pairs are never materialized as rows. A text is shuffled once to each *leader*, the minimum id under one
of its nodes. A leader's members are compared as a matrix, in tiles of bounded size, and each pair is assigned to
the first tree in which it collides. The matches in a cluster of n near-duplicates are therefore counted by
(n / block) ** 2 small tasks. If only connected components are needed, a linear prepass connects most of such a
cluster, and the connected texts are not compared with each other again.
"""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    substring,
    xxhash64,
)

from lakesync.llm.arrays import arrow_to_numpy
from lakesync.llm.documents import bloom_prefilter
from lakesync.llm.minhash import LABEL_BYTES, LshForest, min_component_labels
from lakesync.operators.graph import connected_components
from lakesync.operators.skew import join_lookup
from lakesync.sources.scratch import ScratchDirectory

log = logging.getLogger(__name__)

# Kinds of result row (kind, a, b). DEGREE: text a has b matches. BRIDGE: an edge a-b of a set that spans each component.
# PAIR: a matching pair with its similarity. _TALLY: b texts whose weakest match in a tile has a similarity of a percent.
DEGREE, BRIDGE, PAIR, _TALLY = range(4)

# Clusters with at most this many blocks skip the prepass and are compared in full.
_PREPASS_BLOCK_THRESHOLD = 8


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. Texts match at a similarity of at least ``threshold``; ``recall`` is the target recall.

    A tile compares two blocks, each limited to roughly ``block_texts`` texts and ``block_bytes`` bytes.
    """

    threshold: float = 0.8
    recall: float = 0.99999
    forest: LshForest = LshForest()
    block_texts: int = 400
    block_bytes: int = 2 << 20

    def shortest_prefix(self) -> int:
        """Return the longest prefix length at which even a pair exactly at the threshold meets the target ``recall``."""
        for prefix_len in range(self.forest.depth, 0, -1):
            if self.forest.chance(self.threshold, prefix_len) >= self.recall:
                return prefix_len
        raise ValueError(
            f"{self.forest} cannot reach a recall of {self.recall} at a similarity of {self.threshold}"
        )

    def needed_prefix(self, similarity_histogram: Counter, prefix_len: int) -> int:
        """Return the longest prefix length, up to the ``prefix_len`` just searched, whose estimated recall meets the target.

        A match found with probability p is weighted by 1 / p. A pseudo-count of one is added at the threshold,
        so that finding few matches is not taken as proof that few exist. The histogram counts only each text's
        weakest match, so that the many strong matches of one large cluster cannot dominate the estimate.
        """
        similarity = np.maximum([0, *similarity_histogram], 100 * self.threshold) / 100
        estimated_matches = np.array(
            [1, *similarity_histogram.values()]
        ) / self.forest.chance(similarity, prefix_len)
        for candidate_len in range(prefix_len, self.shortest_prefix(), -1):
            if (
                np.average(
                    self.forest.chance(similarity, candidate_len),
                    weights=estimated_matches,
                )
                >= self.recall
            ):
                return candidate_len
        return self.shortest_prefix()


def search_forest(
    texts: DataFrame,
    signatures: DataFrame,
    settings: JoinSettings,
    kinds: tuple[int, ...],
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return results of the requested ``kinds`` for the texts in ``signatures``, each representing ``copies`` duplicates.

    Both inputs have ``doc_id`` and ``text_hash``; ``texts`` adds ``text``, and ``signatures`` adds ``bytes`` and ``signature``.
    """
    leaves = _sorted_leaves(signatures, settings.forest).filter(
        col("reach") >= settings.shortest_prefix()
    )
    leaves = scratch.save(leaves).rows
    candidate_signatures = signatures.join(leaves.select("doc_id").distinct(), "doc_id")
    candidates = (
        bloom_prefilter(texts, leaves)
        .join(candidate_signatures, ["doc_id", "text_hash"])
        .dropDuplicates(["doc_id", "text_hash"])
    )
    candidates = scratch.save(candidates.drop("text_hash", "bytes")).rows

    def verify_candidates(
        assignments: DataFrame, verifier: _CandidateVerifier
    ) -> DataFrame:
        replicated = assignments.join(candidates, "doc_id").withColumn(
            "other", explode(sequence("first", "last"))
        )
        tiles = replicated.withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        schema = "kind long, a long, b long, similarity double"
        return scratch.save(
            tiles.groupBy("leader", "low", "high").applyInArrow(
                verifier.as_function(), schema
            )
        ).rows

    pass_results = []
    similarity_histogram = Counter()
    components = None
    prev_prefix_len = None
    prefix_len = settings.forest.depth
    while prefix_len != prev_prefix_len:
        verifier = _CandidateVerifier(settings, prefix_len, prev_prefix_len, kinds)
        members = _assign_leaders(leaves, prefix_len, prev_prefix_len, scratch)
        assignments, max_blocks = _assign_blocks(members, components, settings, scratch)
        if (
            kinds == (BRIDGE,)
            and components is None
            and max_blocks > _PREPASS_BLOCK_THRESHOLD
        ):
            pass_results.append(
                verify_candidates(
                    _prepass_assignments(assignments, settings.forest), verifier
                )
            )
            components = connected_components(
                filter_results_by_kind(BRIDGE, reduce(DataFrame.union, pass_results))
            )
            assignments, _ = _assign_blocks(members, components, settings, scratch)
        pass_results.append(verify_candidates(assignments, verifier))
        similarity_histogram.update(
            dict(
                filter_results_by_kind(_TALLY, pass_results[-1])
                .groupBy("a")
                .sum("b")
                .collect()
            )
        )
        log.info(
            "Searched prefixes of %d labels; %d links inform the recall",
            prefix_len,
            similarity_histogram.total(),
        )
        prev_prefix_len = prefix_len
        prefix_len = settings.needed_prefix(similarity_histogram, prefix_len)
    return reduce(DataFrame.union, pass_results)


def filter_results_by_kind(kind: int, results: DataFrame) -> DataFrame:
    """Return the results of the given kind, without the ``kind`` column."""
    return results.filter(col("kind") == kind).drop("kind")


def _sorted_leaves(signatures: DataFrame, forest: LshForest) -> DataFrame:
    """Return each text's ``path`` per ``tree``, prefixed with the tree index, and its ``reach`` (longest shared prefix).

    The range partitioning key includes the id, so even identical paths are spread across tasks.
    """
    labels_expr = (
        f"substring(signature, 1 + tree * {forest.path_bytes}, {forest.path_bytes})"
    )
    leaves = signatures.withColumn(
        "tree", explode(sequence(lit(0), lit(forest.trees - 1)))
    )
    leaves = leaves.selectExpr(
        "doc_id", "bytes", "tree", f"concat(unhex(hex(tree)), {labels_expr}) AS path"
    )
    ordered = leaves.repartitionByRange("path", "doc_id").sortWithinPartitions("path")
    return ordered.mapInArrow(
        forest.with_reach, "doc_id long, bytes int, tree int, path binary, reach int"
    )


def _assign_leaders(
    leaves: DataFrame,
    prefix_len: int,
    prev_prefix_len: int | None,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Pair each text with the ``leader`` of each of its nodes at ``prefix_len``, with a bitmask of those nodes' ``trees``.

    A node is skipped if all its leaves already shared a node at the longer ``prev_prefix_len``.
    ``met`` is a bitmask of the trees in which the text shared a node with the leader in that previous pass.
    """

    def node_hash(depth: int) -> Column:
        return xxhash64(substring("path", 1, 1 + depth * LABEL_BYTES))

    node_columns = {
        "node": node_hash(prefix_len),
        "branch": node_hash(prev_prefix_len) if prev_prefix_len else col("doc_id"),
    }
    node_leaves = (
        leaves.filter(col("reach") >= prefix_len)
        .withColumns(node_columns)
        .drop("path", "reach")
    )
    node_aggs = [
        "min(doc_id) AS leader",
        "min_by(branch, doc_id) AS trunk",
        "min(branch) < max(branch) AS forks",
    ]
    leaders = node_leaves.groupBy("node").agg(*map(expr, node_aggs))
    mask_aggs = [
        "bit_or(bigint(forks) << tree) AS trees",
        "bit_or(bigint(branch = trunk) << tree) AS met",
    ]
    members = (
        join_lookup(node_leaves, leaders, "node", "inner")
        .groupBy("leader", "doc_id", "bytes")
        .agg(*map(expr, mask_aggs))
    )
    return scratch.save(members.filter("trees != 0")).rows


def _assign_blocks(
    members: DataFrame,
    components: DataFrame | None,
    settings: JoinSettings,
    scratch: ScratchDirectory,
) -> tuple[DataFrame, int]:
    """Assign each member a ``block`` and a range of blocks, ``first`` to ``last``, to compare it with.

    Also returns the maximum number of ``open`` blocks per leader. A leader is skipped if all its members
    already collided in one tree. The largest of the known ``components`` among a leader's members gets the
    trailing ``settled`` blocks, which are not compared with one another; the other blocks are ``open``.
    """
    members = members.withColumn("is_open", lit(True))
    if components is not None:
        with_component = members.join(
            components.toDF("doc_id", "own"), "doc_id", "left"
        )
        counts = (
            with_component.filter("own IS NOT NULL").groupBy("leader", "own").count()
        )
        largest = counts.groupBy("leader").agg(
            expr("max(struct(count, own)).own AS largest")
        )
        members = join_lookup(with_component, largest, "leader").withColumn(
            "is_open", expr("(own = largest) IS NOT TRUE")
        )

    def block_count_expr(condition: str) -> str:
        num_texts = f"count_if({condition})"
        num_bytes = f"sum(if({condition}, bytes, 0))"
        return f"least({num_texts}, ceil(greatest({num_texts} / {settings.block_texts}, {num_bytes} / {settings.block_bytes})))"

    aggs = [
        f"{block_count_expr('is_open')} AS open",
        f"{block_count_expr('NOT is_open')} AS settled",
        "bit_and(met) = 0 AS has_news",
    ]
    block_counts = (
        members.groupBy("leader").agg(*map(expr, aggs)).filter("has_news AND open > 0")
    )
    block_counts, metrics = scratch.save(block_counts, most=F.max("open"))
    assignments = join_lookup(members, block_counts, "leader", "inner").selectExpr(
        "leader",
        "doc_id",
        "trees",
        "if(is_open, pmod(xxhash64(doc_id), open), open + pmod(xxhash64(doc_id), settled)) AS block",
        "0L AS first",
        "if(is_open, open + settled, open) - 1 AS last",
    )
    return assignments, metrics["most"] or 0


def _prepass_assignments(assignments: DataFrame, forest: LshForest) -> DataFrame:
    """Return assignments for large clusters that compare each block only with itself and adjacent blocks, in all trees."""
    adjacent_range = {
        "first": expr("greatest(block - 1, first)"),
        "last": expr("least(block + 1, last)"),
    }
    all_trees = lit(2**forest.trees - 1).cast("long")
    return assignments.filter(col("last") >= _PREPASS_BLOCK_THRESHOLD).withColumns(
        {**adjacent_range, "trees": all_trees}
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies the pairs in one tile that collide at length ``prefix`` but not at the previous length ``searched``."""

    settings: JoinSettings
    prefix: int
    searched: int | None
    kinds: tuple[int, ...]

    def as_function(self):
        """Return a plain function of one table, as required by ``applyInArrow``."""
        return lambda tile: self._findings(
            tile.sort_by("doc_id").combine_chunks().to_batches()[0]
        )

    def _findings(self, tile: pa.RecordBatch) -> pa.Table:
        ids = arrow_to_numpy(tile["doc_id"])
        copies = arrow_to_numpy(tile["copies"])
        left, right, similarity = self._links(tile)
        degree = np.bincount(
            np.r_[left, right], np.r_[copies[right], copies[left]], len(ids)
        ).astype(np.int64)
        component_ids = ids[min_component_labels(len(ids), left, right)]
        min_similarity = np.ones(len(ids))
        np.minimum.at(min_similarity, np.r_[left, right], np.r_[similarity, similarity])
        results_by_kind = {
            DEGREE: (ids[degree > 0], degree[degree > 0]),
            BRIDGE: (component_ids[component_ids < ids], ids[component_ids < ids]),
            PAIR: (ids[np.minimum(left, right)], ids[np.maximum(left, right)]),
            _TALLY: np.unique(
                (100 * min_similarity[degree > 0]).astype(np.int64), return_counts=True
            ),
        }
        kinds = [*self.kinds, _TALLY]
        a, b = map(np.concatenate, zip(*map(results_by_kind.get, kinds)))
        kind = np.repeat(kinds, [len(results_by_kind[kind][0]) for kind in kinds])
        similarity_column = np.zeros(len(a))
        similarity_column[kind == PAIR] = similarity if PAIR in kinds else 0
        return pa.table({"kind": kind, "a": a, "b": b, "similarity": similarity_column})

    def _links(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        forest = self.settings.forest
        block = arrow_to_numpy(tile["block"])
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        signatures = tile["signature"].take(left), tile["signature"].take(right)
        first_tree = forest.first_meeting(*signatures, self.prefix)
        belongs_to_leader = (
            arrow_to_numpy(tile["trees"])[left, None] >> first_tree
        ) & 1 > 0
        is_candidate = (
            belongs_to_leader if low < high else np.triu(belongs_to_leader, 1)
        )
        if self.searched:
            is_candidate &= (
                forest.first_meeting(*signatures, self.searched) == forest.trees
            )
        similarity = (
            forest.similarities(tile["text"], left, right)
            if is_candidate.any()
            else np.zeros(first_tree.shape)
        )
        rows, columns = np.nonzero(
            is_candidate & (similarity >= self.settings.threshold)
        )
        return left[rows], right[columns], similarity[rows, columns]
