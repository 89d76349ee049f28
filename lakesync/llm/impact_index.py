"""One shard of an impact-ordered index, and its exact score-at-a-time search (Anh and Moffat, 2006).

A *segment* lists the vectors that have the same quantized value, their *impact*, in one dimension. Segments are
stored by descending magnitude and added to the accumulators in that order, for a batch of queries at a time. The
error of a partial score is at most the query's norm times the norm of the vector's unprocessed residual.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lakesync.llm.arrays import lengths_to_offsets

# Impacts are quantized to this many magnitudes.
_QUANTIZATION_LEVELS = 127

# Check for early termination after processing these fractions of the postings.
_EARLY_STOP_FRACTIONS = (0.72, 0.86, 1.0)

# A query terminates once pruning leaves at most this many candidates per result.
_CANDIDATES_PER_RESULT = 12

# Maximum number of accumulators, or of components being rescored, held at one time.
_MAX_MATRIX_CELLS = 1 << 21

# Score bounds are computed in floating point, so they are widened by this fraction of the maximum possible score.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class ImpactShard:
    """An index over ``vectors``, sorted by ascending ``ids``. Segment s adds ``impacts[s]`` times the query's
    component ``dimensions[s]`` to the scores of the rows ``postings[bounds[s]:bounds[s + 1]]``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    bounds: np.ndarray
    postings: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> ImpactShard:
        """Index integer vectors. A component that quantizes to zero gets no posting."""
        step = max(1, -(-int(np.abs(vectors).max(initial=0)) // _QUANTIZATION_LEVELS))
        levels = np.sign(vectors) * (np.abs(vectors) // step)
        rows, dimensions = np.nonzero(levels)
        levels = levels[rows, dimensions]
        segment_keys = (
            (_QUANTIZATION_LEVELS - np.abs(levels)) * vectors.shape[1] + dimensions
        ) * 2 + (levels < 0)
        _, first_idx, sizes = np.unique(
            segment_keys, return_index=True, return_counts=True
        )
        postings = rows[np.argsort(segment_keys, kind="stable")]
        return cls(
            ids,
            vectors,
            dimensions[first_idx],
            levels[first_idx] * step,
            lengths_to_offsets(sizes),
            postings,
        )

    def search(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query indices, ids, scores) for each query's top ``k`` inner products. Ties go to the lower id."""
        batch_size = max(1, _MAX_MATRIX_CELLS // len(self.ids))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            for query_idx, row_idx in self.possible_members(
                batch, min(k, len(self.ids))
            ):
                scores = self._rescore(batch, query_idx, row_idx)
                order = np.lexsort((row_idx, -scores, query_idx))
                top_k = order[
                    np.arange(len(order))
                    - np.searchsorted(query_idx[order], query_idx[order])
                    < k
                ]
                yield start + query_idx[top_k], self.ids[row_idx[top_k]], scores[top_k]

    def possible_members(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """At each early termination check, yield the candidate (query, row) index pairs of the queries that finish."""
        residuals = self.vectors.astype(float)
        query_norms = np.linalg.norm(queries, axis=1)
        max_norm = np.linalg.norm(residuals, axis=1).max()
        dtype = np.min_scalar_type(
            -int(max(max_norm, 1) * max(query_norms.max(), 1)) - 2
        )
        accumulators = np.zeros((len(self.ids), len(queries)), dtype)
        active = np.arange(len(queries))
        next_segment = 0
        for fraction in _EARLY_STOP_FRACTIONS:
            components = queries[active].T.astype(dtype, order="C")
            for segment in range(
                next_segment,
                next_segment := np.searchsorted(
                    self.bounds, fraction * len(self.postings)
                ),
            ):
                rows = self.postings[self.bounds[segment] : self.bounds[segment + 1]]
                dimension = self.dimensions[segment]
                impact = int(self.impacts[segment])
                accumulators[rows] += impact * components[dimension]
                residuals[rows, dimension] -= impact

            max_error = np.outer(
                np.float32(query_norms[active]),
                np.float32(
                    np.linalg.norm(residuals, axis=1) + _ROUNDING_TOLERANCE * max_norm
                ),
            )
            is_candidate = self._not_ruled_out(
                queries[active],
                accumulators.T.astype(np.float32, order="C"),
                max_error,
                k,
            )
            is_finished = (is_candidate.sum(axis=1) <= _CANDIDATES_PER_RESULT * k) | (
                fraction == 1
            )
            query_idx, row_idx = np.nonzero(is_candidate[is_finished])
            yield active[is_finished][query_idx], row_idx
            accumulators = np.ascontiguousarray(accumulators[:, ~is_finished])
            active = active[~is_finished]
            if not len(active):
                return

    def _not_ruled_out(
        self,
        queries: np.ndarray,
        partial_scores: np.ndarray,
        max_error: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return a mask of the vectors whose upper bound reaches the lowest exact score in each query's current top ``k``."""
        top_k = np.argpartition(partial_scores, -k, axis=1)[:, -k:]
        scores = self._rescore(
            queries, np.repeat(np.arange(len(queries)), k), top_k.ravel()
        )
        return partial_scores + max_error >= np.float32(
            scores.reshape(-1, k).min(axis=1, keepdims=True)
        )

    def _rescore(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        chunks = np.array_split(
            np.arange(len(row_idx)),
            1 + len(row_idx) * queries.shape[1] // _MAX_MATRIX_CELLS,
        )
        return np.concatenate(
            [
                np.einsum(
                    "pd,pd->p", queries[query_idx[chunk]], self.vectors[row_idx[chunk]]
                )
                for chunk in chunks
            ]
        )
