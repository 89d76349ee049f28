"""Executor-side steps of the similarity join: MinHash signatures, sorted trie scans and candidate tile verification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lakesync.llm.arrays import (
    WordBatch,
    to_string_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    combine,
    reduce_sliding_windows,
    owners,
)

# Number of bytes of a MinHash value used as the label at each trie level.
LABEL_BYTES = 2

# Signatures are computed over batches of shingles small enough to fit in the CPU cache.
_SHINGLES_PER_BATCH = 1 << 16

# Maximum number of text-by-shingle matrix cells held in memory at once.
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class LshForest:
    """LSH forest of ``trees`` prefix tries, each over ``depth`` MinHash values of ``shingle_words``-word shingles."""

    trees: int = 32
    depth: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.trees < 64 or self.depth < 1 or self.shingle_words < 1:
            raise ValueError(
                "a forest has 1 to 63 trees, and a depth and shingle length of at least 1"
            )

    @property
    def path_bytes(self) -> int:
        """Number of signature bytes per tree."""
        return self.depth * LABEL_BYTES

    def chance(
        self, similarity: float | np.ndarray, prefix_length: int
    ) -> float | np.ndarray:
        """Return the probability that two texts with this similarity share ``prefix_length`` labels in any tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes and each text's offsets into them. Short texts are padded to one shingle."""
        words = WordBatch(texts)
        padding = self.shingle_words
        padded = np.zeros(len(words.codes) + padding * len(texts), np.uint64)
        padded[np.arange(len(words.codes)) + padding * words.owners] = words.hashes()
        offsets = lengths_to_offsets(np.maximum(words.counts - padding + 1, 1))
        shifts = words.bounds[:-1] + padding * np.arange(len(texts)) - offsets[:-1]
        return (
            reduce_sliding_windows(padded, self.shingle_words)[
                np.arange(offsets[-1]) + shifts[owners(offsets)]
            ],
            offsets,
        )

    def sign(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's MinHash ``signature``: the concatenation of its paths through all trees."""
        shingles, offsets = self.shingles(texts)
        hashes = (shingles >> np.uint64(32)).astype(np.uint32) | 1
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        seeds = np.arange(1, self.trees * self.depth + 1)
        multipliers = (combine(seeds, seeds) >> np.uint64(32)).astype(np.uint32) | 1
        minhashes = np.empty((len(multipliers), len(texts)), np.uint32)
        boundaries = [
            *np.flatnonzero(np.diff(offsets[:-1] // _SHINGLES_PER_BATCH, prepend=-1)),
            len(texts),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            batch = hashes[offsets[start] : offsets[end]]
            batch_offsets = offsets[start:end] - offsets[start]
            for row, multiplier in zip(minhashes, multipliers):
                np.minimum.reduceat(
                    batch * multiplier, batch_offsets, out=row[start:end]
                )
        labels = (
            (minhashes.T >> 1)
            .astype(f"<u{LABEL_BYTES}", order="C")
            .view(np.uint8)
            .ravel()
        )
        return {
            "signature": to_string_array(
                labels,
                np.arange(len(offsets)) * self.trees * self.path_bytes,
                pa.binary(),
            )
        }

    def with_reach(self, leaves: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add ``reach`` to sorted leaves: the longest common prefix, in labels, of a ``path`` with any other.

        The best match is always an adjacent leaf. At batch boundaries it is unknown, so the full depth is assumed.
        """
        for batch in filter(len, leaves):
            paths = to_bytes_and_offsets(batch["path"])[0].reshape(len(batch), -1)
            prefix_bytes = np.logical_and.accumulate(
                paths[1:] == paths[:-1], axis=1
            ).sum(axis=1)
            prefix_lengths = np.r_[
                self.depth, (prefix_bytes - 1) // LABEL_BYTES, self.depth
            ].astype(np.int32)
            yield batch.append_column(
                "reach", pa.array(np.maximum(prefix_lengths[:-1], prefix_lengths[1:]))
            )

    def first_meeting(
        self, left: pa.Array, right: pa.Array, prefix_length: int
    ) -> np.ndarray:
        """Return the first tree where each signature pair shares ``prefix_length`` labels, or ``trees`` if none."""

        def hash_prefixes(signatures: pa.Array) -> np.ndarray:
            labels = to_bytes_and_offsets(signatures)[0].view(f"<u{LABEL_BYTES}")
            return reduce_sliding_windows(labels, prefix_length)[:: self.depth].reshape(
                -1, self.trees
            )

        collisions = hash_prefixes(left)[:, None] == hash_prefixes(right)
        return np.where(collisions.any(axis=2), collisions.argmax(axis=2), self.trees)

    def similarities(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute the exact pairwise Jaccard similarity between the texts at indices ``left`` and ``right``."""
        shingles, offsets = self.shingles(texts)
        codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
        cells = np.sort(codes.astype(np.int64) * len(texts) + owners(offsets))
        shingle_idx, text_idx = np.divmod(
            cells[np.diff(cells, prepend=-1) > 0], len(texts)
        )
        set_sizes = np.bincount(text_idx, minlength=len(texts))

        is_shared = np.bincount(shingle_idx) > 1
        text_idx = text_idx[is_shared[shingle_idx]]
        col_idx = (np.cumsum(is_shared) - 1)[shingle_idx[is_shared[shingle_idx]]]
        intersections = np.zeros((len(left), len(right)))
        chunk_width = max(1, _MATRIX_CELLS // len(texts))
        for start in range(0, is_shared.sum(), chunk_width):
            chunk = slice(*np.searchsorted(col_idx, [start, start + chunk_width]))
            incidence = np.zeros(
                (len(texts), col_idx[chunk][-1] - start + 1), np.float32
            )
            incidence[text_idx[chunk], col_idx[chunk] - start] = 1
            intersections += incidence[left] @ incidence[right].T
        return intersections / (
            set_sizes[left, None] + set_sizes[right] - intersections
        )


def min_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node id in its connected component, given edges (``left``, ``right``)."""
    labels = np.arange(num_nodes)
    while (labels[left] != labels[right]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
