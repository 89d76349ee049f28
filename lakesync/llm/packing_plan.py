"""Build a bin-packing plan from a histogram of piece lengths.

Pieces of equal length are interchangeable, so the cost depends on the capacity rather than the corpus size.
A plan counts *patterns*. Each pattern describes the contents of one sequence as (length, piece count) pairs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[tuple[int, int], ...]

# Fractions of the exact-fit patterns to try repacking with best-fit decreasing.
_REPACK_FRACTIONS = (0, 1 / 32, 1 / 8, 1 / 4, 1 / 2)


def plan_packing(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern, covering exactly the pieces in ``histogram``.

    Pieces are processed longest first. Each is combined with up to three others that fill the sequence exactly, for
    as long as those are available. Pieces with no exact complement are packed by best fit. Exact fits can use up the
    short pieces that best fit needs, so the last ones are repacked if that reduces the number of sequences.
    """
    unpacked = _UnpackedPieceIndex(histogram, capacity)
    exact_fits = []
    for length in sorted(histogram, reverse=True):
        while (complement := unpacked.complement_of(length)) is not None:
            lengths = Counter((length, *complement))
            exact_fits.append(
                (
                    tuple(sorted(lengths.items(), reverse=True)),
                    unpacked.consume(lengths),
                )
            )
    candidates = (
        exact_fits[: len(exact_fits) - int(fraction * len(exact_fits))]
        for fraction in _REPACK_FRACTIONS
    )
    return min(
        (
            _complete_with_best_fit(candidate, histogram, capacity)
            for candidate in candidates
        ),
        key=Counter.total,
    )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Put each piece, longest first, into the fullest sequence it fits. Identical sequences are filled in bulk."""
    # Sorted groups of identical sequences as (free space, pattern, count). The last group holds the empty sequences.
    groups: list[tuple[int, Pattern, int]] = [(capacity, (), sum(histogram.values()))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, pattern, num_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            remaining -= per_sequence * num_filled
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    (*pattern, (length, per_sequence)),
                    num_filled,
                ),
            )
            if num_filled < num_sequences:
                insort(groups, (free_space, pattern, num_sequences - num_filled))
    plan: Counter[Pattern] = Counter()
    for _, pattern, num_sequences in groups:
        plan[pattern] += num_sequences
    del plan[()]
    return plan


def _complete_with_best_fit(
    exact_fits: list[tuple[Pattern, int]], histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Combine ``exact_fits`` with a best-fit packing of the remaining pieces."""
    remaining = Counter(histogram)
    for pattern, num_sequences in exact_fits:
        remaining.subtract({length: count * num_sequences for length, count in pattern})
    return Counter(dict(exact_fits)) + best_fit_decreasing(+remaining, capacity)


class _UnpackedPieceIndex:
    """Counts of unpacked pieces, with a hash index from a total length to the singles, pairs and triples summing to it.

    Counts only decrease, so each entry is a lazy, forward-only iterator over its combinations.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self._by_sum: dict[int, Iterator[tuple[int, ...]]] = {}

    def complement_of(self, length: int) -> tuple[int, ...] | None:
        """Return the fewest available lengths that exactly fill a sequence with an available ``length``, or None."""
        if not self.counts[length]:
            return None
        free_space = self.capacity - length
        combinations = self._by_sum.setdefault(
            free_space, self._combinations(free_space)
        )
        return next(
            (
                candidate
                for candidate in combinations
                if self._available(Counter((length, *candidate)))
            ),
            None,
        )

    def consume(self, lengths: Counter[int]) -> int:
        """Remove as many copies of this combination as are available and return the number removed."""
        num_sequences = self._available(lengths)
        self.counts[list(lengths)] -= num_sequences * np.array(list(lengths.values()))
        return num_sequences

    def _available(self, lengths: Counter[int]) -> int:
        return int(
            min(self.counts[length] // needed for length, needed in lengths.items())
        )

    def _combinations(self, total: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations summing to ``total``, balanced ones first to save short pieces for gaps that need them."""
        yield (total,) if total else ()
        yield from self._pairs(total, 1)
        for shortest in range(total // 3, 0, -1):
            if self.counts[shortest]:
                yield from (
                    (*pair, shortest)
                    for pair in self._pairs(total - shortest, shortest)
                )

    def _pairs(self, total: int, min_length: int) -> Iterator[tuple[int, int]]:
        shorter = np.arange(total // 2, min_length - 1, -1)
        available = shorter[
            (self.counts[shorter] > 0) & (self.counts[total - shorter] > 0)
        ]
        return ((total - length, length) for length in available.tolist())
