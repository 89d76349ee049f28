"""Flat array representations of a task's text batch: bytes, words, lines and word n-gram hashes.

Ragged arrays are stored as flat values plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Word delimiters.
WHITESPACE = " \t\n\v\f\r"

# Approximate bytes of text a task processes at once. The intermediate arrays use about 20x as much memory.
SLICE_BYTES = 3 << 20

# The two multipliers of the SplitMix64 finalizer.
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)
_SCRAMBLE = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row, or count the true values for boolean input."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_string_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow string or binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_lookup_table(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that matches the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


def arrow_to_numpy(array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of any type to NumPy, copying if necessary."""
    return array.to_numpy(zero_copy_only=False)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over slices of about ``SLICE_BYTES`` each without splitting any text."""
    slice_ids = to_bytes_and_offsets(texts)[1][:-1] // SLICE_BYTES
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of lines with per-text offsets. An empty text has one line."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lengths_to_offsets(arrow_to_numpy(lines.value_lengths()))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of integers."""
    mixed = left.astype(np.uint64, copy=False) * _SPREAD + right.astype(
        np.uint64, copy=False
    )
    mixed ^= mixed >> np.uint64(31)
    mixed *= _SCRAMBLE
    return mixed


def repeated(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every occurrence of a duplicate key."""
    codes = arrow_to_numpy(pa.array(keys).dictionary_encode().indices)
    return np.bincount(codes)[codes] > 1


def reduce_sliding_windows(
    values: np.ndarray, width: int, reduce_fn=combine
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The merged subwindows may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width += step
    return values


class WordBatch:
    """Dictionary-encoded words for a batch of texts.

    Word ``i`` is ``distinct[codes[i]]`` and belongs to the text at index ``owners[i]``.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = to_bytes_and_offsets(texts)
        is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        encoded = to_string_array(
            data[is_word_byte], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes = arrow_to_numpy(encoded.indices)
        self._assign(np.searchsorted(starts, text_offsets))

    def regrouped(self, offsets: np.ndarray) -> WordBatch:
        """Return a copy with consecutive texts merged according to ``offsets``, e.g. lines into documents."""
        merged = copy(self)
        merged._assign(self.bounds[offsets])
        return merged

    def total(self, per_distinct_word: pa.Array | np.ndarray) -> np.ndarray:
        """Sum over the words of each text, given an integer or boolean value per distinct word."""
        return totals(np.asarray(per_distinct_word)[self.codes], self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        words = arrow_to_numpy(self.distinct.cast(pa.binary()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[
            self.codes
        ]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self.codes)) + width <= self.bounds[1:][self.owners]
        )

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Flag each word covered by an n-gram of ``width`` words that repeats within the same text."""
        starts = self.window_starts(width)
        starts = starts[
            repeated(
                combine(
                    self.owners[starts],
                    reduce_sliding_windows(self.hashes(), width)[starts],
                )
            )
        ]
        coverage_deltas = np.zeros(len(self.codes) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + width] -= 1
        return np.cumsum(coverage_deltas[:-1]) > 0

    def _assign(self, offsets: np.ndarray) -> None:
        self.bounds, self.counts, self.owners = (
            offsets,
            np.diff(offsets),
            owners(offsets),
        )
