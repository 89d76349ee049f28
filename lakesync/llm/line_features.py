"""Language-independent features of a line and its two neighbours, used by the line classifier."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakesync.llm.arrays import (
    WordBatch,
    to_bytes_and_offsets,
    combine,
    owners,
    repeated,
    split_lines,
    totals,
    arrow_to_numpy,
)

# Each class produces one feature: the fraction of a line's characters that belong to it.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>",
    "{}[]()=_~^\\/@+",
)

# Word n-gram size. An n-gram counts as repeated if it occurs at least twice in a document.
_PHRASE_WORDS = 4

NUM_BASE_FEATURES = len(_CHARACTER_CLASSES) + 12
NUM_FEATURES = 3 * NUM_BASE_FEATURES + 2


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``NUM_BASE_FEATURES`` features per line, the line lengths, and each text's offsets into the lines."""
    lines, doc_offsets = split_lines(texts)
    lengths = arrow_to_numpy(pc.utf8_length(lines))
    return _compute_base_features(lines, lengths, doc_offsets), lengths, doc_offsets


def iter_context_features(
    base_features: np.ndarray, doc_offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the ``NUM_FEATURES`` columns in four blocks: current line, previous line, next line, and first/last
    line flags. At a document boundary, the line's own features replace those of the missing neighbour.
    """
    line_idx = np.arange(len(base_features))
    is_first = np.isin(line_idx, doc_offsets)
    is_last = np.isin(line_idx + 1, doc_offsets)
    yield base_features
    yield base_features[line_idx - ~is_first]
    yield base_features[line_idx + ~is_last]
    yield np.column_stack([is_first, is_last])


def _compute_base_features(
    lines: pa.Array, lengths: np.ndarray, doc_offsets: np.ndarray
) -> np.ndarray:
    data, line_offsets = to_bytes_and_offsets(lines)
    class_ids = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        class_ids[list(characters.encode())] = class_id
    class_ids, characters = class_ids[data], np.maximum(lengths, 1)

    words = WordBatch(lines)
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    word_feature_counts = [
        words.total(pc.invert(pc.match_substring_regex(words.distinct, r"\pL"))),
        words.total(pc.utf8_is_upper(words.distinct)),
        words.total(pc.less_equal(pc.utf8_length(words.distinct), 3)),
        totals(repeats_previous, words.bounds),
        totals(
            words.regrouped(doc_offsets).in_repeated_window(_PHRASE_WORDS), words.bounds
        ),
    ]
    features = [
        *(
            totals(class_ids == class_id, line_offsets) / characters
            for class_id in range(len(_CHARACTER_CLASSES))
        ),
        *(count / np.maximum(words.counts, 1) for count in word_feature_counts),
        np.log1p(lengths),
        np.log(characters / np.maximum(words.counts, 1)),
        words.counts == 0,
        np.diff(line_offsets) > 1.5 * lengths,
        arrow_to_numpy(pc.match_substring_regex(lines, r"^\s*\p{Lu}")),
        arrow_to_numpy(
            pc.match_substring_regex(lines, r"""[\pL\pN][.!?。]["')]?\s*$""")
        ),
        repeated(
            combine(
                owners(doc_offsets), arrow_to_numpy(lines.dictionary_encode().indices)
            )
        ),
    ]
    return np.column_stack([feature.astype(np.float32) for feature in features])
