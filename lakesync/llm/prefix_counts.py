"""Exact token counts for every prefix of a text, so token budgets can be checked without re-tokenizing.

Truncating a text changes the tokens near the boundary, so the counts cannot be derived from the full text's
tokens. Instead they rely on a property of BPE (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023): a token sequence is the encoding of its bytes if and only if each adjacent pair is the encoding of its
own bytes. Hence exactly one token ending at a given position can follow the preceding prefix's last token, and

    count[end] = count[end - length of that token] + 1.
"""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    get,
    least,
    left,
    lit,
    pmod,
    reverse,
    size,
    transform,
)

from lakesync.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    arrow_to_numpy,
)
from lakesync.llm.documents import text_column, with_text_metrics
from lakesync.llm.vocabulary import ByteBpeVocabulary, Vocabulary, split_chunks

PREFIX_TOKENS = "prefix_tokens"

# Matches a chunk of Latin letters, which needs no further pre-tokenization.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"

# Contractions that split into two pieces when their last letter is truncated.
_LONG_CONTRACTIONS = ("'ll", "'re", "'ve")

# Maximum entries per task in each of the token pair and short chunk caches.
_MAX_CACHE_SIZE = 400_000
_SHORT_CHUNK_BYTES = 32


def with_prefix_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``prefix_tokens``, an array whose element n is the token count of the text's first n code points.

    The vocabulary must be a byte-level BPE. A special token counts as one token once it is complete. Null or
    empty text gives ``[0]``. Each row is processed independently and in full, including very long rows, duplicates
    and rows with a null id. Empty input gives empty output. An existing ``prefix_tokens`` column is overwritten.
    """
    if not isinstance(vocabulary, ByteBpeVocabulary):
        raise ValueError("prefix counts need a byte-level BPE vocabulary")
    return with_text_metrics(
        docs, PrefixCounter(vocabulary).tables, f"{PREFIX_TOKENS} array<int>"
    )


def token_count(prefix_length: Column | int | None = None) -> Column:
    """Read the token count of the full text, or of its first ``prefix_length`` code points, from ``prefix_tokens``."""
    text_length = size(PREFIX_TOKENS) - 1
    return get(
        PREFIX_TOKENS,
        (
            text_length
            if prefix_length is None
            else least(lit(prefix_length).cast("int"), text_length)
        ),
    ).cast("long")


def longest_prefix(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix within ``budget`` tokens.

    A null or negative budget gives 0. Counts can decrease as a word is completed, so this finds the last prefix
    that fits instead of stopping at the first one that reaches the budget.
    """
    position_from_end = array_position(
        transform(reverse(PREFIX_TOKENS), lambda count: count <= budget), True
    )
    return pmod(-position_from_end, size(PREFIX_TOKENS))


def truncate(docs: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate the texts and counts from :func:`with_prefix_counts` to the longest prefix within ``budget``."""
    length = longest_prefix(budget).cast("int")
    truncated_columns = {
        "text": left(text_column(docs), length),
        PREFIX_TOKENS: F.slice(PREFIX_TOKENS, 1, length + 1),
    }
    return docs.withColumns(truncated_columns)


class PrefixCounter:
    """Counts prefix tokens by dynamic programming, once per distinct chunk, then accumulates them per text."""

    def __init__(self, vocabulary: ByteBpeVocabulary):
        self._vocabulary = vocabulary
        self._follows: dict[tuple[int | None, int], bool] = {}
        self._solved: dict[str, bytes] = {}
        # The most recently processed piece, with the last token and token count of each of its prefixes.
        self._piece = b""
        self._last_tokens = [None]
        self._counts = [0]

    def tables(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute the ``prefix_tokens`` column for a batch of texts."""
        chunks, _ = split_chunks(texts)
        # Sort so that each chunk can reuse the counts for the prefix it shares with the previous chunk.
        order = arrow_to_numpy(pc.sort_indices(chunks.dictionary))
        deltas = self._steps(chunks.dictionary.take(order)).take(
            np.argsort(order)[arrow_to_numpy(chunks.indices)]
        )
        data, text_offsets = to_bytes_and_offsets(texts)
        cumulative_counts = np.zeros(len(data) + 1, np.int32)
        np.cumsum(arrow_to_numpy(deltas.flatten()), out=cumulative_counts[1:])

        lengths = arrow_to_numpy(pc.utf8_length(texts))
        counts_before_code_points = cumulative_counts[:-1][(data & 0xC0) != 0x80]
        counts = np.insert(
            counts_before_code_points,
            np.cumsum(lengths),
            cumulative_counts[text_offsets[1:]],
        )
        counts -= np.repeat(cumulative_counts[text_offsets[:-1]], lengths + 1)
        return {PREFIX_TOKENS: to_list_array(counts, lengths_to_offsets(lengths + 1))}

    def _steps(self, chunks: pa.Array) -> pa.ListArray:
        """Return the change in token count at each byte of each chunk."""
        counts: list[int] = []
        plain_word_mask = arrow_to_numpy(
            pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN)
        ).tolist()
        for chunk, is_plain_word in zip(arrow_to_numpy(chunks), plain_word_mask):
            if (chunk_counts := self._solved.get(chunk)) is None:
                chunk_counts = (
                    self._piece_counts(chunk.encode())
                    if is_plain_word
                    else self._chunk_counts(chunk)
                )
                if (
                    len(chunk_counts) <= _SHORT_CHUNK_BYTES
                    and len(self._solved) < _MAX_CACHE_SIZE
                ):
                    self._solved[chunk] = bytes(chunk_counts)
            counts += chunk_counts
        counts = np.array(counts, np.int32)
        offsets = to_bytes_and_offsets(chunks)[1]
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return to_list_array(deltas, offsets)

    def _chunk_counts(self, chunk: str) -> list[int]:
        """Return the token count after each byte of a chunk. Incomplete special tokens count as ordinary text."""
        counts, base_count = [], 0
        *parts, remainder = self._special_strings.split(chunk)
        for text, special_token in zip(parts[::2], parts[1::2]):
            ordinary_counts = self._ordinary_counts(text + special_token, base_count)
            base_count = ordinary_counts[len(text.encode())] + 1
            counts += [*ordinary_counts[1:-1], base_count]
        return counts + self._ordinary_counts(remainder, base_count)[1:]

    def _ordinary_counts(self, text: str, base_count: int) -> list[int]:
        """Return ``base_count`` followed by the cumulative token count after each byte.

        A prefix is pre-tokenized like the full text, except for truncated contractions and trailing whitespace.
        """
        counts = [base_count]
        previous_piece = ""
        previous_base_count = base_count
        for _, (start, end) in self._splitter.pre_tokenize_str(text):
            piece, offset = text[start:end], len(counts) - 1
            counts += [
                base_count + count for count in self._piece_counts(piece.encode())
            ]
            end_count = counts[-1]
            if piece in _LONG_CONTRACTIONS:
                counts[offset + 2] = base_count + 2
            if previous_piece.isspace() and regex.fullmatch(
                r"\p{White_Space}+", whitespace := previous_piece + piece[0]
            ):
                # The last character of a whitespace run is only split off when more text follows it.
                counts[offset + len(piece[0].encode())] = (
                    previous_base_count + self._piece_counts(whitespace.encode())[-1]
                )
            previous_piece, previous_base_count, base_count = (
                piece,
                base_count,
                end_count,
            )
        return counts

    def _piece_counts(self, piece: bytes) -> list[int]:
        """Return the token count after each byte of a single pre-tokenized piece."""
        ranks = self._vocabulary.ranks
        pair_cache = self._follows
        last_tokens = self._last_tokens
        counts = self._counts
        num_reused = 1
        for old_byte, new_byte in zip(self._piece, piece):
            if old_byte != new_byte:
                break
            num_reused += 1
        del last_tokens[num_reused:], counts[num_reused:]
        self._piece = piece
        for end in range(num_reused, len(piece) + 1):
            start, is_valid_pair = end, False
            while not is_valid_pair:
                start -= 1
                token = ranks.get(piece[start:end])
                if (
                    token is not None
                    and (is_valid_pair := pair_cache.get((last_tokens[start], token)))
                    is None
                ):
                    is_valid_pair = self._can_follow(last_tokens[start], token)
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts[1:]

    def _can_follow(self, previous_token: int | None, token: int) -> bool:
        """Check whether encoding the concatenated bytes of the two tokens yields the same tokens."""
        pair = [token] if previous_token is None else [previous_token, token]
        merged_tokens = self._merger.tokenize(
            "".join(map(self._merger.id_to_token, pair))
        )
        if len(self._follows) >= _MAX_CACHE_SIZE:
            self._follows.clear()
        is_valid_pair = self._follows[previous_token, token] = [
            merged_token.id for merged_token in merged_tokens
        ] == pair
        return is_valid_pair

    @cached_property
    def _special_strings(self) -> re.Pattern:
        return re.compile(
            f"({'|'.join(map(re.escape, self._vocabulary.specials)) or '(?!)'})"
        )

    @cached_property
    def _splitter(self):
        return self._vocabulary.tokenizer.pre_tokenizer

    @cached_property
    def _merger(self):
        return self._vocabulary.tokenizer.model
