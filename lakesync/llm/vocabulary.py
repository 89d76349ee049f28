"""Public tokenizer files, loaded once on the driver and serialized to tasks for encoding."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from lakesync.llm.arrays import (
    WHITESPACE,
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    byte_lookup_table,
    to_bytes_and_offsets,
    arrow_to_numpy,
)

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
)

# SPLIT_PATTERN always splits between a character of the first set and one of the second, regardless of context.
_SAFE_SPLIT_BOUNDARIES = (
    (string.ascii_letters + string.digits + string.punctuation, WHITESPACE),
    (string.ascii_letters, ".,;:!?"),
)

# Longer chunks fall back to the tokenizers library; tiktoken's regex engine overflows on very long whitespace runs.
_LONG_CHUNK_BYTES = 10_000


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a sentencepiece ``.model`` or tokenizers ``.json`` file from ``directory`` (default ``$TOKENIZER_DIR``)."""
    path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
    content = path.read_bytes()
    if path.suffix == ".model":
        return SentencePieceVocabulary(content)
    return (
        ByteBpeVocabulary(content)
        if _is_plain_byte_bpe(json.loads(content))
        else Vocabulary(content)
    )


class Vocabulary:
    """A tokenizers library vocabulary. Only the file content is pickled; tasks initialize the rest lazily."""

    def __init__(self, content: bytes):
        self.content = content

    def __getstate__(self) -> dict:
        return {"content": self.content}

    @cached_property
    def tokenizer(self) -> tokenizers.Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Boolean mask of the token ids that represent raw bytes rather than complete characters."""
        ids = range(self.tokenizer.get_vocab_size())
        return np.array(
            [
                "\N{REPLACEMENT CHARACTER}" in self.tokenizer.decode([token_id])
                for token_id in ids
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without BOS or EOS tokens."""
        return _to_token_id_array(
            [self._library_ids(text) for text in arrow_to_numpy(texts)]
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word as encoded mid-sentence, with a leading space."""
        return self.encode(pc.binary_join_element_wise(" ", words, ""))

    def _library_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class SentencePieceVocabulary(Vocabulary):
    """A vocabulary backed by a SentencePiece model."""

    @cached_property
    def tokenizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        ids = list(range(self.tokenizer.vocab_size()))
        return np.logical_or(
            self.tokenizer.is_byte(ids), self.tokenizer.is_unknown(ids)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _to_token_id_array(
            self.tokenizer.encode(arrow_to_numpy(texts).tolist(), num_threads=1)
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        return self.encode(words)


class ByteBpeVocabulary(Vocabulary):
    """A byte-level BPE with ids in merge order. Matches the tokenizers library's output, several times faster.

    Texts are split into chunks, mostly single words, and each distinct chunk in a batch is encoded once.
    """

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        """Mapping from token bytes to token id, excluding special tokens."""
        # The file stores printable Latin-1 characters as is and maps the other bytes to U+0100 and above.
        printable = {
            ord(char) for char in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        }
        byte_decoder = dict(
            enumerate((byte for byte in range(256) if byte not in printable), start=256)
        )
        vocab_items = self._description["model"]["vocab"].items()
        return {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocab_items
            if token not in self.specials
        }

    @cached_property
    def specials(self) -> list[str]:
        """Special token strings, longest first. Each encodes as a single token wherever it appears."""
        return sorted(
            (token["content"] for token in self._description["added_tokens"]),
            key=len,
            reverse=True,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, text_offsets = split_chunks(texts)
        ids = self._encode_chunks(chunks.dictionary).take(chunks.indices)
        return to_list_array(ids.values, arrow_to_numpy(ids.offsets)[text_offsets])

    @cached_property
    def _description(self) -> dict:
        return json.loads(self.content)

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        # tiktoken and tokenizers may use different Unicode versions, but all versions agree up to the Cyrillic block.
        slow_path_mask = arrow_to_numpy(
            pc.match_substring_regex(chunks, r"[^\x00-\x{4FF}]")
        )
        slow_path_mask |= arrow_to_numpy(pc.binary_length(chunks)) > _LONG_CHUNK_BYTES
        for special_token in self.specials:
            slow_path_mask |= arrow_to_numpy(pc.match_substring(chunks, special_token))
        encode_fast = self._by_rank.encode_ordinary
        encode_slow = self._library_ids
        return _to_token_id_array(
            [
                encode_slow(c) if use_slow else encode_fast(c)
                for c, use_slow in zip(arrow_to_numpy(chunks), slow_path_mask.tolist())
            ]
        )


def split_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return chunks that byte-level BPE encodes independently, and each text's offsets into the chunk array."""
    data, text_offsets = to_bytes_and_offsets(texts)
    left_masks, right_masks = (
        sum(
            byte_lookup_table(characters).astype(np.uint8) << rule_index
            for rule_index, characters in enumerate(side)
        )
        for side in zip(*_SAFE_SPLIT_BOUNDARIES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = left_masks[data[:-1]] & right_masks[data[1:]]
    # SPLIT_PATTERN also splits between a two-byte character from U+00C0 up (most alphabets) and whitespace.
    char_ends = np.flatnonzero((data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)) + 2
    is_boundary[char_ends] = byte_lookup_table(WHITESPACE)[data[char_ends]]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_string_array(data, chunk_offsets).dictionary_encode(), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _to_token_id_array(id_lists: Sequence[Sequence[int]]) -> pa.ListArray:
    offsets = lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return to_list_array(
        np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1]), offsets
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether a tokenizer only splits on ``SPLIT_PATTERN`` and merges bytes in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    ) != ("BPE", "ByteLevel", True):
        return False
    unsupported = [config["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    special_tokens = [token["content"] for token in added_tokens]
    return (
        not any(unsupported)
        and bool(np.all(np.diff(merged_ids) > 0))
        and len(model["vocab"].keys() - special_tokens) == 256 + len(merged_ids)
        and len(split_chunks(pa.array(special_tokens, pa.string()))[0])
        == len(special_tokens)
    )
