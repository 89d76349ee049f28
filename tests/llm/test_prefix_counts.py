"""Tests that token counts and IDs match the reference tokenizer libraries."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakesync.llm import jobs
from lakesync.llm.prefix_counts import (
    PrefixCounter,
    longest_prefix,
    token_count,
    truncate,
    with_prefix_counts,
)
from lakesync.llm.vocabulary import ByteBpeVocabulary, load_vocabulary
from tests.llm.corpus import documents
from tests.support import assert_same_rows

FRAGMENTS = [
    *"aelrvA1.,!' \n\t\x1c\x85\xa0é漢😀",
    "'ll",
    "'re",
    "  ",
    "the",
    "ing",
    "-----",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=16
).map("".join)


def reference_token_ids(vocabulary, text):
    return vocabulary.tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_prefix_counts_match_reference_tokenizer(byte_bpe, texts):
    expected = [
        [len(reference_token_ids(byte_bpe, text[:end])) for end in range(len(text) + 1)]
        for text in texts
    ]
    assert (
        PrefixCounter(byte_bpe).tables(pa.array(texts))["prefix_tokens"].to_pylist()
        == expected
    )
    assert byte_bpe.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(byte_bpe, text) for text in texts
    ]


def test_encodes_very_long_whitespace_run(byte_bpe):
    assert byte_bpe.encode(
        pa.array(["\n" * 1_200_001 + "a"])
    ).value_lengths().to_pylist() == [600_002]


def test_token_counts_job_matches_reference_tokenizer(
    spark, corpus_dir, corpus, byte_bpe
):
    counts = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(byte_bpe, text or "")),
        )
        for doc_id, text in corpus
    ]
    actual_df = jobs.token_counts(spark, corpus_dir).drop("chars_within_limit")
    assert_same_rows(actual_df, [(*row, row[2] > 512) for row in counts])


@pytest.mark.parametrize("budget", [0, 1, 3, 99])
def test_token_budget_lookups_use_prefix_counts(docs, byte_bpe, budget):
    text = " international cooperation isn't 漢字"
    max_chars = max(
        end
        for end in range(len(text) + 1)
        if len(reference_token_ids(byte_bpe, text[:end])) <= budget
    )
    counts_df = with_prefix_counts(
        docs(documents(text, None), "prefix_tokens", "measures"), byte_bpe
    )
    actual_df = counts_df.select(
        longest_prefix(budget), token_count(budget), "measures"
    )
    assert actual_df.collect() == [
        (max_chars, len(reference_token_ids(byte_bpe, text[:budget])), "mine"),
        (0, 0, "mine"),
    ]
    truncated_df = truncate(counts_df, budget).select("text", token_count())
    assert truncated_df.collect() == [
        (text[:max_chars], len(reference_token_ids(byte_bpe, text[:max_chars]))),
        ("", 0),
    ]


def test_non_byte_level_vocabulary_encodes_but_rejects_prefix_counts(docs):
    word_bpe = load_vocabulary("word_bpe_49k.json")
    assert not isinstance(word_bpe, ByteBpeVocabulary)
    assert word_bpe.encode(pa.array(["Two Words", ""])).to_pylist() == [
        reference_token_ids(word_bpe, "Two Words"),
        [],
    ]
    with pytest.raises(ValueError, match="byte-level"):
        with_prefix_counts(docs([]), word_bpe)
