"""Tests that packing plans cover every piece and packed sequences decode to the original documents."""

from collections import Counter, defaultdict
from math import ceil
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakesync.llm import jobs
from lakesync.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from lakesync.llm.packing_plan import best_fit_decreasing, plan_packing
from tests.llm.corpus import documents, prose
from tests.support import assert_same_rows


def count_packed_sequences(packed_pieces, capacity):
    end_offsets = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values(), default=0) <= capacity
    )
    return len(end_offsets)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_matches_length_histogram(histogram):
    packed_counts = Counter()
    for pattern, sequence_count in plan_packing(histogram, 40).items():
        assert sum(length * count for length, count in pattern) <= 40
        for length, count in pattern:
            packed_counts[length] += count * sequence_count
    assert packed_counts == histogram


def test_exact_fit_patterns_outperform_best_fit_decreasing():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert plan_packing(histogram, 100) == {
        ((51, 1), (26, 1), (23, 1)): 600,
        ((27, 2), (23, 2)): 300,
    }
    assert best_fit_decreasing(histogram, 100).total() == 1100


def test_sequence_packing_job_matches_reference_tokenizer(
    spark, corpus_dir, corpus, byte_bpe
):
    expected = []
    for doc_id, text in corpus:
        token_ids = np.array(
            [*byte_bpe.tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        for piece_index, end in enumerate(range(len(token_ids), 0, -1024)[::-1]):
            start = max(0, end - 1024)
            expected.append(
                (doc_id, piece_index, start, end - start, crc32(token_ids[start:end]))
            )
    packed_pieces = jobs.sequence_packing(spark, corpus_dir).collect()
    assert_same_rows([piece[:5] for piece in packed_pieces], expected)
    lengths = [piece.length for piece in packed_pieces]
    lower_bound = max(
        ceil(sum(lengths) / 1024), sum(length > 512 for length in lengths)
    )
    assert count_packed_sequences(packed_pieces, 1024) <= 1.03 * lower_bound


def test_sequences_decode_to_original_documents(docs, byte_bpe, as_if_huge):
    texts = [prose(seed, seed) for seed in range(40)] + ["same"] * 70
    pieces_df = tokenize_into_pieces(
        docs(documents(*texts), "length", "ids"), byte_bpe, end_id=2, capacity=32
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS offset", "'mine' AS each"), capacity=32
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.orderBy("doc_id", "piece").collect()
    doc_tokens = defaultdict(list)
    for piece in rows:
        doc_tokens[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert [
        byte_bpe.tokenizer.decode(tokens[:-1]) for tokens in doc_tokens.values()
    ] == texts
    assert count_packed_sequences(rows, 32) == len(sequences) and rows[0].each == "mine"


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(frame("length long", (3,), (length,)), capacity=8)
