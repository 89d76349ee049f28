"""Tests of the suffix automaton against naive substring search, and of each sharding strategy against an n-gram index."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakesync.llm.documents import row_key
from lakesync.llm.passage_shards import shard_passages
from lakesync.llm.substring_dedup import dedup_substrings
from lakesync.llm.suffix_automaton import SuffixAutomaton
from lakesync.sources.scratch import ScratchDirectory
from tests.llm.corpus import documents, prose, split_words


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=12), max_size=5),
    st.text("abc", max_size=20),
    st.integers(0, 5),
)
def test_matching_statistics_count_only_earlier_documents(references, text, doc_id):
    automaton = SuffixAutomaton()
    for reference_id, reference in enumerate(references):
        automaton.add(reference, reference_id)
    expected = [
        max(
            n
            for n in range(end + 1)
            if not n
            or any(text[end - n : end] in other for other in references[:doc_id])
        )
        for end in range(1, len(text) + 1)
    ]
    assert list(automaton.matching_statistics(text, doc_id)) == expected


@pytest.mark.parametrize(
    "bounds",
    [
        {},
        {"max_broadcast_words": 0},
        {"max_shard_words": 150, "max_broadcast_words": 99},
    ],
)
def test_removes_overlapping_duplicates_regardless_of_sharding(
    docs, as_if_huge, bounds
):
    rng = random.Random(0)
    first_seen = {}
    expected = []
    texts = [rng.choices("abc", k=rng.randint(0, 90)) for _ in range(60)]
    for doc_id, words in enumerate(texts):
        starts = [
            i
            for i in range(len(words) - 7)
            if first_seen.setdefault(tuple(words[i : i + 8]), doc_id) < doc_id
        ]
        removed = {start + n for start in starts for n in range(8)}
        expected.append(
            ([word for i, word in enumerate(words) if i not in removed], len(removed))
        )
    deduped_df = dedup_substrings(
        docs(documents(*map(" ".join, texts))), min_words=8, **bounds
    ).orderBy("doc_id")
    assert [
        (split_words(row.text), row.n_removed) for row in deduped_df.collect()
    ] == expected


def test_respects_min_words_and_preserves_remaining_whitespace(docs):
    passage = split_words(prose(1, 50))
    texts = [
        " ".join(passage),
        " Own\tstart.\n" + "\n".join(passage) + "  Own\n\nend. ",
        "x " + " ".join(passage[1:]),
    ]
    rows = (
        dedup_substrings(docs(documents(*texts), "n_words", "spans", "shard"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        texts[0],
        " Own\tstart.\nOwn\n\nend. ",
        texts[2],
    ]
    assert (rows[1].removed_spans, rows[1].n_words, rows[1].spans) == (
        [(2, 52)],
        54,
        "mine",
    )


def test_passage_shared_by_all_documents_does_not_skew_shards(spark, docs):
    df = docs(
        documents(
            *(f"{prose(n, 40)} {prose(0, 45)} {prose(-n, 40)}" for n in range(1, 200))
        )
    )
    with ScratchDirectory(spark) as scratch:
        shard_sizes_df = shard_passages(
            df.select(*row_key(df), "text"), 50, 1_000, scratch
        )[2]
        assert all(shard.words <= 1_000 for shard in shard_sizes_df.collect())
