"""Test that every prefix of a source mix stays within one block of the target weights."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lakesync.llm import jobs
from lakesync.llm.mixing import mix_sources, tempered_weights
from lakesync.llm.pfair import FRAME_SLOTS, Pfair, to_integer_shares
from tests.llm.corpus import row
from tests.support import assert_same_rows


def assert_fair(mixed_rows):
    blocks = {doc.slot: doc for doc in mixed_rows if doc.slot is not None}
    assert all(doc.selected == (doc.slot is not None) for doc in mixed_rows)
    weights = {doc.source: doc.weight for doc in mixed_rows}
    block_counts = Counter()
    for slot in range(len(blocks)):
        block = blocks[slot]
        assert (
            block.release <= slot < block.deadline
            and block.block == block_counts[block.source]
        )
        block_counts[block.source] += 1
        assert all(
            abs(block_counts[source] - (slot + 1) * weight) < 1
            for source, weight in weights.items()
        )
    return block_counts


def sources(**sizes):
    names = [name for name, size in sizes.items() for _ in range(size)]
    return [
        row(doc_id, "x" * (1 + doc_id % 7), source=name)
        for doc_id, name in enumerate(names)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=12))
def test_each_block_is_scheduled_between_release_and_deadline(shares):
    period = sum(shares)
    assignments = list(Pfair(shares).fill(0, period))
    schedule = [
        [slot for source_id, *_, slot in assignments if source_id == source]
        for source in range(len(shares))
    ]
    assert sorted(slot for slots in schedule for slot in slots) == list(range(period))
    for share, slots in zip(shares, schedule):
        assert len(slots) == share
        assert all(
            k * period // share <= slot and slot * share < (k + 1) * period
            for k, slot in enumerate(slots)
        )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 500), min_size=1, max_size=12),
    st.integers(0, 600),
)
def test_resumed_frame_matches_full_schedule(shares, start):
    pfair = Pfair(shares)
    resumed = pfair.fill(start, start + 50, pfair.least_backlogs(0, start))
    assert list(resumed) == list(pfair.fill(0, start + 50))[start:]


def test_combined_frames_match_earliest_deadline_first_schedule(spark):
    weights = [2**0.5, 1, 1, 0.3, 0, 0.01, 0.004, 0.004, 1e-30]
    pfair = Pfair(weights)
    block_counts = Counter()
    expected = []
    for slot in range(2000):
        released = [
            source
            for source in pfair.sources
            if pfair.release(source, block_counts[source]) <= slot
        ]
        source = min(
            released, key=lambda source: pfair.deadline(source, block_counts[source])
        )
        expected.append((slot, source, block_counts[source]))
        block_counts[source] += 1
    assert_same_rows(
        pfair.schedule(spark, 2000, frame_slots=7).select("slot", "source", "block"),
        expected,
    )


def test_multi_frame_mix_preserves_smallest_weight_exactly(spark):
    num_rows = 2 * FRAME_SLOTS + 9
    source_expr = "CASE WHEN id = 0 THEN 'rare' WHEN id % 3 = 0 THEN 'books' ELSE 'web' END AS source"
    docs_df = spark.range(num_rows).selectExpr(
        "id AS doc_id", "'' AS text", source_expr
    )
    mixed_df = mix_sources(docs_df, tempered_weights(docs_df, exponent=1))
    is_fair = "selected AND block - slot * weight > -1 AND block + 1 - (slot + 1) * weight < 1"
    assert mixed_df.filter(is_fair).selectExpr(
        "count(DISTINCT slot)", "max(slot)"
    ).first() == (num_rows, num_rows - 1)


def test_filtering_selected_rows_avoids_schedule_join(docs, capsys):
    mix_sources(docs(sources(a=9, b=3)), {"a": 1, "b": 1}).filter("selected").select(
        "doc_id", "text"
    ).explain()
    assert "deadline" not in capsys.readouterr().out


def test_mix_stops_when_a_source_is_exhausted(docs, as_if_huge):
    docs_df = docs(
        sources(web=400, books=61, code=90, spam=5), "slot", "stream", "size"
    )
    mixed_rows = mix_sources(
        docs_df, {"web": 0.5, "books": 0.3, "code": 0.2}, block_size=2
    ).collect()
    block_counts = assert_fair(mixed_rows)
    assert (
        block_counts["books"] == 31
        and "spam" not in block_counts
        and len(mixed_rows) == 556
    )
    assert (
        max(Counter(doc.slot for doc in mixed_rows if doc.slot is not None).values())
        == 2
    )
    assert {doc.stream for doc in mixed_rows} == {"mine"}
    assert_same_rows(
        mix_sources(
            docs_df.repartition(5), {"web": 5, "books": 3, "code": 2}, block_size=2
        ),
        mixed_rows,
    )


def test_blocks_support_custom_size_column(docs):
    mixed_rows = mix_sources(
        docs(sources(a=200, b=200)),
        {"a": 3, None: 1},
        block_size=20,
        size=col("n_chars"),
    ).collect()
    block_counts = assert_fair(mixed_rows)
    total_chars = sum(
        doc.n_chars for doc in mixed_rows if doc.source == "b" and doc.slot is not None
    )
    assert 0 <= total_chars - 20 * block_counts["b"] < 7


def test_tempering_downweights_only_large_sources(docs):
    docs_df = docs([*sources(web=640, a=60, b=60, c=39), row(None, None, source=None)])
    small_sources = dict(a=60, b=60, c=39)
    assert dict(tempered_weights(docs_df).collect()) == {
        "web": 320,
        **small_sources,
        None: 1,
    }
    assert dict(tempered_weights(docs_df, exponent=1).collect()) == {
        "web": 640,
        **small_sources,
        None: 1,
    }


def test_tempering_does_not_downweight_small_sources_as_a_group(docs):
    sites = {f"site{number}": 2 for number in range(100)}
    assert dict(tempered_weights(docs(sources(web=9, books=7, **sites))).collect()) == {
        "web": 4,
        "books": 4,
        **sites,
    }


def test_mix_preserves_per_source_weights_at_high_cardinality(docs):
    sites = {f"site{number}": 1 + number % 3 for number in range(1200)}
    docs_df = docs(sources(web=2404, **sites))
    mixed_rows = mix_sources(docs_df, tempered_weights(docs_df)).collect()
    # The mean source size is 4, so the tempered weight of "web" is sqrt(4 * 2404).
    weights = {name: share / 2498 for name, share in {"web": 98, **sites}.items()}
    assert {doc.source: doc.weight for doc in mixed_rows} == weights
    assert assert_fair(mixed_rows) >= Counter(web=98, **sites)


def test_joined_weights_table_matches_broadcast_mapping(
    docs, frame, as_if_huge, monkeypatch
):
    docs_df = docs(
        [*sources(web=200, books=30, spam=5, other=20), row(None, None, source=None)],
        "_salt",
        "a.b",
    )
    weights = {"web": 0.7, "books": 0.2, "spam": 0.0, None: 0.1}
    expected = mix_sources(docs_df, weights).drop("weight").collect()
    monkeypatch.setattr("lakesync.llm.mixing._MAX_BROADCAST_SOURCES", 0)
    mixed_df = mix_sources(
        docs_df, frame("source string, weight double", *weights.items())
    )
    assert_same_rows(mixed_df.drop("weight"), expected)


@pytest.mark.parametrize(
    "second", [("a", 1.0), ("b", -1.0), ("b", float("nan")), ("b", None)]
)
def test_rejects_invalid_weights_table(docs, frame, second):
    with pytest.raises(ValueError):
        mix_sources(
            docs(sources(a=1)),
            frame("source string, weight double", ("a", 1.0), second),
        )


def test_to_integer_shares_handles_edge_cases():
    assert to_integer_shares([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert to_integer_shares([2**0.5, 1]) == [14142135623730951, 10**16]
    assert to_integer_shares([1e-9, 1]) == [1, 10**9]
    with pytest.raises(ValueError):
        to_integer_shares([1, float("nan")])


def test_job_returns_every_input_row(spark, corpus_dir, corpus):
    mixed_rows = jobs.source_mixing(spark, corpus_dir).collect()
    assert_same_rows(
        [doc[:1] for doc in mixed_rows], [input_doc[:1] for input_doc in corpus]
    )
    assert (
        assert_fair(mixed_rows).total()
        == sum(doc.selected for doc in mixed_rows)
        >= len(corpus) / 2
    )
