"""Test line deduplication and the growth and compaction of the line index's runs."""

import pytest

from lakesync.llm.line_dedup import LineIndex, dedup_lines, hash_lines
from tests.llm.corpus import documents, row
from tests.support import executed_plan


@pytest.mark.parametrize("batches", [1, 5])
def test_removes_lines_duplicated_from_earlier_documents(docs, as_if_huge, batches):
    first_text = "Shared line one\nshort\nShared line one\nÉlan vital here"
    expected_by_input = {
        first_text: first_text,
        " \tSHARED LINE ONE\r\nshort\n\nshared line one\nown line of text": "short\n\nown line of text",
        "élan vital here\nÉLAN VITAL HERE": "élan vital here",
        "own line of text": "",
        "123456789\n1234567890": "123456789\n1234567890",
        "1234567890\n123456789\n": "123456789\n",
        None: "",
    }
    deduped_df = dedup_lines(
        docs(documents(*expected_by_input), "n_lines", "position", "text_hash"),
        batches,
        fanout=2,
    )
    rows = deduped_df.orderBy("doc_id").collect()
    assert [doc.text for doc in rows] == list(expected_by_input.values())
    assert [doc.n_lines for doc in rows] == [4, 5, 2, 1, 2, 3, 1]
    assert [doc.n_dropped for doc in rows] == [0, 2, 1, 1, 0, 1, 0]
    assert {(doc.position, doc.text_hash) for doc in rows} == {("mine", "mine")}
    assert "Python" not in executed_plan(deduped_df)


def test_index_persists_across_sessions_and_compactions(docs, table):
    levels = []
    for batch in range(5):
        index = LineIndex(table("lines"), buckets=3, fanout=2)
        text = "\n".join(f"the line of batch {n}" for n in range(batch + 1))
        assert (
            index.dedup_batch(docs([row(100 - batch, text)])).first().text
            == f"the line of batch {batch}"
        )
        levels.append(index.levels())
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert (
        index.dedup_batch(docs([row(96, text)])).first().text == "the line of batch 4"
    )
    assert sorted(owner.doc_id for owner in index.table.read().collect()) == [
        96,
        97,
        98,
        99,
        100,
    ]


def test_owner_lookup_does_not_shuffle_index_runs(spark, docs, table):
    index = LineIndex(table("lines"), buckets=3)
    for batch in range(2):
        index.add(
            hash_lines(
                docs(
                    [
                        row(10 * batch + n, f"line {n} of batch {batch}")
                        for n in range(10)
                    ]
                )
            )
        )
    with index.table.head().layout.joining(spark):
        owners_df = index.owners_of(
            hash_lines(docs([row(99, "line 3 of batch 0\nline 4 of batch 1")]))
        )
        assert sorted(owner.doc_id for owner in owners_df.collect()) == [3, 14]
        join_plans = (
            executed_plan(owners_df)
            .partition("== Initial Plan ==")[0]
            .split("SortMergeJoin")[1:]
        )
    assert len(join_plans) == 2 and not any(
        "Exchange" in plan.partition("FileScan")[0] for plan in join_plans
    )
