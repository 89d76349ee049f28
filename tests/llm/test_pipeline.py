"""Tests that each pipeline stage's output propagates to the next stage."""

import corpus_pipeline
from lakesync.llm.mixing import mix_sources, tempered_weights
from lakesync.sources.scratch import ScratchDirectory
from tests.llm.corpus import edited, generate_junk_text, prose, row


def test_each_stage_removes_expected_content(spark, docs):
    footer = "All rights are reserved here."
    original = prose(300, 200)
    rows = [
        row(n, f"{prose(n)}\n{footer}", source="web" if n < 80 else f"site{n % 4}")
        for n in range(100)
    ]
    rows += [
        row(100, original),
        row(101, edited(original, 0, 1)),
        row(102, generate_junk_text(0)),
        row(103, "Too short."),
    ]
    input_df = docs(rows, "kept", "slot", "own", "n_lines", "length")
    outputs = {}
    with ScratchDirectory(spark) as scratch:
        current_df = input_df
        for name, stage in corpus_pipeline.STAGES:
            assert current_df.dtypes == input_df.dtypes
            current_df = scratch.save(stage(spark, current_df, "unused")).rows
            outputs[name] = {doc.doc_id: doc for doc in current_df.collect()}

    assert (
        set(outputs["quality_rules"]) == set(outputs["line_dedup"]) == set(range(102))
    )
    assert [
        doc_id for doc_id, doc in outputs["line_dedup"].items() if footer in doc.text
    ] == [0]
    assert all(doc.n_chars == len(doc.text) for doc in outputs["line_dedup"].values())
    assert set(outputs["jaccard_join"]) == set(range(101))
    mixed_docs = outputs["source_mixing"].values()
    web_count = sum(doc.source == "web" for doc in mixed_docs)
    assert (
        len(mixed_docs) - web_count == 20
        and abs(web_count - len(mixed_docs) * 40 / 60) < 1
    )
    assert {(doc.kept, doc.slot, doc.own, doc.n_lines) for doc in mixed_docs} == {
        ("mine",) * 4
    }
    assert set(outputs["sequence_packing"]) == set(outputs["source_mixing"])


def test_mixed_documents_are_ordered_by_slot(spark, docs, as_if_huge):
    df = docs(
        [
            row(n, prose(n, 5), source="web" if n < 80 else f"site{n % 4}")
            for n in range(120)
        ],
        "slot",
    )
    slots = dict(
        mix_sources(df, tempered_weights(df))
        .filter("selected")
        .select("doc_id", "slot")
        .collect()
    )
    mixed_docs = corpus_pipeline.mix_to_target_weights(spark, df, "unused").collect()
    assert [doc.doc_id for doc in mixed_docs] == sorted(slots, key=slots.get)


def test_end_to_end_run_packs_subset_of_documents(spark, corpus_dir, corpus):
    packed_ids = {
        piece.doc_id for piece in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    assert packed_ids <= {doc_id for doc_id, text in corpus if text} and bool(
        packed_ids
    ) == bool(corpus)
