"""Test CRF inference against brute-force enumeration, and model accuracy on held-out documents."""

from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import expr, xxhash64

from lakesync.llm import jobs
from lakesync.llm.line_crf import forward_backward, score_quality, train_line_crf
from tests.llm.corpus import documents, generate_junk_text, prose
from tests.support import assert_same_rows, sample_dir


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 6, 8, 12])
    scores = 2 * rng.normal(size=12)
    transitions = rng.normal(size=(2, 2))
    marginals = np.zeros(12)
    pair_counts = np.zeros((2, 2))
    log_partition = 0
    for start, end in pairwise(offsets):
        labellings = np.array(list(product((0, 1), repeat=end - start)))
        weights = np.exp(
            labellings @ scores[start:end]
            + transitions[labellings[:, :-1], labellings[:, 1:]].sum(1)
        )
        log_partition += np.log(weights.sum())
        marginals[start:end] = weights @ labellings / weights.sum()
        np.add.at(
            pair_counts,
            (labellings[:, :-1], labellings[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    for actual, expected in zip(
        forward_backward(scores, transitions, offsets),
        (marginals, pair_counts, log_partition),
    ):
        assert actual == pytest.approx(expected)


def test_lines_are_scored_individually_and_weighted_by_length(docs, frame):
    clean = [prose(n) for n in range(60)]
    junk = [
        f"{generate_junk_text(n, 40)}\n{generate_junk_text(n + 99, 40)}"
        for n in range(60)
    ]
    labels_df = frame(
        "doc_id long, quality int", *((n, int(n < 60)) for n in range(120))
    )
    model = train_line_crf(
        docs(documents(*clean, *junk), "label", "features"), labels_df
    )
    lines = [
        prose(500, 60).replace("\n", " "),
        generate_junk_text(500, 30),
        prose(501, 60).replace("\n", " "),
    ]
    scored_doc = score_quality(
        docs(documents("\n".join(lines)), "score", "label"), model
    ).first()
    assert [round(score) for score in scored_doc.line_scores] == [1, 0, 1]
    assert scored_doc.score == pytest.approx(
        np.average(scored_doc.line_scores, weights=[len(line) + 1 for line in lines])
    )
    assert scored_doc.label == "mine"


def test_scores_every_row(spark, corpus_dir, corpus):
    rows = jobs.quality_classifier(spark, corpus_dir).collect()
    expected = [
        (doc_id, doc_id is not None and crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, _ in corpus
    ]
    assert_same_rows([(row.doc_id, row.held_out) for row in rows], expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    input_dir = sample_dir("sf0.01")
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet")
    scored_df = jobs.quality_classifier(spark, input_dir)
    class_means_df = (
        scored_df.join(labels_df, "doc_id")
        .filter("held_out")
        .groupBy("quality")
        .avg("predicted")
    )
    assert dict(class_means_df.collect()) == pytest.approx({0: 0, 1: 1}, abs=0.05)

    (tmp_path / "documents.parquet").symlink_to(f"{input_dir}/documents.parquet")
    flipped_label = expr(
        "if(crc32(binary(string(doc_id))) % 3 = 1, 1 - quality, quality)"
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(jobs.quality_classifier(spark, str(tmp_path)), scored_df)


def test_oversized_or_duplicate_documents_do_not_dominate_training_sample(docs, frame):
    labels_df = frame(
        "doc_id long, quality int", *((doc_id, doc_id % 2) for doc_id in range(40))
    )
    oversized_id, duplicate_id = (
        row.doc_id for row in labels_df.orderBy(xxhash64("doc_id")).take(2)
    )
    texts = [
        prose(doc_id) if doc_id % 2 else generate_junk_text(doc_id)
        for doc_id in range(40)
    ]
    texts[oversized_id] += "\n" * 600
    rows = documents(*texts)
    model = train_line_crf(
        docs(rows + [rows[duplicate_id]] * 600), labels_df, max_lines=500
    )
    clean, junk = (
        score_quality(docs(documents(prose(100), generate_junk_text(100))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert clean.score > 0.8 and junk.score < 0.2
