"""Test the base quality rules against a Python reference, and the fertility bands on clean and corrupted text."""

import math
import random
from collections import Counter

import pytest

from lakesync.llm import jobs
from lakesync.llm.fertility import (
    SCRIPTS,
    SCRIPT_BASELINES,
    evaluate_fertility,
    measure_fertility,
)
from tests.llm.corpus import documents, generate_junk_text, prose, row, split_words
from tests.llm.scripts import PASSAGES
from tests.support import assert_same_rows, sample_dir

# Transliterates the synthetic prose to simulate a language written in another script.
CYRILLIC = str.maketrans("abcdefghiklmnoprstuv", "абцдефгхиклмнопрстув")


def apply_base_rules(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeats = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeats,
    )
    return *counts, len(words) < 20 or 100 * repeats > 30 * len(words)


def test_job_applies_base_rules(spark, corpus_dir, corpus):
    rows = jobs.quality_rules(spark, corpus_dir).collect()
    assert_same_rows(
        [doc[:7] for doc in rows],
        [(doc_id, *apply_base_rules(text or "")) for doc_id, text in corpus],
    )
    assert all(
        doc.kept == (not doc.base_failed and not doc.outside_bands) for doc in rows
    )


def test_fertility_metrics_match_tokenizer_output(docs):
    vocabularies = jobs.load_fertility_vocabularies()
    words = "the cat and the 漢 𝔘 naïve cat".split()
    metrics = (
        measure_fertility(docs(documents("\n ".join(words))), vocabularies)
        .first()
        .fertility
    )
    tokenizer = vocabularies["pieces"].tokenizer
    ids = tokenizer.encode(" ".join(words))
    collision_pairs = sum(count * (count - 1) for count in Counter(ids).values())
    entropy = -math.log2((collision_pairs + 1) / (len(ids) * (len(ids) - 1) + 1))
    expected = (
        len(ids),
        len("".join(words)) / len(ids),
        sum(tokenizer.is_byte(ids)) / len(ids),
        entropy,
    )
    assert tuple(metrics.pieces) == pytest.approx(expected)
    assert metrics.bytes.n_tokens == len(
        vocabularies["bytes"].tokenizer.encode(" " + " ".join(words))
    )
    assert metrics.pieces.fallback_share > 0 and metrics.bytes.fallback_share > 0


def test_bands_are_applied_per_language_and_script(docs):
    rng = random.Random(0)
    clean = [row(n, prose(n)) for n in range(60)]
    clean += [
        row(n, prose(n).lower().translate(CYRILLIC), "ru") for n in range(60, 120)
    ]
    clean += [
        row(120, prose(120), None),
        row(121, prose(121), "rare"),
        row(122, prose(122).translate(CYRILLIC)),
    ]
    # Deliberately corrupted texts. One repeats often enough to dominate the bands if duplicates were counted.
    garbled = " ".join(
        word + chr(rng.randint(0x10000, 0x100FA)) for word in split_words(prose(200))
    )
    corrupt = [
        row(200, garbled),
        row(201, generate_junk_text(3), None),
        *(row(n, generate_junk_text(2)) for n in range(202, 400)),
    ]
    docs_df = docs(clean + corrupt, "kept", "scope", "quartiles", "fertility")
    results = {
        doc.doc_id: doc
        for doc in evaluate_fertility(
            docs_df, jobs.load_fertility_vocabularies()
        ).collect()
    }
    assert {doc_id for doc_id, doc in results.items() if doc.kept} == set(range(123))
    assert "pieces_fallback_share" in results[200].outside_bands
    assert "pieces_token_entropy" in results[201].outside_bands
    assert (results[122].script, results[122].scope) == ("Cyrillic", "mine")


def test_script_with_few_documents_falls_back_to_fixed_band(docs):
    rng = random.Random(0)
    clean = list(PASSAGES.values())
    # Synthetic, deliberately corrupted texts: words padded with a repeated control character, and numbers only.
    corrupt = [
        " ".join(word + "\x01" * 60 for word in split_words(text)) for text in clean
    ]
    corrupt.append(" ".join(str(rng.randrange(10**6)) for _ in range(200)))
    results = evaluate_fertility(
        docs(documents(*clean, *corrupt)), jobs.load_fertility_vocabularies()
    ).collect()
    assert (
        {doc.script for doc in results} == {*SCRIPTS, "Other"} == set(SCRIPT_BASELINES)
    )
    assert not any(doc.base_failed for doc in results)
    assert {doc.text for doc in results if doc.kept} == set(clean)


def test_keeps_documents_labelled_clean_and_filters_most_junk(spark):
    labels_df = spark.read.parquet(f"{sample_dir('sf0.01')}/labels.parquet")
    result_df = (
        jobs.quality_rules(spark, sample_dir("sf0.01"))
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        result_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.25
