"""Test that extra columns pass through every operator and stage, regardless of name or type."""

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from lakesync.llm.line_crf import score_quality, train_line_crf
from lakesync.llm.prefix_counts import truncate, with_prefix_counts
from lakesync.llm.secret_scan import (
    find_secrets,
    generate_training_samples,
    train_randomness_model,
)
from lakesync.llm.substring_dedup import dedup_substrings
from tests.llm.corpus import documents, prose

# Names that the operators use for temporary columns and lambda variables, and names that need quoting.
EXTRA_COLUMN_NAMES = "_salt count col pos key value x id span line lines label group range size Own a.b a`b".split()


@pytest.fixture
def table(docs):
    return docs(
        documents(prose(1), prose(1), prose(2), None), *EXTRA_COLUMN_NAMES
    ).withColumn("tags", expr("map('a', 1)"))


def assert_passed_through(result_df):
    rows = result_df.collect()
    assert rows and all(
        row.tags == {"a": 1} and {row[name] for name in EXTRA_COLUMN_NAMES} == {"mine"}
        for row in rows
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_cleaning_stages(spark, table, name):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, table, "unused")
    assert result_df.dtypes == table.dtypes
    assert_passed_through(result_df)


def test_secret_scan(table):
    assert_passed_through(
        find_secrets(
            table,
            train_randomness_model(generate_training_samples(table, code_names=10)),
        )
    )


def test_quality_scores(table):
    assert_passed_through(
        score_quality(
            table, train_line_crf(table, table.selectExpr("*", "doc_id % 2 AS quality"))
        )
    )


def test_truncation(table, byte_bpe):
    assert_passed_through(truncate(with_prefix_counts(table, byte_bpe), budget=5))


def test_substring_dedup(table):
    assert_passed_through(dedup_substrings(table))
