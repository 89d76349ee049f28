"""Tests for diffing two table snapshots."""

import random

import pytest
from pyspark.sql.functions import col, lit

from lakesync import SchemaError, change_feed, changed_rows, snapshot_diff
from lakesync.operators.diff import field_differences
from lakesync.operators.feed import apply_change_feed
from tests.support import assert_same_rows, count_shuffles

SCHEMA = "id int, a string, b double"


def random_table(frame, seed):
    rng = random.Random(seed)
    texts = [None, "", "x"]
    numbers = [None, 1.0, float("nan")]
    return frame(
        SCHEMA,
        *[
            (key, rng.choice(texts), rng.choice(numbers))
            for key in rng.sample(range(80), 60)
        ]
    )


def test_changed_rows_matches_except_distinct(frame):
    source = random_table(frame, 1)
    target = random_table(frame, 2)
    source = source.union(source).union(frame(SCHEMA, (None, None, None)))
    assert_same_rows(
        changed_rows(source.select("b", "id", "a"), target), source.subtract(target)
    )


def test_changed_rows_uses_one_shuffle(spark):
    assert count_shuffles(changed_rows(spark.range(50), spark.range(25))) == 1


def test_rejects_tables_without_common_columns(frame):
    with pytest.raises(SchemaError):
        changed_rows(frame("a int"), frame("b int"))


def test_applying_change_feed_reproduces_new_snapshot(frame):
    old_df = random_table(frame, 3)
    new_df = random_table(frame, 4)
    feed = change_feed(old_df, new_df, "id").withColumns(
        {"commit_version": lit(1), "change_id": col("id")}
    )
    assert_same_rows(apply_change_feed(old_df, feed, "id"), new_df)
    assert change_feed(new_df, new_df, "id").isEmpty()


def test_snapshot_diff_classifies_every_key(frame):
    target = frame(SCHEMA, (1, "x", 1.0), (2, "x", 1.0), (3, "x", 1.0))
    source = frame(
        SCHEMA,
        (1, "x", 1.0),
        (2, None, 2.0),
        (4, "x", 1.0),
        (5, "x", 1.0),
        (5, "y", 1.0),
        (None, "", 0.0),
    )
    expected = [
        (1, "unchanged", ""),
        (2, "update", "a,b"),
        (3, "delete", None),
        (4, "insert", None),
    ]
    assert_same_rows(
        snapshot_diff(source, target, "id"), [*expected, (5, "conflict", None)]
    )


def test_detects_differences_in_nested_fields(frame):
    schema = "id int, outer struct<inner: struct<marks: array<int>>>"
    original, reordered = (
        {"inner": {"marks": marks}} for marks in ([1, None, 2], [2, 1, None])
    )
    target = frame(schema, (1, original), (2, original), (3, None), (4, original))
    source = frame(
        schema, (1, reordered), (2, {"inner": None}), (3, original), (4, original)
    )
    expected = [
        (1, "outer.inner.marks", "reordered"),
        (2, "outer.inner", "cleared"),
        (3, "outer", "filled"),
    ]
    assert_same_rows(field_differences(source, target, "id"), expected)


def test_changed_rows_widens_types_before_comparing(frame):
    double_df = frame("id int, size double", (1, 1.9), (2, 2.0))
    int_df = frame("id bigint, size int", (1, 1), (2, 2))
    assert_same_rows(changed_rows(double_df, int_df), [(1, 1.9)])
    assert_same_rows(changed_rows(int_df, double_df), [(1, 1.0)])
