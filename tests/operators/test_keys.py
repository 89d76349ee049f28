"""Tests for deduplication by key and key quality metrics."""

from lakesync import dedup_by_key, key_quality, latest_by_key
from lakesync.operators.keys import (
    CONFLICT,
    deduplicate_by_key,
    distinct_rows,
    get_mergeable_rows,
)
from tests.support import assert_same_rows, executed_plan

SCHEMA = "id int, stamp int, name string"
ROWS = [
    (1, 1, "z"),
    (1, 2, "a"),
    (1, 2, "b"),
    (1, None, "zz"),
    (2, None, None),
    (2, None, None),
    (None, 1, "x"),
]


def test_latest_by_key_is_independent_of_input_order(frame):
    for rows in (ROWS, ROWS[::-1]):
        latest_df = latest_by_key(frame(SCHEMA, *rows), "id", ["stamp"])
        assert_same_rows(latest_df, [(1, 2, "b"), (2, None, None), (None, 1, "x")])


def test_mergeable_rows_exclude_null_and_conflicting_keys(frame):
    assert_same_rows(get_mergeable_rows(frame(SCHEMA, *ROWS), "id"), [(2, None, None)])


def test_key_quality_distinguishes_duplicates_from_conflicts(frame):
    assert key_quality(frame(SCHEMA, *ROWS), "id").first().asDict() == {
        "total_rows": 7,
        "null_key_rows": 1,
        "distinct_keys": 2,
        "repeated_keys": 2,
        "conflicting_keys": 1,
        "max_rows_per_key": 4,
        "mergeable": False,
    }


def test_deduplicates_rows_with_map_columns(frame):
    df = frame(
        "id int, tags map<int, int>",
        (1, [(1, 1), (2, 2)]),
        (1, [(2, 2), (1, 1)]),
        (1, [(0, 0)]),
    )
    assert_same_rows(distinct_rows(df), [(1, {1: 1, 2: 2}), (1, {0: 0})])
    assert_same_rows(dedup_by_key(df, "id"), [(1, {1: 1, 2: 2})])


def test_deduplication_uses_partial_aggregation_before_shuffle(spark):
    plan = executed_plan(
        deduplicate_by_key(
            spark.range(100).selectExpr("id % 2 AS key", "string(id) AS name"), "key"
        )
    )
    assert "partial_min" in plan.partition("Exchange")[2]


def test_duplicate_keys_conflict_only_when_values_differ(frame):
    nan = float("nan")
    equal_pairs = [
        (
            ([0.0, nan], None, [("a", 1), ("b", 2)]),
            ([-0.0, nan], None, [("b", 2), ("a", 1)]),
        )
    ]
    unequal_pairs = [
        (([1.0], [], None), ([], [1.0], None)),
        (([None, 1.0], None, None), ([1.0, None], None, None)),
        (([], None, None), (None, None, None)),
        ((None, None, [("a", None)]), (None, None, [])),
    ]
    rows = [
        (key, *values)
        for key, pair in enumerate(equal_pairs + unequal_pairs)
        for values in pair
    ]
    deduped_df = deduplicate_by_key(
        frame("id int, a array<double>, b array<double>, c map<string, int>", *rows),
        "id",
    )
    assert_same_rows(
        deduped_df.select("id", CONFLICT), [(key, key > 0) for key in range(5)]
    )
    assert "max(_image" not in executed_plan(deduped_df)
