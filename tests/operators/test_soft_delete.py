"""Tests for the soft-delete sync on DataFrames."""

from datetime import datetime

import pytest

from lakesync import (
    ChangeRule,
    SchemaError,
    changes_since,
    init_soft_target,
    soft_delete_sync,
)
from lakesync.operators.soft_delete import (
    ANY_CHANGE,
    VALUE_CHANGES_ONLY,
    get_active_rows,
    soft_change_sets,
)
from tests.support import assert_same_rows, executed_plan

THEN = datetime(2024, 1, 1)
NOW = datetime(2024, 1, 1, 0, 0, 0, 1)
LATER = datetime(2024, 1, 3)
SOURCE_SCHEMA = "id int, name string"
TARGET_SCHEMA = f"{SOURCE_SCHEMA}, inserted_time timestamp_ntz, updated_time timestamp_ntz, operation string, is_deleted boolean"
LIVE = (THEN, THEN, "inserted", False)
TOMBSTONE = (THEN, THEN, "deleted", True)


@pytest.fixture
def target(frame):
    active_rows = [(1, "same"), (2, "old"), (3, "cleared"), (4, "gone")]
    deleted_rows = [(5, "back"), (6, "back, old"), (7, "long gone")]
    return frame(
        TARGET_SCHEMA,
        *[row + LIVE for row in active_rows],
        *[row + TOMBSTONE for row in deleted_rows],
    )


@pytest.fixture
def source(frame):
    return frame(
        SOURCE_SCHEMA,
        (1, "same"),
        (2, "edited"),
        (3, None),
        (5, "back"),
        (6, "back, edited"),
        (8, "new"),
    )


EXPECTED_FOR_ALL_RULES = [
    (2, "edited", THEN, NOW, "updated", False),
    (4, "gone", THEN, NOW, "deleted", True),
    (6, "back, edited", THEN, NOW, "updated", False),
    (8, "new", NOW, NOW, "inserted", False),
]


def test_active_rows_match_source_after_default_sync(source, target):
    synced_df = soft_delete_sync(source, target, "id", NOW)
    extra_updates = [
        (3, None, THEN, NOW, "updated", False),
        (5, "back", THEN, NOW, "updated", False),
    ]
    assert_same_rows(
        synced_df,
        [
            *EXPECTED_FOR_ALL_RULES,
            *extra_updates,
            (1, "same", *LIVE),
            (7, "long gone", *TOMBSTONE),
        ],
    )
    assert_same_rows(get_active_rows(synced_df), source)


def test_value_changes_only_ignores_nulls_and_unchanged_reinserted_rows(source, target):
    synced_df = soft_delete_sync(source, target, "id", NOW, VALUE_CHANGES_ONLY)
    assert_same_rows(changes_since(synced_df, NOW), EXPECTED_FOR_ALL_RULES)


@pytest.mark.parametrize("rule", [ANY_CHANGE, VALUE_CHANGES_ONLY])
def test_sync_is_idempotent(source, target, rule):
    synced_df = soft_delete_sync(source, target, "id", NOW, rule)
    assert_same_rows(soft_delete_sync(source, synced_df, "id", LATER, rule), synced_df)


def test_change_sets_match_rows_written_by_sync(source, target):
    change_sets = soft_change_sets(source, target, "id", NOW, VALUE_CHANGES_ONLY)
    for changes_df, operation in zip(change_sets, ["inserted", "updated", "deleted"]):
        assert_same_rows(
            changes_df, [row for row in EXPECTED_FOR_ALL_RULES if operation in row]
        )


def test_ignored_column_is_updated_only_when_other_columns_change(frame):
    schema = f"{SOURCE_SCHEMA}, stamp int"
    target = init_soft_target(frame(schema, (1, "a", 1), (2, "b", 1)), THEN)
    source = frame(schema, (1, "a", 2), (2, "c", 2), (2, "c", 3), (2, "c", None))
    synced_df = soft_delete_sync(
        source, target, "id", NOW, ChangeRule(ignore=["stamp"])
    )
    assert_same_rows(get_active_rows(synced_df), [(1, "a", 1), (2, "c", 3)])


def test_rejects_source_column_missing_from_target(frame, target):
    with pytest.raises(SchemaError, match="age"):
        soft_delete_sync(frame(f"{SOURCE_SCHEMA}, age int"), target, "id", NOW)


@pytest.mark.usefixtures("as_if_huge")
def test_change_sets_avoid_full_outer_join_and_prune_columns(spark):
    source, target = (
        spark.range(n, n + 9).selectExpr("id", f"string(id % {n}) AS name")
        for n in (3, 5)
    )
    change_sets = soft_change_sets(source, init_soft_target(target, THEN), "id", NOW)
    insert_plan, update_plan, delete_plan = map(executed_plan, change_sets)
    assert (
        "Inner" in update_plan
        and "FullOuter" not in insert_plan + update_plan + delete_plan
    )
    for plan in (insert_plan, delete_plan):
        right_side = [
            line
            for line in plan.partition("LeftAnti")[2].splitlines()
            if not line.lstrip().startswith(":")
        ]
        assert right_side and not any("name" in line for line in right_side)
