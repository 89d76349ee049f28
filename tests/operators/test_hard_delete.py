"""Tests for the hard-delete sync on DataFrames."""

from datetime import datetime
from decimal import Decimal

import pytest

from lakesync import (
    SchemaError,
    cast_like,
    hard_change_sets,
    hard_delete_sync,
    hard_upsert,
)
from lakesync.operators.hard_delete import init_stage
from tests.support import assert_same_rows, executed_plan, count_shuffles

THEN = datetime(2024, 1, 1)
NOW = datetime(2024, 1, 2, 0, 0, 0, 123456)
SOURCE_SCHEMA = "id int, name string"


def test_sync_inserts_updates_retains_and_deletes_rows(frame):
    target = frame(
        f"{SOURCE_SCHEMA}, queue string",
        (1, "same", "q"),
        (2, "old", "q"),
        (3, None, "q"),
        (4, "gone", "q"),
    )
    source = frame(
        "name string, id int, extra int",
        ("same", 1, 0),
        (None, 2, 0),
        ("filled", 3, 0),
        ("new", 5, 0),
    )
    stage_df, deleted_df = hard_delete_sync(source, init_stage(target, THEN), "id", NOW)
    expected = [
        (1, "same", "q", 0, THEN, THEN),
        (2, None, "q", 0, THEN, NOW),
        (3, "filled", "q", 0, THEN, NOW),
        (5, "new", None, 0, NOW, NOW),
    ]
    assert_same_rows(stage_df, expected)
    assert_same_rows(deleted_df, [(4, "gone", "q", 1, THEN, NOW)])


def test_change_sets_contain_only_changed_rows(frame):
    target = init_stage(
        frame(SOURCE_SCHEMA, (1, "same"), (2, "old"), (3, "gone")), THEN
    )
    change_sets = hard_change_sets(
        frame(SOURCE_SCHEMA, (1, "same"), (2, "edited"), (4, "new"), (None, "keyless")),
        target,
        "id",
        NOW,
    )
    assert_same_rows(change_sets.inserts, [(4, "new", 0, NOW, NOW)])
    assert_same_rows(change_sets.updates, [(2, "edited", 0, THEN, NOW)])
    assert_same_rows(change_sets.deletes, [(3, "gone", 1, THEN, NOW)])


def test_upsert_does_not_delete_rows(frame):
    stage_df = hard_upsert(
        frame(SOURCE_SCHEMA, (2, "b")),
        init_stage(frame(SOURCE_SCHEMA, (1, "a")), THEN),
        "id",
        NOW,
    )
    assert_same_rows(stage_df, [(1, "a", 0, THEN, THEN), (2, "b", 0, NOW, NOW)])


def test_source_keys_determine_deletes_for_filtered_view(frame):
    target = init_stage(
        frame(SOURCE_SCHEMA, (1, "hidden"), (2, "gone"), (3, "old")), THEN
    )
    view_df = frame(SOURCE_SCHEMA, (3, "edited"), (4, "stray"), (5, "new"))
    keys_df = frame("id int", (1,), (1,), (5,), (None,))
    stage_df, deleted_df = hard_delete_sync(
        view_df, target, "id", NOW, source_keys=keys_df
    )
    assert_same_rows(stage_df, [(1, "hidden", 0, THEN, THEN), (5, "new", 0, NOW, NOW)])
    assert_same_rows(
        deleted_df,
        [
            (2, "gone", 1, THEN, NOW),
            (3, "edited", 1, THEN, NOW),
            (4, "stray", 1, NOW, NOW),
        ],
    )


def test_source_audit_columns_are_neither_compared_nor_copied(frame):
    target = init_stage(frame(SOURCE_SCHEMA, (1, "a")), THEN)
    stage_df, _ = hard_delete_sync(
        init_stage(frame(SOURCE_SCHEMA, (1, "a")), datetime(1999, 1, 1)),
        target,
        "id",
        NOW,
    )
    assert_same_rows(stage_df, target)


def test_narrower_stage_type_requires_explicit_cast(frame):
    target = init_stage(frame("id int, price decimal(5,1)", (1, Decimal("2.0"))), THEN)
    source = frame("id int, price double", (1, 2.04))
    with pytest.raises(SchemaError, match="cannot take double"):
        hard_delete_sync(source, target, "id", NOW)
    stage_df, _ = hard_delete_sync(cast_like(source, target), target, "id", NOW)
    assert_same_rows(stage_df, target)


def test_map_comparison_ignores_entry_order(frame):
    schema = "id int, tags map<string, int>"
    target = init_stage(frame(schema, (1, [("a", 1), ("b", 2)]), (2, [("a", 1)])), THEN)
    source = frame(
        schema, (1, [("b", 2), ("a", 1)]), (1, [("a", 1), ("b", 2)]), (2, [("a", None)])
    )
    stage_df, _ = hard_delete_sync(source, target, "id", NOW)
    assert_same_rows(
        stage_df.select("tags", "row_updated_time"),
        [({"a": 1, "b": 2}, THEN), ({"a": None}, NOW)],
    )


def test_supports_key_only_table(frame):
    stage_df, deleted_df = hard_delete_sync(
        frame("id int", (2,), (2,)), init_stage(frame("id int", (1,)), THEN), "id", NOW
    )
    assert_same_rows(stage_df.union(deleted_df), [(2, 0, NOW, NOW), (1, 1, THEN, NOW)])


def test_rejects_stage_without_audit_columns(frame):
    with pytest.raises(SchemaError, match="row_inserted_time"):
        hard_delete_sync(frame(SOURCE_SCHEMA), frame(SOURCE_SCHEMA), "id", NOW)


@pytest.mark.usefixtures("as_if_huge")
def test_view_and_source_keys_share_one_shuffle_and_one_join(spark):
    view_df, keys_df, target = (
        spark.range(n).selectExpr("id", "string(id) AS name") for n in (40, 50, 60)
    )
    stage_df, _ = hard_delete_sync(
        view_df, init_stage(target, THEN), "id", NOW, source_keys=keys_df
    )
    assert count_shuffles(stage_df) == 2 and executed_plan(stage_df).count("Join") == 1
