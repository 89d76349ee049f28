"""Tests for key-range checksums and incremental aggregation from a change feed."""

from decimal import Decimal

from lakesync import change_feed
from lakesync.operators.reconcile import (
    compare_key_ranges,
    compute_group_totals,
    apply_changes_to_totals,
)
from tests.support import assert_same_rows


def test_checksum_ignores_order_and_duplicates_but_detects_swapped_values(frame):
    source = frame(
        "id int, name string",
        (-1, "a"),
        (-10, "b"),
        (-1, "a"),
        (0, "x"),
        (9, "y"),
        (10, None),
    )
    stage_df = frame(
        "name string, id bigint", ("b", -10), ("a", -1), ("y", 0), ("x", 9)
    )
    comparison_df = compare_key_ranges(source, stage_df, "id", width=10).drop(
        "source_checksum", "stage_checksum"
    )
    assert_same_rows(
        comparison_df, [(-1, 2, 2, False), (0, 2, 2, True), (1, 1, 0, True)]
    )


def test_group_key_change_updates_old_and_new_group_totals(frame):
    schema = "id int, owner string, paid decimal(5,2)"
    old_df = frame(schema, (1, "a", Decimal(5)), (2, "b", None), (3, None, Decimal(9)))
    new_df = frame(schema, (1, "b", Decimal(7)), (2, "b", None))
    totals_df = apply_changes_to_totals(
        compute_group_totals(old_df, "owner", "paid"),
        change_feed(old_df, new_df, "id"),
        "owner",
        "paid",
    )
    assert_same_rows(totals_df, [("a", 0, 0, -1, -5), ("b", 2, 7, 1, 7)])
