"""Tests for the change feed operators, using a small feed with duplicated records in reverse order."""

from datetime import datetime

import pytest

from lakesync.operators.feed import (
    column_changes,
    find_continuity_violations,
    join_as_of,
    keyed_changes,
    net_changes,
    roll_back,
    validity_periods,
)
from tests.support import assert_same_rows

SCHEMA = "change_id int, commit_version int, change_type string, id int, name string, commit_time timestamp_ntz"
CHANGES = [
    (1, 1, "insert", 1, "a"),
    (2, 2, "update_preimage", 1, "a"),
    (3, 2, "update_postimage", 1, "a"),
    (4, 3, "update_preimage", 1, "a"),
    (5, 3, "update_postimage", 1, None),
    (6, 4, "delete", 2, "b"),
    (7, 5, "insert", 3, "c"),
    (8, 6, "delete", 3, "c"),
    (9, 6, "insert", None, "keyless"),
]


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


@pytest.fixture
def feed(frame):
    return frame(
        SCHEMA, *[(*change, day(change[1])) for change in reversed(CHANGES * 2)]
    )


def test_inserted_then_deleted_key_has_no_net_change(feed):
    assert_same_rows(
        net_changes(feed, "id"), [(1, None, "insert", 5, 3), (2, "b", "delete", 6, 1)]
    )


def test_roll_back_reverts_updates_deletes_and_inserts(frame, feed):
    current_df = frame("id int, name string", (1, None), (3, "c"), (4, "untouched"))
    assert_same_rows(
        roll_back(current_df, feed, "id", day(3)),
        [(1, "a"), (2, "b"), (4, "untouched")],
    )


@pytest.mark.parametrize(
    ("lost", "expected"),
    [(0, []), (2, [(3, 1, "missing_preimage")]), (5, [(4, 1, "missing_postimage")])],
)
def test_missing_preimage_or_postimage_is_reported_once(feed, lost, expected):
    assert_same_rows(
        find_continuity_violations(feed.filter(f"change_id != {lost}"), "id"), expected
    )


def test_as_of_join_returns_state_at_or_before_event_time(frame, feed):
    expected = [
        (1, day(2), 3, "live", "a"),
        (3, day(4), None, "unknown", None),
        (3, day(5), 7, "live", "c"),
        (3, day(9), 8, "deleted", None),
        (3, None, None, "unknown", None),
        (None, day(9), None, "unknown", None),
    ]
    events_df = frame("id int, happened timestamp_ntz", *[row[:2] for row in expected])
    assert_same_rows(join_as_of(events_df, feed, "id", "happened", ["name"]), expected)


def test_noop_update_does_not_open_validity_period(feed):
    periods_df = validity_periods(keyed_changes(feed, "id").distinct(), "id", ["name"])
    expected = [
        (1, "a", day(1), day(3)),
        (1, None, day(3), None),
        (3, "c", day(5), day(6)),
    ]
    assert_same_rows(
        periods_df.select("id", "name", "valid_from", "valid_to"), expected
    )


def test_only_changed_columns_are_logged(feed):
    changes_df = feed.distinct()
    assert_same_rows(
        column_changes(changes_df, changes_df, "id", ["name"]),
        [(4, 5, 1, day(3), "name", "a", None)],
    )
