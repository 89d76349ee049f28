"""Tests for the change data feed of a versioned table."""

import pytest

from lakesync import UnknownVersion, delete_rows, table_changes, update_rows
from lakesync.plans.edits import overwrite_merging_schema
from tests.support import assert_same_rows


@pytest.fixture
def numbers(spark, table):
    """Create a table with four files of ten rows each."""
    table("numbers").replace(spark.range(0, 40, 1, 4).selectExpr("id", "id AS value"))
    return table("numbers")


def test_reports_changes_per_version(frame, numbers):
    update_rows(numbers, "id = 5", {"value": "0"})
    delete_rows(numbers, "id = 35")
    numbers.append(frame("id bigint", (99,)))
    expected = [
        (1, "update_preimage", 5, 5),
        (1, "update_postimage", 5, 0),
        (2, "delete", 35, 35),
    ]
    assert_same_rows(
        table_changes(numbers, "id", after=0, until=2).drop("commit_time"), expected
    )
    assert_same_rows(
        table_changes(numbers, "id", after=2),
        [(3, numbers.version().commit_time, "insert", 99, None)],
    )
    assert table_changes(numbers, "id", after=3).isEmpty()


def test_skips_files_shared_between_versions(numbers):
    update_rows(numbers, "id = 5", {"value": "0"})
    assert len(table_changes(numbers, "id", after=0).inputFiles()) == 2


def test_added_column_reports_updates_only_for_non_null_values(numbers):
    overwrite_merging_schema(
        numbers, numbers.read().selectExpr("*", "if(id = 1, 'x', NULL) AS note")
    )
    changes = table_changes(numbers, "id", after=0).select("change_type", "id", "note")
    assert_same_rows(
        changes, [("update_preimage", 1, None), ("update_postimage", 1, "x")]
    )


def test_rejects_unknown_version(numbers):
    with pytest.raises(UnknownVersion):
        table_changes(numbers, "id", after=7)
