"""Tests for table updates, deletes, merges and overwrites, including which files they rewrite."""

import pytest

from lakesync import (
    KeyViolation,
    SchemaError,
    delete_rows,
    merge_batch_into,
    update_rows,
    when_matched,
    when_not_matched,
    when_not_matched_by_source,
)
from lakesync.plans.edits import (
    BROADCAST_BYTES,
    overwrite_merging_schema,
    write_batch_merge,
)
from lakesync.sources.table import FILE
from tests.support import assert_same_rows

SCHEMA = "id bigint, value bigint"


@pytest.fixture
def numbers(spark, table):
    """Create a table with four files of ten rows each."""
    table("numbers").replace(spark.range(0, 40, 1, 4).selectExpr("id", "id AS value"))
    return table("numbers")


def count_unchanged_files(table):
    initial_files, current_files = (
        table.scan_with_files(table.version(number)).select(FILE)
        for number in (0, None)
    )
    return initial_files.intersect(current_files).count()


def test_update_and_delete_rewrite_only_affected_files(numbers):
    update_rows(numbers, "id = 5", {"value": "-value"})
    assert count_unchanged_files(numbers) == 3
    delete_rows(numbers, "id >= 30")
    assert count_unchanged_files(numbers) == 2
    assert_same_rows(numbers.read(), [(n, -n if n == 5 else n) for n in range(30)])


def test_delete_without_matches_creates_no_version(numbers):
    assert delete_rows(numbers, "id < 0").number == 0


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_batch_merge_gives_same_result_with_and_without_broadcast(
    frame, numbers, broadcast_bytes
):
    batch = frame(SCHEMA, (1, -1), (1, -1), (2, None), (99, 99))
    base_version = numbers.version()
    clauses = [
        when_matched("source.value IS NULL").delete(),
        when_matched().update_all(),
        when_not_matched().insert_all(),
    ]
    merged = write_batch_merge(
        numbers, base_version, batch, "id", clauses, broadcast_bytes
    )
    numbers.commit(merged.successor("merge"))
    assert_same_rows(
        numbers.read(), [(0, 0), (1, -1), (99, 99), *[(n, n) for n in range(3, 40)]]
    )
    assert count_unchanged_files(numbers) == 3


def test_empty_batch_rewrites_no_files(frame, numbers):
    merge_batch_into(numbers, frame(SCHEMA), "id", [when_matched().delete()])
    assert count_unchanged_files(numbers) == 4


def test_batch_merge_rejects_conflicting_keys_and_not_matched_by_source(frame, numbers):
    with pytest.raises(KeyViolation):
        merge_batch_into(
            numbers, frame(SCHEMA, (1, 1), (1, 2)), "id", [when_matched().delete()]
        )
    with pytest.raises(ValueError, match="missing from the source"):
        merge_batch_into(
            numbers,
            frame(SCHEMA, (1, 1)),
            "id",
            [when_not_matched_by_source().delete()],
        )


def test_overwrite_merges_schema_and_rejects_incompatible_types(frame, numbers, table):
    overwrite_merging_schema(numbers, frame("note string, id int", ("a", 1)))
    assert table("numbers").read().dtypes == [
        ("id", "bigint"),
        ("value", "bigint"),
        ("note", "string"),
    ]
    with pytest.raises(SchemaError):
        overwrite_merging_schema(numbers, frame("id string", ("one",)))
    assert_same_rows(numbers.read(), [(1, None, "a")])
