"""Tests for UPDATE, DELETE and INSERT on DataFrames."""

import pytest

from lakesync import SchemaError, delete_where, insert_rows, update_where
from tests.support import assert_same_rows

SCHEMA = "a int, b int"


def test_update_reads_original_values_and_skips_null_conditions(frame):
    swapped_df = update_where(
        frame(SCHEMA, (1, 2), (4, 3), (None, 5)), "a < b", {"a": "b", "b": "a"}
    )
    assert_same_rows(swapped_df, [(2, 1), (4, 3), (None, 5)])


def test_delete_keeps_rows_with_null_condition(frame):
    df = frame(SCHEMA, (1, 0), (1, 0), (2, 0), (2, 0), (None, 0))
    assert_same_rows(delete_where(df, "a IN (1, NULL)"), [(2, 0), (2, 0), (None, 0)])


def test_insert_resolves_columns_by_name(frame):
    assert_same_rows(
        insert_rows(frame(SCHEMA, (1, 2)), frame("b int", (3,))), [(1, 2), (None, 3)]
    )


def test_rejects_unknown_columns(frame):
    with pytest.raises(SchemaError):
        insert_rows(frame(SCHEMA), frame("c int"))
    with pytest.raises(SchemaError):
        update_where(frame(SCHEMA), "true", {"c": "1"})
