"""Tests for schema alignment and schema merging."""

import pytest
from pyspark.sql.types import DataType, StructType

from lakesync import SchemaError
from lakesync.functions.schema import align_columns, is_lossless_cast, merge_schemas
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_columns_and_struct_fields_are_matched_by_name(frame):
    df = frame("place struct<y: int, x: int>, id int", ({"y": 2, "x": 1}, 7))
    schema = StructType.fromDDL(
        "id bigint, note string, place struct<x: int, y: int, z: int>"
    )
    aligned_df = align_columns(df, schema)
    assert aligned_df.schema.simpleString() == schema.simpleString()
    assert_same_rows(aligned_df, [(7, None, (1, 2, None))])


def test_align_columns_rejects_unknown_column(frame):
    with pytest.raises(SchemaError, match="no column surplus"):
        align_columns(frame("id int, surplus int"), StructType.fromDDL("id int"))


def test_merge_schemas_preserves_existing_columns_and_appends_new_ones():
    merged = merge_schemas(
        StructType.fromDDL("a bigint, b string"), StructType.fromDDL("c date, a int")
    )
    assert merged == StructType.fromDDL("a bigint, b string, c date")


@pytest.mark.parametrize("incoming", ["a string", "a bigint", "A int"])
def test_merge_schemas_rejects_incompatible_columns(incoming):
    with pytest.raises(SchemaError):
        merge_schemas(StructType.fromDDL("a int"), StructType.fromDDL(incoming))


@pytest.mark.parametrize(
    ("stored", "incoming", "expected"),
    [
        ("bigint", "int", True),
        ("double", "int", True),
        ("double", "bigint", False),
        ("decimal(14,2)", "int", True),
        ("decimal(14,2)", "decimal(12,1)", True),
        ("decimal(14,2)", "decimal(14,1)", False),
        ("decimal(14,2)", "decimal(10,3)", False),
        ("timestamp_ntz", "timestamp", False),
        ("array<bigint>", "array<int>", True),
        ("map<string, int>", "map<string, bigint>", False),
        ("struct<a: int, b: int>", "struct<b: int>", True),
        ("struct<a: int>", "struct<b: int>", False),
        ("date", "void", True),
    ],
)
def test_is_lossless_cast(stored, incoming, expected):
    assert (
        is_lossless_cast(DataType.fromDDL(stored), DataType.fromDDL(incoming))
        is expected
    )
