"""Tests for key parsing, SQL quoting and common columns."""

import pytest

from lakesync import SchemaError
from lakesync.functions.columns import (
    column,
    parse_key_columns,
    common_columns,
    sql_text,
)


@pytest.mark.parametrize("key", ["a,b", " a , b ", ["a", "b"], ("a", "b")])
def test_parses_key_from_sequence_or_comma_separated_string(key):
    assert parse_key_columns(key) == ["a", "b"]


@pytest.mark.parametrize("key", ["", "a,", "a,a", []])
def test_rejects_empty_or_duplicate_key_columns(key):
    with pytest.raises(SchemaError):
        parse_key_columns(key)


@pytest.mark.parametrize("name", ["a b", "a.b", "a`b", "select"])
def test_selects_column_names_that_require_quoting(spark, name):
    assert spark.range(1).toDF(name).select(column(name)).columns == [name]


def test_sql_string_literal_round_trips(spark):
    text = "it's a \\ and a \\'"
    assert spark.sql(f"SELECT {sql_text(text)}").first()[0] == text


def test_common_columns_preserve_target_order(frame):
    assert common_columns(
        frame("a int, b int, c int"), frame("c int, d int, a int")
    ) == ["c", "a"]
