"""Tests for value comparison and row hashing."""

import pytest
from pyspark.sql.functions import col

from lakesync.functions.comparison import row_hash, values_differ


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ("'a'", "'A'", True),
        ("'a'", "'a '", True),
        ("''", "string(NULL)", True),
        ("string(NULL)", "string(NULL)", False),
        ("double('NaN')", "double('NaN')", False),
        ("array(0.0D)", "array(double('-0.0'))", False),
        ("array(1, 2)", "array(2, 1)", True),
        ("array(1, NULL)", "array(1, NULL)", False),
        ("named_struct('a', int(NULL))", "CAST(NULL AS struct<a: int>)", True),
        ("map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)", False),
        ("map('a', 1)", "map('a', int(NULL))", True),
        (
            "array(named_struct('m', map(1, 2, 3, 4)))",
            "array(named_struct('m', map(3, 4, 1, 2)))",
            False,
        ),
        (
            """parse_json('{"a": 1, "b": 2}')""",
            """parse_json('{"b": 2, "a": 1}')""",
            False,
        ),
        ("parse_json('1')", """parse_json('"1"')""", True),
    ],
)
def test_values_differ(spark, left, right, expected):
    df = spark.range(1).selectExpr(f"{left} AS a", f"{right} AS b")
    assert (
        df.select(values_differ(col("a"), col("b"), df.schema["a"].dataType)).first()[0]
        is expected
    )


def test_row_hash_is_sensitive_to_column_and_array_position(frame):
    df = frame(
        "a string, b string, marks array<string>",
        ("x", None, None),
        (None, "x", None),
        ("x", "", None),
        ("", "x", None),
        (None, None, None),
        (None, None, []),
        (None, None, ["x", None]),
        (None, None, [None, "x"]),
    )
    assert df.select(row_hash(df.schema.fields)).distinct().count() == df.count()
