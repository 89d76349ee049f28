"""Tests for parsing and validating raw lines. The input is synthetic, and many lines are intentionally malformed."""

from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from lakesync import SchemaError
from lakesync.operators.landing import read_csv_records, read_json_records
from tests.support import assert_same_rows

RECORD_SCHEMA = "id bigint, name string, edited timestamp_ntz"
LEAP_DAY = datetime(2024, 2, 29, 23, 59, 59)


def assert_parsed_rows(reader, frame, valid_lines, invalid_lines, skipped=()):
    lines_df = frame(
        "raw_line string",
        *[(line,) for line in [*valid_lines, *invalid_lines, *skipped]],
    )
    expected = [(line, "ok", *record) for line, record in valid_lines.items()]
    expected += [
        (line, status, None, None, None) for line, status in invalid_lines.items()
    ]
    assert_same_rows(reader(lines_df, StructType.fromDDL(RECORD_SCHEMA)), expected)


def test_parses_and_validates_csv_lines(frame):
    valid_lines = {
        "1, a ,2024-02-29 23:59:59": (1, " a ", LEAP_DAY),
        '"007","a,""b""",': (7, 'a,"b"', None),
        '1,a"b,""': (1, 'a"b', None),
    }
    invalid_lines = {
        "1,a": "bad_shape",
        "1,a,,": "bad_shape",
        '1,"a,': "bad_shape",
        '1,"a"b,': "bad_shape",
        ",a,": "bad_id",
        "-1,a,never": "bad_id",
        "1,a,2023-02-29 00:00:00": "bad_time",
        "1,a,2024-02-29": "bad_time",
    }
    assert_parsed_rows(
        read_csv_records,
        frame,
        valid_lines,
        invalid_lines,
        skipped=["", "id,name,edited"],
    )


def test_parses_and_validates_json_lines(frame):
    edited = '"edited": "2024-02-29 23:59:59"'
    valid_lines = {
        f'{{"id": -1, "name": "\\u00e9", {edited}, "other": [1]}}': (-1, "é", LEAP_DAY),
        f'{{"id": 2, "name": null, {edited}}}': (2, None, LEAP_DAY),
        f' {{{edited}, "id": 3}} ': (3, None, LEAP_DAY),
        f'{{"id": 4, "tier": 1, "tier": {{"id": 1, "id": 2}}, {edited}}}': (
            4,
            None,
            LEAP_DAY,
        ),
    }
    invalid_lines = {
        "": "bad_json",
        "[1]": "bad_json",
        f'{{"id": 1, "id": 2, {edited}}}': "bad_json",
        f"{{'id': 1, {edited}}}": "bad_json",
        f'{{"id": 1, {edited}}}, {{"id": 2}}': "bad_json",
        f'{{"id": 1, {edited}': "bad_json",
        f'{{"id": 1, {edited}}} and more': "bad_json",
        f'{{"id": "1", {edited}}}': "bad_id",
        f'{{"id": 1.0, {edited}}}': "bad_id",
        f'{{"id": {2**63}, {edited}}}': "bad_id",
        '{"id": 1}': "bad_time",
        f'{{"id": 1, "name": 5, {edited}}}': "bad_text",
    }
    assert_parsed_rows(read_json_records, frame, valid_lines, invalid_lines)


def test_rejects_schema_with_unsupported_field_type(frame):
    with pytest.raises(SchemaError):
        read_csv_records(
            frame("raw_line string"), StructType.fromDDL("id bigint, weight double")
        )
