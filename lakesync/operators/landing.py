"""Parse raw lines into typed records with a validation verdict, without shuffling or dropping bad records.

Input rows hold their text in ``raw_line``; other columns pass through. The record schema supports
IDs (``bigint``), which are required, timestamps (``timestamp_ntz``) and strings. The parsed
columns are null unless the verdict is 'ok'.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnull, lit, struct, when
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from lakesync.errors import SchemaError
from lakesync.functions import records
from lakesync.functions.columns import any_null, any_of, column, quote_identifiers
from lakesync.operators.validation import OK, VERDICT, apply_validation_rules

LINE_ID = "line_id"
FILE_NAME = "file_name"
LANDED_TIME = "landed_time"
RAW_LINE = "raw_line"


def read_csv_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV lines, skipping empty lines and headers.

    The verdict is 'bad_shape' (malformed quoting or the wrong number of fields), 'bad_id', 'bad_time'
    or 'ok'. Fields are not trimmed, and empty fields become null.
    """
    id_cols, timestamp_cols, string_cols = _group_columns_by_type(schema)
    line, fields = col(RAW_LINE), col("_fields")
    raw_values = [
        records.unquote_csv_field(get(fields, i)).alias(name)
        for i, name in enumerate(schema.names)
    ]
    parsed = (
        lines.filter((line != "") & ~line.startswith(f"{schema.names[0]},"))
        .withColumn("_fields", records.split_csv_fields(line))
        .withColumn("_raw", struct(*raw_values))
        .withColumns(
            {
                **{
                    name: records.parse_strict_id(column(name, "_raw"))
                    for name in id_cols
                },
                **{
                    name: records.parse_strict_timestamp(column(name, "_raw"))
                    for name in timestamp_cols
                },
                **{name: column(name, "_raw") for name in string_cols},
            }
        )
    )
    reject_rules = {
        "bad_shape": ~records.is_valid_csv_record(line, fields, len(schema)),
        "bad_id": any_null(id_cols),
        "bad_time": any_of(
            column(name).isNull() & column(name, "_raw").isNotNull()
            for name in timestamp_cols
        ),
    }
    return _validate_parsed_lines(lines, parsed, schema, reject_rules)


def read_json_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines that each contain one JSON object. Fields not in the schema are ignored.

    The verdict is 'bad_json' (not exactly one object, or a duplicated schema field), 'bad_id', 'bad_time'
    (timestamps are required), 'bad_text' (neither a string, null nor missing) or 'ok'.
    """
    id_cols, timestamp_cols, string_cols = _group_columns_by_type(schema)
    line = col(RAW_LINE)
    parsed = (
        lines.withColumn(
            "_sealed", records.parse_json_with_sentinel(line, schema.names)
        )
        .withColumn(
            "_raw", records.validated_json_fields(line, col("_sealed"), schema.names)
        )
        .withColumns(
            {
                **{
                    name: records.json_value_as(column(name, "_raw"), "bigint")
                    for name in id_cols
                },
                **{
                    name: records.json_value_as(column(name, "_raw"), "string")
                    for name in [*timestamp_cols, *string_cols]
                },
            }
        )
        .withColumns(
            {
                name: records.parse_strict_timestamp(column(name))
                for name in timestamp_cols
            }
        )
    )
    reject_rules = {
        "bad_json": isnull("_raw"),
        "bad_id": any_null(id_cols),
        "bad_time": any_null(timestamp_cols),
        "bad_text": any_of(
            column(name).isNull()
            & ~records.is_json_null_or_missing(column(name, "_raw"))
            for name in string_cols
        ),
    }
    return _validate_parsed_lines(lines, parsed, schema, reject_rules)


def _group_columns_by_type(schema: StructType) -> tuple[list[str], ...]:
    supported_types = (LongType(), TimestampNTZType(), StringType())
    for field in schema:
        if field.dataType not in supported_types:
            raise SchemaError(
                f"cannot read {field.simpleString()}: use bigint, timestamp_ntz or string"
            )
    return tuple(
        [field.name for field in schema if field.dataType == data_type]
        for data_type in supported_types
    )


def _validate_parsed_lines(
    lines: DataFrame,
    parsed: DataFrame,
    schema: StructType,
    reject_rules: Mapping[str, Column],
) -> DataFrame:
    validated = apply_validation_rules(
        parsed.withColumn(VERDICT, lit(OK)), reject_rules
    )
    is_ok = col(VERDICT) == OK
    record_cols = [when(is_ok, column(name)).alias(name) for name in schema.names]
    return validated.select(*quote_identifiers(lines.columns), VERDICT, *record_cols)
