"""Strict parsers for single-line CSV and JSON records.

Spark's built-in readers are permissive: they accept unclosed quotes, trailing text after a JSON object,
and numbers in string fields. Loads must detect these errors to quarantine malformed records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    concat_ws,
    from_json,
    get,
    is_variant_null,
    json_object_keys,
    length,
    lit,
    regexp_extract_all,
    replace,
    schema_of_variant,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType, VariantType

# Matches a quoted, unquoted or empty field and its trailing comma. \G forces contiguous matches,
# and the possessive quantifiers keep matching linear in the field length.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"][^,]*+|),'

# Matches a yyyy-MM-dd HH:mm:ss timestamp. Year 0000 is invalid.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

_ID_PATTERN = r"\A[0-9]{1,18}\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_lakesync_seal"


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into raw fields, stopping at the first malformed field."""
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def is_valid_csv_record(line: Column, fields: Column, expected_count: int) -> Column:
    """Check that :func:`split_csv_fields` returned ``expected_count`` fields and consumed the entire line."""
    return (size(fields) == expected_count) & (concat_ws(",", fields) == line)


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_strict_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return when(text.rlike(_ID_PATTERN), text.try_cast("bigint"))


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd HH:mm:ss timestamp, returning null for any other input."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_json_with_sentinel(line: Column, field_names: Sequence[str]) -> Column:
    """Parse a line into a [record, sentinel] array, reading only ``field_names`` from the record, as variants.

    Spark's parser stops after the first JSON value, so a sentinel containing the line's hash is appended.
    It parses as the second element only if the line is exactly one value; see :func:`validated_json_fields`.
    """
    schema = StructType(
        [
            *(StructField(name, VariantType()) for name in field_names),
            StructField(_SENTINEL_FIELD, LongType()),
        ]
    )
    wrapped_json = concat(
        lit("["), line, lit(f',{{"{_SENTINEL_FIELD}":'), xxhash64(line), lit("}]")
    )
    return from_json(wrapped_json, ArrayType(schema), _STRICT_JSON_OPTIONS)


def validated_json_fields(
    line: Column, parsed: Column, field_names: Sequence[str]
) -> Column:
    """Extract the record from the output of :func:`parse_json_with_sentinel`.

    Returns null unless the line is exactly one JSON object with no duplicate keys among ``field_names``.
    """
    matched_keys = F.filter(
        json_object_keys(line), lambda name: name.isin(*field_names)
    )
    has_valid_sentinel = get(parsed, 1)[_SENTINEL_FIELD] == xxhash64(line)
    return when(
        has_valid_sentinel & (size(matched_keys) == size(array_distinct(matched_keys))),
        get(parsed, 0),
    )


def json_value_as(value: Column, type_name: str) -> Column:
    """Cast a variant to 'bigint' or 'string' if its JSON type matches; otherwise return null."""
    return when(
        schema_of_variant(value) == type_name.upper(), value.try_cast(type_name)
    )


def is_json_null_or_missing(value: Column) -> Column:
    """Check whether a field is missing or is a JSON null."""
    return value.isNull() | is_variant_null(value)
