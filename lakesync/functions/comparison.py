"""Row comparison and hashing.

Strings are compared exactly. Null equals only null, including inside arrays and structs. NaN equals
NaN and 0.0 equals -0.0. Array element order matters; map entry order does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnull,
    lit,
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from lakesync.functions.columns import any_of, column, quote_identifier

# JSON options that preserve microsecond precision in timestamps.
LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def is_orderable(data_type: DataType) -> bool:
    """Check whether Spark can natively compare and sort values of this type."""
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def to_orderable(value: Column, data_type: DataType) -> Column:
    """Make ``value`` orderable by converting maps to sorted entry arrays and variants to JSON."""
    if is_orderable(data_type):
        return value
    if isinstance(data_type, VariantType):
        return to_json(value)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: to_orderable(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        converted_map = transform_values(
            value, lambda _, map_value: to_orderable(map_value, data_type.valueType)
        )
        return sort_array(map_entries(converted_map))
    field_exprs = [
        to_orderable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return when(value.isNotNull(), struct(*field_exprs))


def comparable_struct(
    fields: Sequence[StructField], qualifier: str | None = None
) -> Column:
    """Build an orderable struct from the given columns. It sorts field by field, nulls first."""
    return struct(
        *(
            (
                quote_identifier(field.name, qualifier)
                if is_orderable(field.dataType)
                else to_orderable(column(field.name, qualifier), field.dataType).alias(
                    field.name
                )
            )
            for field in fields
        )
    )


def values_differ(
    left: Column, right: Column, data_type: DataType, null_safe: bool = True
) -> Column:
    """Check whether two values differ. Without ``null_safe``, the result is null if either value is null."""
    left = to_orderable(left, data_type)
    right = to_orderable(right, data_type)
    return ~left.eqNullSafe(right) if null_safe else left != right


def rows_differ(
    fields: Sequence[StructField],
    left_alias: str,
    right_alias: str,
    null_safe: bool = True,
) -> Column:
    """Check whether two aliased rows differ in any of ``fields``.

    Without ``null_safe``, changes to or from null are ignored, as with SQL's ``<>``.
    """
    predicate_template = "NOT {} <=> {}" if null_safe else "{} != {}"
    orderable_columns = [field.name for field in fields if is_orderable(field.dataType)]
    sql_predicates = [
        predicate_template.format(
            quote_identifier(name, left_alias), quote_identifier(name, right_alias)
        )
        for name in orderable_columns
    ]
    converted_predicates = [
        values_differ(
            column(field.name, left_alias),
            column(field.name, right_alias),
            field.dataType,
            null_safe,
        )
        for field in fields
        if field.name not in orderable_columns
    ]
    return any_of(
        [F.expr(" OR ".join(sql_predicates) or "false"), *converted_predicates]
    )


def fingerprint(fields: Sequence[StructField]) -> list[Column]:
    """Compute two independent 64-bit hashes of the given columns. Equal rows produce the same hashes."""
    hash_inputs = [
        expr
        for field in fields
        for expr in _hash_input_exprs(quote_identifier(field.name), field.dataType)
    ]
    return [
        F.expr(f"xxhash64({', '.join([seed, *hash_inputs])})") for seed in ("1", "2")
    ]


def _hash_input_exprs(value_sql: str, data_type: DataType, depth: int = 0) -> list[str]:
    """Build SQL hash inputs with null flags and array sizes, since Spark's hash ignores nulls and array boundaries."""
    lambda_var = f"_item{depth}"
    if isinstance(data_type, MapType):
        entry_type = StructType(
            [
                StructField("key", data_type.keyType),
                StructField("value", data_type.valueType),
            ]
        )
        sorted_entries_sql = (
            f"array_sort(map_entries({value_sql}), (a, b) -> if(a.key < b.key, -1, 1))"
        )
        return _hash_input_exprs(sorted_entries_sql, ArrayType(entry_type), depth)
    if isinstance(data_type, ArrayType):
        element_sql = ", ".join(
            _hash_input_exprs(lambda_var, data_type.elementType, depth + 1)
        )
        value_exprs = [
            f"size({value_sql})",
            f"transform({value_sql}, {lambda_var} -> struct({element_sql}))",
        ]
    elif isinstance(data_type, StructType):
        value_exprs = [
            expr
            for f in data_type
            for expr in _hash_input_exprs(
                quote_identifier(f.name, value_sql), f.dataType, depth
            )
        ]
    else:
        value_exprs = [
            f"to_json({value_sql})" if isinstance(data_type, VariantType) else value_sql
        ]
    return [f"isnull({value_sql})", *value_exprs]


def row_hash(fields: Sequence[StructField], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the given columns. Different seeds give independent hashes.

    Spark's hash skips nulls, so (null, 'a') and ('a', null) would collide. To prevent this, each scalar
    is prefixed with a null flag, and nested values are hashed as JSON, which preserves nulls.
    """
    hash_inputs: list[Column | str] = [lit(seed)]
    for field in fields:
        if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
            hash_inputs.append(
                to_json(comparable_struct([field]), LOSSLESS_JSON_OPTIONS)
            )
        else:
            hash_inputs += [
                isnull(quote_identifier(field.name)),
                quote_identifier(field.name),
            ]
    return xxhash64(*hash_inputs)
