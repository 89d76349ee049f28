"""Schema alignment by column name and additive schema evolution."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, transform, transform_values, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from lakesync.errors import SchemaError
from lakesync.functions.columns import column, quote_identifier

# Decimal precision required to represent each integer type.
_INTEGER_PRECISION = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}
_EXACT_IN_DOUBLE = {"tinyint", "smallint", "int", "float"}


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast ``df`` to match ``schema``. Missing columns become null; unknown columns raise an error."""
    unknown_columns = [name for name in df.columns if name not in schema.names]
    if unknown_columns:
        raise SchemaError(
            f"the table has no column {', '.join(unknown_columns)}; it has {schema.names}"
        )
    if df.schema.simpleString() == schema.simpleString():
        return df
    return select_and_cast(df, schema)


def select_and_cast(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Select ``fields`` from ``df`` and cast them to their declared types, filling missing columns with null."""
    return df.select(*(_align_column(df, field) for field in fields))


def cast_like(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Cast the columns shared with ``target_df`` to its types, even if this loses precision."""
    target_schema = target_df.schema
    return select_and_cast(
        df,
        [
            target_schema[field.name] if field.name in target_schema.names else field
            for field in df.schema
        ],
    )


def require_lossless_cast(target_schema: StructType, source_schema: StructType) -> None:
    """Raise :class:`SchemaError` if a source column cannot be cast losslessly to its target type."""
    for field in source_schema:
        if field.name in target_schema.names and not is_lossless_cast(
            target_schema[field.name].dataType, field.dataType
        ):
            raise SchemaError(
                f"column {field.name} is {target_schema[field.name].dataType.simpleString()}"
                f" and cannot take {field.dataType.simpleString()}"
            )


def _align_column(df: DataFrame, field: StructField) -> Column | str:
    target_type = StructType([field]).toNullable()[0].dataType
    if field.name not in df.columns:
        return lit(None).cast(target_type).alias(field.name)
    source_type = df.schema[field.name].dataType
    if source_type.simpleString() == target_type.simpleString():
        return quote_identifier(field.name)
    return _cast_by_name(column(field.name), source_type, target_type).alias(field.name)


def _cast_by_name(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast ``value``, matching struct fields by name. Spark's built-in cast matches them by position."""
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        field_exprs = [
            (
                _cast_by_name(
                    value[field.name], source_type[field.name].dataType, field.dataType
                )
                if field.name in source_type.names
                else lit(None)
            )
            for field in target_type
        ]
        value = when(value.isNotNull(), struct(*field_exprs))
    elif isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        nested_types = source_type.elementType, target_type.elementType
        value = transform(value, lambda element: _cast_by_name(element, *nested_types))
    elif isinstance(source_type, MapType) and isinstance(target_type, MapType):
        nested_types = source_type.valueType, target_type.valueType
        value = transform_values(
            value, lambda _, map_value: _cast_by_name(map_value, *nested_types)
        )
    return value.cast(target_type)


def merge_schemas(target_schema: StructType, source_schema: StructType) -> StructType:
    """Return ``target_schema`` with any new columns from ``source_schema`` appended.

    Existing columns keep their position and type. Raises :class:`SchemaError` if a source column
    cannot be cast losslessly to its target type.
    """
    names_by_lowercase = {name.lower(): name for name in target_schema.names}
    new_fields = []
    for field in source_schema:
        if field.name.lower() not in names_by_lowercase:
            new_fields.append(field)
        elif field.name not in target_schema.names:
            raise SchemaError(
                f"{field.name} and {names_by_lowercase[field.name.lower()]} differ only in case"
            )
    require_lossless_cast(target_schema, source_schema)
    return StructType([*target_schema, *new_fields]).toNullable()


def is_lossless_cast(target_type: DataType, source_type: DataType) -> bool:
    """Check whether every value of ``source_type`` can be cast to ``target_type`` without loss."""
    target_name = target_type.simpleString()
    source_name = source_type.simpleString()
    if target_name == source_name or isinstance(source_type, NullType):
        return True
    if target_name in _INTEGER_PRECISION and source_name in _INTEGER_PRECISION:
        return _INTEGER_PRECISION[target_name] >= _INTEGER_PRECISION[source_name]
    if isinstance(target_type, DecimalType) and source_name in _INTEGER_PRECISION:
        return (
            target_type.precision - target_type.scale >= _INTEGER_PRECISION[source_name]
        )
    if type(target_type) is not type(source_type):
        return target_name == "double" and source_name in _EXACT_IN_DOUBLE
    if isinstance(target_type, StringType):
        return True
    if isinstance(target_type, DecimalType):
        return (
            0
            <= target_type.scale - source_type.scale
            <= target_type.precision - source_type.precision
        )
    if isinstance(target_type, ArrayType):
        return is_lossless_cast(target_type.elementType, source_type.elementType)
    if isinstance(target_type, MapType):
        keys_compatible = is_lossless_cast(target_type.keyType, source_type.keyType)
        return keys_compatible and is_lossless_cast(
            target_type.valueType, source_type.valueType
        )
    return isinstance(target_type, StructType) and all(
        field.name in target_type.names
        and is_lossless_cast(target_type[field.name].dataType, field.dataType)
        for field in source_type
    )
