"""Helpers for quoting identifiers, parsing key columns and finding columns common to two DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import StructField

from lakesync.errors import SchemaError

Key = str | Sequence[str]


def parse_key_columns(key: Key) -> list[str]:
    """Parse key column names from a sequence or a comma-separated string."""
    names = (
        [name.strip() for name in key.split(",")] if isinstance(key, str) else list(key)
    )
    if not names or not all(names) or len(set(names)) < len(names):
        raise SchemaError(f"expected one or more different column names, got {key!r}")
    return names


def quote_identifier(name: str, qualifier: str | None = None) -> str:
    """Quote ``name`` with backticks, optionally qualifying it with an alias or parent struct."""
    quoted = "`" + name.replace("`", "``") + "`"
    return f"{qualifier}.{quoted}" if qualifier else quoted


def quote_identifiers(names: Iterable[str], qualifier: str | None = None) -> list[str]:
    """Apply :func:`quote_identifier` to each name."""
    return [quote_identifier(name, qualifier) for name in names]


def sql_text(value: str) -> str:
    """Escape and quote ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str, qualifier: str | None = None) -> Column:
    """Reference a column by its exact name, even if it contains dots or spaces."""
    return col(quote_identifier(name, qualifier))


def require_columns(df: DataFrame, names: Iterable[str], label: str) -> None:
    """Raise :class:`SchemaError` if ``df`` is missing any of the named columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(
            f"the {label} has no column {', '.join(missing)}; it has {df.columns}"
        )


def columns_except(df: DataFrame, excluded: Collection[str]) -> list[str]:
    """Return the column names of ``df`` that are not in ``excluded``, in schema order."""
    return [name for name in df.columns if name not in excluded]


def common_columns(
    source_df: DataFrame, target_df: DataFrame, excluded: Collection[str] = ()
) -> list[str]:
    """Return the column names present in both DataFrames, in target order, omitting ``excluded``."""
    return [
        name
        for name in columns_except(target_df, excluded)
        if name in source_df.columns
    ]


def get_fields(df: DataFrame, names: Iterable[str]) -> list[StructField]:
    """Return the schema fields for the named columns."""
    return [df.schema[name] for name in names]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    conditions = list(conditions)
    return reduce(or_, conditions) if conditions else lit(False)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    conditions = list(conditions)
    return reduce(and_, conditions) if conditions else lit(True)


def any_null(names: Iterable[str], qualifier: str | None = None) -> Column:
    """Check whether any of the named columns is null."""
    return any_of(isnull(name) for name in quote_identifiers(names, qualifier))


def is_true(condition: Column | str) -> Column:
    """Check whether a Column or SQL predicate is true, treating null as false."""
    return (expr(condition) if isinstance(condition, str) else condition).eqNullSafe(
        True
    )
