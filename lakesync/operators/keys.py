"""Key-based deduplication and key quality checks.

These operators use aggregations with a fixed-size result per key. Partial aggregation runs before
the shuffle, so even a hot key covering a third of a table costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit, max_by, min_by, struct, when

from lakesync.functions.columns import (
    Key,
    any_null,
    get_fields,
    parse_key_columns,
    columns_except,
    quote_identifier,
    quote_identifiers,
    require_columns,
)
from lakesync.functions.comparison import fingerprint, is_orderable, comparable_struct
from lakesync.functions.schema import select_and_cast
from lakesync.operators.skew import join_lookup

ROW_COUNT = "_row_count"
CONFLICT = "_conflict"
LISTED = "_listed"

NULL_KEY = "null_key"
CONFLICTING_KEY = "conflicting_key"


def deduplicate_by_key(
    rows: DataFrame,
    key: Key,
    ignore_cols: Collection[str] = (),
    reference_keys: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key, with its ``ROW_COUNT`` and a ``CONFLICT`` flag set if its rows differ.

    A key's rows are identical when their minimum and maximum 128-bit fingerprints are equal, which takes
    a single shuffle of one row per key. Columns in ``ignore_cols`` may differ and take their maximum value.

    With ``reference_keys``, the same shuffle sets ``LISTED`` to whether the key exists in that table.
    A key found only in ``reference_keys`` gets a row of nulls with a count of 0.
    """
    key = parse_key_columns(key)
    require_columns(rows, [*key, *ignore_cols], "source")
    value_cols = columns_except(rows, [*key, *ignore_cols])
    row_agg = (
        F.min("_image")
        if _all_orderable(rows, value_cols)
        else min_by(struct(*quote_identifiers(value_cols)), "_image")
    )
    hash_high, hash_low = fingerprint(get_fields(rows, value_cols))
    hashed = rows.withColumns(
        {
            "_image": comparable_struct(get_fields(rows, value_cols)),
            "_high": hash_high,
            "_low": hash_low,
        }
    )
    agg_exprs = [
        f"NOT (min(_high) <=> max(_high) AND min(_low) <=> max(_low)) AS {CONFLICT}",
        f"count(_high) AS {ROW_COUNT}",
        *(f"max({name}) AS {name}" for name in quote_identifiers(ignore_cols)),
    ]
    if reference_keys is not None:
        flagged_keys = drop_null_keys(
            select_and_cast(reference_keys, get_fields(rows, key)), key
        ).withColumn(LISTED, lit(True))
        hashed = hashed.unionByName(flagged_keys, allowMissingColumns=True)
        agg_exprs.append(f"count({LISTED}) > 0 AS {LISTED}")
    grouped = hashed.groupBy(*quote_identifiers(key)).agg(
        row_agg.alias("_row"), *map(F.expr, agg_exprs)
    )
    return grouped.selectExpr(
        *_unpack_columns(rows, value_cols),
        ROW_COUNT,
        CONFLICT,
        *([] if reference_keys is None else [LISTED]),
    )


def get_mergeable_rows(rows: DataFrame, key: Key) -> DataFrame:
    """Return the distinct rows whose key is non-null and has no conflicting rows."""
    non_null_rows = drop_null_keys(rows, key)
    return (
        deduplicate_by_key(non_null_rows, key)
        .filter(f"NOT {CONFLICT}")
        .drop(ROW_COUNT, CONFLICT)
    )


def get_unmergeable_rows(
    rows: DataFrame, key: Key, conflicting_keys: DataFrame, reason_col: str
) -> DataFrame:
    """Return distinct rows whose key has a null or is in ``conflicting_keys``, with the reason in ``reason_col``."""
    key = parse_key_columns(key)
    conflicts = conflicting_keys.select(
        *quote_identifiers(key), lit(True).alias(CONFLICT)
    )
    rejected = join_lookup(rows, conflicts, key).filter(any_null(key) | col(CONFLICT))
    reject_reason = when(any_null(key), NULL_KEY).otherwise(CONFLICTING_KEY)
    return distinct_rows(rejected.select(*quote_identifiers(rows.columns))).withColumn(
        reason_col, reject_reason
    )


def drop_null_keys(rows: DataFrame, key: Key) -> DataFrame:
    """Drop rows with a null in any key column."""
    return rows.filter(
        " AND ".join(
            f"{name} IS NOT NULL" for name in quote_identifiers(parse_key_columns(key))
        )
    )


def latest_by_key(
    rows: DataFrame, key: Key, order_by: Sequence[str] = (), **aggregations: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with ``aggregations`` over all the key's rows.

    Ties are broken by the remaining columns in schema order, nulls lowest, so the result never
    depends on input order. Null is treated as a regular key value.
    """
    return _min_or_max_by_key(rows, key, order_by, F.max, max_by, aggregations)


def earliest_by_key(
    rows: DataFrame, key: Key, order_by: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Return the earliest row per key by ``order_by``. See :func:`latest_by_key`."""
    return _min_or_max_by_key(rows, key, order_by, F.min, min_by, aggregations)


def dedup_by_key(rows: DataFrame, key: Key) -> DataFrame:
    """Keep one complete row per key. Unlike ``dropDuplicates``, the choice is deterministic."""
    return latest_by_key(rows, key)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows like ``distinct``, with support for map and variant columns."""
    if is_orderable(rows.schema):
        return rows.distinct()
    return group_by_columns(rows, rows.columns, _copies=count("*")).drop("_copies")


def group_by_columns(
    rows: DataFrame, group_cols: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Group by ``group_cols``, including non-orderable types, and compute the ``aggregations``."""
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    if _all_orderable(rows, group_cols):
        return rows.groupBy(*quote_identifiers(group_cols)).agg(*agg_exprs)
    grouped = rows.groupBy(comparable_struct(get_fields(rows, group_cols)))
    aggregated = grouped.agg(
        first(struct(*quote_identifiers(group_cols))).alias("_row"), *agg_exprs
    )
    return aggregated.select(
        *quote_identifiers(group_cols, "_row"), *quote_identifiers(aggregations)
    )


def key_quality(rows: DataFrame, key: Key) -> DataFrame:
    """Return one row of key quality metrics showing whether ``rows`` can be merged by ``key``.

    Exact duplicates are allowed; null keys and keys with conflicting rows make ``mergeable`` false.
    """
    key_stats = deduplicate_by_key(rows, key).withColumn(
        "_filled", ~any_null(parse_key_columns(key))
    )
    counts = key_stats.selectExpr(
        f"coalesce(sum({ROW_COUNT}), 0) AS total_rows",
        f"coalesce(sum({ROW_COUNT}) FILTER (WHERE NOT _filled), 0) AS null_key_rows",
        "count_if(_filled) AS distinct_keys",
        f"count_if(_filled AND {ROW_COUNT} > 1) AS repeated_keys",
        f"count_if(_filled AND {CONFLICT}) AS conflicting_keys",
        f"coalesce(max({ROW_COUNT}) FILTER (WHERE _filled), 0) AS max_rows_per_key",
    )
    return counts.selectExpr(
        "*", "null_key_rows = 0 AND conflicting_keys = 0 AS mergeable"
    )


def _min_or_max_by_key(
    rows: DataFrame,
    key: Key,
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
    agg_by_fn: Callable[[Column, Column], Column],
    aggregations: dict[str, Column],
) -> DataFrame:
    key = parse_key_columns(key)
    require_columns(rows, [*key, *order_by], "input")
    value_cols = [*order_by, *columns_except(rows, [*key, *order_by])]
    sort_key = comparable_struct(get_fields(rows, value_cols))
    row_agg = (
        agg_fn(sort_key)
        if _all_orderable(rows, value_cols)
        else agg_by_fn(struct(*quote_identifiers(value_cols)), sort_key)
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    grouped = rows.groupBy(*quote_identifiers(key)).agg(
        row_agg.alias("_row"), *agg_exprs
    )
    return grouped.select(
        *_unpack_columns(rows, value_cols), *quote_identifiers(aggregations)
    )


def _all_orderable(rows: DataFrame, col_names: Sequence[str]) -> bool:
    return all(is_orderable(field.dataType) for field in get_fields(rows, col_names))


def _unpack_columns(rows: DataFrame, packed_cols: Collection[str]) -> list[str]:
    return [
        quote_identifier(name, "_row" if name in packed_cols else None)
        for name in rows.columns
    ]
