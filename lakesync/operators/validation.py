"""Row-level validation of key constraints and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from lakesync.functions.columns import (
    Key,
    any_null,
    parse_key_columns,
    quote_identifiers,
)
from lakesync.operators.keys import (
    CONFLICTING_KEY,
    NULL_KEY,
    distinct_rows,
    drop_null_keys,
)
from lakesync.operators.skew import find_hot_keys, join_lookup
from lakesync.operators.soft_delete import IS_DELETED, UPDATED_TIME

VERDICT = "verdict"
OK = "ok"


def validate_keys(df: DataFrame, key: Key) -> DataFrame:
    """Deduplicate rows and add a ``verdict`` column: 'null_key', 'conflicting_key' or 'ok'."""
    key = parse_key_columns(key)
    distinct_df = distinct_rows(df)
    key_counts_df = (
        drop_null_keys(distinct_df, key)
        .groupBy(*quote_identifiers(key))
        .agg(count("*").alias("_versions"))
    )
    verdict = (
        when(any_null(key), NULL_KEY)
        .when(isnotnull("_versions"), CONFLICTING_KEY)
        .otherwise(OK)
    )
    joined_df = join_lookup(
        distinct_df, key_counts_df.filter("_versions > 1"), find_hot_keys(df, key)
    )
    return joined_df.select(*quote_identifiers(df.columns), verdict.alias(VERDICT))


def apply_validation_rules(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Set the ``verdict`` of each 'ok' row to the name of the first failure condition it matches, if any."""
    verdict = when(col(VERDICT) != OK, col(VERDICT))
    for name, condition in failure_conditions.items():
        verdict = verdict.when(condition, name)
    return df.withColumn(VERDICT, verdict.otherwise(OK))


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: Key, parent_name: str
) -> DataFrame:
    """Return child rows whose foreign ``key`` matches no active row in a soft-delete parent table.

    ``problem`` is 'no_<parent>' for a null key, 'unknown_<parent>' or 'deleted_<parent>'. For
    deleted parents, ``<parent>_deleted_time`` holds the soft-delete timestamp.
    """
    key = parse_key_columns(key)
    parent_status_df = parent_df.select(
        *quote_identifiers(key),
        col(IS_DELETED).alias("_gone"),
        when(col(IS_DELETED), col(UPDATED_TIME)).alias("_gone_since"),
    )
    problem = (
        when(any_null(key), f"no_{parent_name}")
        .when(isnull("_gone"), f"unknown_{parent_name}")
        .otherwise(f"deleted_{parent_name}")
    )
    return (
        join_lookup(child_df, parent_status_df, key)
        .filter("_gone IS NOT FALSE")
        .select(
            *quote_identifiers(child_df.columns),
            problem.alias("problem"),
            col("_gone_since").alias(f"{parent_name}_deleted_time"),
        )
    )
