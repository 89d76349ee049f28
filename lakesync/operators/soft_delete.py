"""Soft-delete sync: upsert source rows into a target and keep deleted rows as tombstones.

A target has its source's columns and four audit columns: ``inserted_time``, ``updated_time``,
``operation`` ('inserted', 'updated' or 'deleted') and ``is_deleted`` (true for a tombstone).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from lakesync.functions.columns import (
    Key,
    get_fields,
    parse_key_columns,
    columns_except,
    quote_identifier,
    quote_identifiers,
    require_columns,
)
from lakesync.functions.comparison import rows_differ
from lakesync.functions.schema import select_and_cast
from lakesync.functions.times import timestamp
from lakesync.operators.joins import SOURCE, TARGET, explode_labels, join_by_key
from lakesync.operators.keys import CONFLICT, drop_null_keys
from lakesync.operators.merge import (
    ChangeSets,
    fail_on_invalid_keys,
    get_merged_rows,
    compute_merge_outcome,
    prepare_source,
    when_matched,
    when_not_matched,
    when_not_matched_by_source,
)

INSERTED_TIME = "inserted_time"
UPDATED_TIME = "updated_time"
OPERATION = "operation"
IS_DELETED = "is_deleted"
AUDIT_COLUMNS = (INSERTED_TIME, UPDATED_TIME, OPERATION, IS_DELETED)

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


@dataclass(frozen=True)
class ChangeRule:
    """Change detection options for target rows that match a source row.

    ``null_safe``: detect changes to or from null. ``revive``: restore a tombstone whose key reappears
    in the source, even if its values are unchanged. ``ignore``: columns that are copied on update
    but never trigger one, such as a timestamp that changes on every reload.
    """

    null_safe: bool = True
    revive: bool = True
    ignore: Sequence[str] = ()


ANY_CHANGE = ChangeRule()

# Matches SQL <> semantics: only changes between non-null values are detected.
VALUE_CHANGES_ONLY = ChangeRule(null_safe=False, revive=False)


def audit_on_insert(time: Column) -> dict[str, Column]:
    """Return the audit values for an inserted row."""
    return {
        INSERTED_TIME: time,
        UPDATED_TIME: time,
        OPERATION: lit(INSERTED),
        IS_DELETED: lit(False),
    }


def audit_on_update(time: Column) -> dict[str, Column]:
    """Return the audit values for an updated row or a restored tombstone."""
    return {UPDATED_TIME: time, OPERATION: lit(UPDATED), IS_DELETED: lit(False)}


def audit_on_delete(time: Column) -> dict[str, Column]:
    """Return the audit values that mark a row as soft-deleted."""
    return {UPDATED_TIME: time, OPERATION: lit(DELETED), IS_DELETED: lit(True)}


def init_soft_target(source: DataFrame, run_time: datetime) -> DataFrame:
    """Create the initial target by adding audit columns to the source rows."""
    return source.drop(*AUDIT_COLUMNS).withColumns(audit_on_insert(timestamp(run_time)))


def get_active_rows(target: DataFrame) -> DataFrame:
    """Return the target rows that are not soft-deleted, without audit columns."""
    return target.filter(f"NOT {IS_DELETED}").drop(*AUDIT_COLUMNS)


def changes_since(target: DataFrame, time: datetime) -> DataFrame:
    """Return the target rows last modified at or after ``time``."""
    return target.filter(col(UPDATED_TIME) >= timestamp(time))


def soft_delete_sync(
    source: DataFrame,
    target: DataFrame,
    key: Key,
    run_time: datetime,
    rule: ChangeRule = ANY_CHANGE,
) -> DataFrame:
    """Sync the target with a full source extract and return the updated target.

    Fails at execution time if a source key contains a null or has conflicting rows.
    """
    return get_merged_rows(
        fail_on_invalid_keys(
            compute_soft_delete_merge(source, target, key, run_time, rule), key
        )
    )


def soft_change_sets(
    source: DataFrame,
    target: DataFrame,
    key: Key,
    run_time: datetime,
    rule: ChangeRule = ANY_CHANGE,
) -> ChangeSets:
    """Return the inserts, updates and soft deletes needed to sync a target stored in an external system.

    Source keys that contain a null or have conflicting rows are excluded from all sets. Each set uses a
    separate join, which reads only the key columns from any side whose values it does not need.
    """
    source, key, now = (
        _select_sync_columns(source, target),
        parse_key_columns(key),
        timestamp(run_time),
    )
    valid_df = drop_null_keys(
        prepare_source(source, target, key, rule.ignore), key
    ).filter(f"NOT {CONFLICT}")
    inserts = valid_df.join(target.select(*quote_identifiers(key)), key, "left_anti")
    changed_df = join_by_key(valid_df, target, key, "inner").filter(
        _is_changed(source, target, key, rule)
    )
    updates = changed_df.select(
        *(
            quote_identifier(name, SOURCE if name in source.columns else TARGET)
            for name in target.columns
        )
    )
    deletes = target.filter(f"NOT {IS_DELETED}").join(
        source.select(*quote_identifiers(key)).distinct(), key, "left_anti"
    )
    change_sets = (
        (inserts, audit_on_insert),
        (updates, audit_on_update),
        (deletes, audit_on_delete),
    )
    return ChangeSets(
        *(
            select_and_cast(df.withColumns(audit_fn(now)), target.schema)
            for df, audit_fn in change_sets
        )
    )


def compute_soft_delete_merge(
    source: DataFrame,
    target: DataFrame,
    key: Key,
    run_time: datetime,
    rule: ChangeRule = ANY_CHANGE,
) -> DataFrame:
    """Compute the merge outcome of a sync. The source schema determines which columns are compared."""
    source = _select_sync_columns(source, target)
    now = timestamp(run_time)
    clauses = [
        when_matched(_is_changed(source, target, key, rule)).update_all(
            audit_on_update(now)
        ),
        when_not_matched().insert_all(audit_on_insert(now)),
        when_not_matched_by_source(f"NOT {TARGET}.{IS_DELETED}").update(
            audit_on_delete(now)
        ),
    ]
    return compute_merge_outcome(
        target, prepare_source(source, target, key, rule.ignore), key, clauses
    )


def find_audit_violations(target: DataFrame, now: datetime) -> DataFrame:
    """Return the target rows with invalid audit columns, one output row per ``violation``."""
    inserted_time = col(INSERTED_TIME)
    updated_time = col(UPDATED_TIME)
    operation = col(OPERATION)
    violations = {
        "time_order": updated_time < inserted_time,
        "future_time": greatest(inserted_time, updated_time) > timestamp(now),
        "unknown_operation": ~operation.isin(INSERTED, UPDATED, DELETED),
        "flag_mismatch": col(IS_DELETED) != (operation == DELETED),
        "touched_insert": (operation == INSERTED) & (inserted_time != updated_time),
    }
    return explode_labels(target, "violation", violations)


def _select_sync_columns(source: DataFrame, target: DataFrame) -> DataFrame:
    source = source.drop(*AUDIT_COLUMNS)
    require_columns(target, [*source.columns, *AUDIT_COLUMNS], "target")
    return source


def _is_changed(
    source: DataFrame, target: DataFrame, key: Key, rule: ChangeRule
) -> Column:
    compare_columns = columns_except(source, [*parse_key_columns(key), *rule.ignore])
    values_differ = rows_differ(
        get_fields(target, compare_columns), SOURCE, TARGET, rule.null_safe
    )
    return (
        col(f"{TARGET}.{IS_DELETED}") | values_differ if rule.revive else values_differ
    )
