"""Hard-delete sync: mirror a source into a stage table, deleting rows missing from the source.

A stage has the columns it shares with its source, any stage-only columns, and three audit
columns: ``is_deleted`` (0 or 1), ``row_inserted_time`` and ``row_updated_time``. Only the shared
columns are compared and copied; stage-only columns are preserved on update and null on insert.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lakesync.functions.columns import (
    Key,
    get_fields,
    parse_key_columns,
    quote_identifiers,
    require_columns,
    common_columns,
)
from lakesync.functions.comparison import rows_differ
from lakesync.functions.times import timestamp
from lakesync.operators.joins import SOURCE, TARGET, in_source
from lakesync.operators.keys import LISTED, ROW_COUNT
from lakesync.operators.merge import (
    ACTION,
    DELETE,
    INSERT,
    KEPT,
    UNCHANGED,
    UPDATE,
    ChangeSets,
    MergeClause,
    fail_on_invalid_keys,
    get_merged_rows,
    merge,
    compute_merge_outcome,
    prepare_source,
    when_matched,
    when_not_matched,
    drop_merge_metadata,
)

IS_DELETED = "is_deleted"
INSERTED_TIME = "row_inserted_time"
UPDATED_TIME = "row_updated_time"
AUDIT_COLUMNS = (IS_DELETED, INSERTED_TIME, UPDATED_TIME)


def insert_audit_values(run_ts: Column) -> dict[str, Column]:
    """Return the audit column values for an inserted row."""
    return {IS_DELETED: lit(0), INSERTED_TIME: run_ts, UPDATED_TIME: run_ts}


def update_audit_values(run_ts: Column) -> dict[str, Column]:
    """Return the audit column values to set on an updated row."""
    return {IS_DELETED: lit(0), UPDATED_TIME: run_ts}


def delete_audit_values(run_ts: Column) -> dict[str, Column]:
    """Return the audit column values to set when a row moves to the deleted-rows table."""
    return {IS_DELETED: lit(1), UPDATED_TIME: run_ts}


def init_stage(source: DataFrame, run_time: datetime) -> DataFrame:
    """Build the initial stage by adding audit columns to the source rows."""
    return source.drop(*AUDIT_COLUMNS).withColumns(
        insert_audit_values(timestamp(run_time))
    )


def select_load_columns(source: DataFrame, stage: DataFrame, key: Key) -> DataFrame:
    """Select the ``source`` columns shared with ``stage``, excluding any audit columns."""
    require_columns(source, parse_key_columns(key), "source")
    require_columns(stage, [*parse_key_columns(key), *AUDIT_COLUMNS], "stage")
    return source.select(
        *quote_identifiers(common_columns(source, stage, AUDIT_COLUMNS))
    )


def build_upsert_clauses(
    source: DataFrame, stage: DataFrame, key: Key, run_time: datetime
) -> list[MergeClause]:
    """Build merge clauses that insert new keys, update changed rows and set their audit columns."""
    compare_cols = common_columns(
        source, stage, [*parse_key_columns(key), *AUDIT_COLUMNS]
    )
    has_changed = rows_differ(get_fields(stage, compare_cols), SOURCE, TARGET)
    run_ts = timestamp(run_time)
    return [
        when_matched(has_changed).update_all(update_audit_values(run_ts)),
        when_not_matched().insert_all(insert_audit_values(run_ts)),
    ]


def hard_upsert(
    source: DataFrame, stage: DataFrame, key: Key, run_time: datetime
) -> DataFrame:
    """Return the stage with new and changed source rows upserted. No rows are deleted."""
    source = select_load_columns(source, stage, key)
    return merge(stage, source, key, build_upsert_clauses(source, stage, key, run_time))


def hard_delete_sync(
    source: DataFrame,
    stage: DataFrame,
    key: Key,
    run_time: datetime,
    source_keys: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the updated stage and the deleted rows. See :func:`compute_hard_delete_merge`.

    Evaluating either DataFrame fails if a source key contains a null or has conflicting rows.
    """
    outcome = fail_on_invalid_keys(
        compute_hard_delete_merge(source, stage, key, run_time, source_keys), key
    )
    return get_merged_rows(outcome), drop_merge_metadata(outcome.filter(f"NOT {KEPT}"))


def hard_change_sets(
    source: DataFrame,
    stage: DataFrame,
    key: Key,
    run_time: datetime,
    source_keys: DataFrame | None = None,
) -> ChangeSets:
    """Return the inserts, updates and deletes needed to sync a stage stored in an external system.

    Source keys that contain a null or have conflicting rows are excluded from all three sets.
    """
    outcome = compute_hard_delete_merge(source, stage, key, run_time, source_keys)
    return ChangeSets(
        *(
            drop_merge_metadata(outcome.filter(col(ACTION) == action))
            for action in (INSERT, UPDATE, DELETE)
        )
    )


def compute_hard_delete_merge(
    source: DataFrame,
    stage: DataFrame,
    key: Key,
    run_time: datetime,
    source_keys: DataFrame | None = None,
) -> DataFrame:
    """Compute the merge outcome of a sync. Deleted rows keep their last values, with audit columns updated.

    By default a row is deleted if its key is missing from ``source``. When ``source`` is a cleaned or
    filtered view, pass the full table as ``source_keys``, which then solely determines the deletes.
    A row in the view whose key is missing from ``source_keys`` goes directly to the deleted rows.
    """
    source = select_load_columns(source, stage, key)
    upsert_clauses = build_upsert_clauses(source, stage, key, run_time)
    run_ts = timestamp(run_time)
    delete_audit = delete_audit_values(run_ts)
    delete_missing = MergeClause(~in_source(), DELETE, delete_audit)
    if source_keys is None:
        return compute_merge_outcome(
            stage,
            prepare_source(source, stage, key),
            key,
            [*upsert_clauses, delete_missing],
        )

    require_columns(source_keys, parse_key_columns(key), "source table")
    insert_audit = {INSERTED_TIME: coalesce(f"{TARGET}.{INSERTED_TIME}", run_ts)}
    delete_unlisted = MergeClause(
        ~col(LISTED), DELETE, {**delete_audit, **insert_audit}, copy_source=True
    )
    skip_filtered = MergeClause(col(ROW_COUNT) == 0, UNCHANGED)
    prepared = prepare_source(source, stage, key, listed=source_keys)
    outcome = compute_merge_outcome(
        stage,
        prepared,
        key,
        [delete_missing, delete_unlisted, skip_filtered, *upsert_clauses],
    )
    return outcome.filter(f"{KEPT} OR {ACTION} != '{UNCHANGED}'")
