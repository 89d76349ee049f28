"""UPDATE, DELETE, MERGE and overwrite with schema evolution for stored tables.

Each operation commits one new version. Where possible, it first finds the files containing affected
rows, reading only the required columns, and rewrites only those files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from lakesync.functions.columns import Key
from lakesync.functions.schema import merge_schemas
from lakesync.operators import dml
from lakesync.operators.joins import BROADCAST_BYTES
from lakesync.operators.merge import (
    ACTION,
    BEFORE,
    DELETE,
    UPDATE,
    Assignments,
    MergeClause,
    Expression,
    fail_on_invalid_keys,
    compute_merge_outcome,
    prepare_source,
)
from lakesync.plans.batches import KeyedBatch
from lakesync.plans.rewrites import commit_outcome, read_with_row_positions
from lakesync.sources.scratch import ScratchDirectory
from lakesync.sources.table import Table
from lakesync.sources.versions import Version

# Version metadata key that enables change capture for updates and deletes.
_RECORDS_CHANGES = "records_changes"


def update_rows(
    table: Table, condition: Expression, assignments: Assignments
) -> Version:
    """Apply ``assignments`` to the rows matching ``condition``."""
    return _rewrite_matching_files(
        table,
        UPDATE,
        condition,
        lambda df: dml.update_where(df, condition, assignments),
    )


def delete_rows(table: Table, condition: Expression) -> Version:
    """Delete the rows matching ``condition``."""
    return _rewrite_matching_files(
        table, DELETE, condition, lambda df: dml.delete_where(df, condition)
    )


def overwrite_merging_schema(table: Table, df: DataFrame) -> Version:
    """Overwrite a table's rows, keeping its existing columns and adding any new columns from ``df``."""
    head = table.head()
    return table.publish(
        replace(head, schema=merge_schemas(head.schema, df.schema)), "overwrite", df
    )


def create_with_change_feed(table: Table, schema: StructType | str) -> Table:
    """Create an empty table with change capture enabled for updates and deletes, unless it already exists.

    Its change feed needs no key, and each update or delete commits a version even if no rows match.
    """
    return table.create(schema, marks={_RECORDS_CHANGES: True})


def merge_into(
    table: Table, source_df: DataFrame, key: Key, clauses: Sequence[MergeClause]
) -> Version:
    """Merge a source that may affect the entire table, using one join and rewriting the files that change."""
    base = table.version()
    target_df = read_with_row_positions(table, base)
    outcome_df = compute_merge_outcome(
        target_df, prepare_source(source_df, target_df, key), key, clauses
    )
    return commit_outcome(
        table, base, "merge", fail_on_invalid_keys(outcome_df, key), key
    )


def merge_batch_into(
    table: Table, batch_df: DataFrame, key: Key, clauses: Sequence[MergeClause]
) -> Version:
    """Merge a batch that affects a small part of a table. See :func:`write_batch_merge`."""
    return table.commit(
        write_batch_merge(table, table.version(), batch_df, key, clauses).successor(
            "merge"
        )
    )


def write_batch_merge(
    table: Table,
    base: Version,
    batch_df: DataFrame,
    key: Key,
    clauses: Sequence[MergeClause],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> Version:
    """Rewrite only the files containing the batch's keys and return the uncommitted merged version.

    If the keys fit within ``broadcast_bytes``, the table is not shuffled and its unmatched rows
    are copied unchanged. A larger batch uses a regular join against the affected files.
    WHEN NOT MATCHED BY SOURCE clauses need the entire table; use :func:`merge_into` for those.
    """
    with ScratchDirectory(table.spark) as scratch:
        prepared_df = prepare_source(batch_df, table.scan(base), key)
        return KeyedBatch(prepared_df, key, scratch, broadcast_bytes).merge_into(
            table, base, clauses
        )


def _rewrite_matching_files(
    table: Table,
    action: str,
    condition: Expression,
    transform: Callable[[DataFrame], DataFrame],
) -> Version:
    base = table.version()
    change_feed_enabled = _RECORDS_CHANGES in base.marks
    affected_files = table.files_holding(
        base, table.scan_with_files(base).filter(condition)
    )
    df = table.scan_files(base, affected_files)
    transformed_df, changes_path = transform(df), None
    if not affected_files:
        return table.commit(base.successor(action)) if change_feed_enabled else base
    if change_feed_enabled:
        affected_df = df.filter(condition).withColumns(
            {BEFORE: struct("*"), ACTION: lit(action)}
        )
        [changes_path] = table.write_files(
            transform(affected_df) if action == UPDATE else affected_df
        )
    return table.commit(
        table.rewrite_files(base, affected_files, transformed_df).successor(
            action, changes=changes_path
        )
    )
