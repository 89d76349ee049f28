"""Delete and restore table rows: purges, cascading deletes, undeletes and deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from lakesync.functions.columns import (
    Key,
    parse_key_columns,
    quote_identifier,
    quote_identifiers,
)
from lakesync.functions.times import timestamp
from lakesync.operators import hard_delete, soft_delete
from lakesync.operators.deleted_rows import (
    DROPPED_ROWS,
    deduplicate_deletions,
    rows_to_undelete,
)
from lakesync.operators.dml import delete_where, update_where
from lakesync.operators.graph import find_descendants
from lakesync.operators.skew import find_hot_keys, join_lookup, add_exists_flag
from lakesync.plans.loads import DELETED_ROWS
from lakesync.plans.runs import Run, restartable_run
from lakesync.sources.storage import read_parquet
from lakesync.sources.table import FILE, Table
from lakesync.sources.versions import Version


def purge_tombstones(target: Table, archive: Table, before: datetime) -> Version:
    """Move tombstones last updated earlier than ``before`` from a soft-delete target to an archive table."""
    is_expired = col(soft_delete.IS_DELETED) & (
        col(soft_delete.UPDATED_TIME) < timestamp(before)
    )
    with restartable_run(target, "purge") as run:
        touched_files = target.files_holding(
            run.base, target.scan_with_files(run.base).filter(is_expired)
        )
        df = target.scan_files(run.base, touched_files)
        run.record(archive, df.filter(is_expired), is_empty=not touched_files)
        return run.finish(
            target.rewrite_files(run.base, touched_files, delete_where(df, is_expired))
            if touched_files
            else run.base
        )


def delete_keys(
    stage: Table, keys_df: DataFrame, key: Key, run_time: datetime | None = None
) -> Version:
    """Move stage rows matching ``keys_df`` to ``<stage>_deleted_rows``. A key may match multiple rows."""
    with restartable_run(stage, "delete", run_time) as run:
        return _move_to_deleted_rows(run, keys_df, key)


def cascade_deletions(
    source: DataFrame,
    stage: Table,
    key: str,
    parent_column: str,
    dependent_tables: Sequence[Table] = (),
    run_time: datetime | None = None,
) -> DataFrame:
    """Delete stage rows missing from ``source``, their descendants, and matching rows in dependent tables.

    ``parent_column`` is the stage column that references another row's ``key``. ``dependent_tables`` are
    stage tables that also have the ``key`` column. They are processed first: until the stage table itself is
    committed, a restart finds the same rows again. Returns each deleted key with its ``root`` and ``depth``.
    """
    with restartable_run(stage, "cascade", run_time) as run:
        source_keys = (
            source.select(quote_identifier(key))
            .distinct()
            .withColumn("_present", lit(True))
        )
        hierarchy_df = (
            stage.scan(run.base)
            .select(quote_identifier(key), quote_identifier(parent_column))
            .join(source_keys, key, "left")
        )
        deleted_keys = find_descendants(
            hierarchy_df.withColumn("_vanished", isnull("_present")),
            key,
            parent_column,
            "_vanished",
        )
        for dependent_table in dependent_tables:
            delete_keys(dependent_table, deleted_keys, [key], run.time)
        _move_to_deleted_rows(run, deleted_keys, [key])
    return deleted_keys


def undelete(
    stage: Table, deleted_rows: DataFrame, key: Key, since: datetime, run_time: datetime
) -> Version:
    """Restore rows deleted at or after ``since`` to a stage table, without rewriting existing files."""
    base = stage.version()
    restored_df = rows_to_undelete(stage.scan(base), deleted_rows, key, since, run_time)
    return stage.publish(base, "undelete", restored_df, kept=base.paths)


def drop_retried_deletions(deleted_rows: Table, key: Key) -> DataFrame:
    """Deduplicate to one record per deletion. Returns the retained records with their ``dropped_rows`` count."""
    base = deleted_rows.version()
    deduplicated_df = deduplicate_deletions(deleted_rows.scan(base), key)
    # The count is written to the same files but excluded from the table schema.
    paths = deleted_rows.write_files(deduplicated_df, base.layout)
    deleted_rows.commit(
        base.successor(
            "clean", schema=deduplicated_df.drop(DROPPED_ROWS).schema, paths=paths
        )
    )
    return read_parquet(deleted_rows.spark, paths, deduplicated_df.schema)


def _move_to_deleted_rows(run: Run, keys_df: DataFrame, key: Key) -> Version:
    """Finish a run by rewriting the files that match ``keys_df``, splitting out deleted rows in the same pass."""
    stage, base = run.target, run.base
    stage_keys = stage.scan_with_files(base).select(
        *quote_identifiers(parse_key_columns(key)), FILE
    )
    hot_keys = find_hot_keys(stage_keys, key)
    touched_files = stage.files_holding(
        base,
        join_lookup(
            stage_keys,
            keys_df.select(*quote_identifiers(hot_keys.key)),
            hot_keys,
            "left_semi",
        ),
    )
    flagged_df = add_exists_flag(
        stage.scan_files(base, touched_files), keys_df, hot_keys, "_goes"
    )
    flagged_df = update_where(
        flagged_df, "_goes", hard_delete.delete_audit_values(timestamp(run.time))
    )
    retained_paths, deleted_paths = stage.write_apart(
        flagged_df, col("_goes"), base.layout
    )
    run.record(
        stage.companion(DELETED_ROWS),
        stage.scan(base, deleted_paths),
        is_empty=not deleted_paths,
    )
    return run.finish(base.exchanging(touched_files, retained_paths))
