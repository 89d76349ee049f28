"""Backfill tables from archived extracts. Each table checkpoints the last extract applied to it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakesync.functions.columns import quote_identifier
from lakesync.operators.extracts import (
    VERSION,
    Extracts,
    replay_hard_syncs,
    replay_soft_syncs,
    check_delete_threshold,
)
from lakesync.operators.hard_delete import IS_DELETED
from lakesync.plans.loads import DELETED_ROWS
from lakesync.plans.runs import restartable_run
from lakesync.sources.inline import create_inline_dataframe
from lakesync.sources.layout import PLAIN_LAYOUT
from lakesync.sources.storage import read_parquet
from lakesync.sources.table import Table
from lakesync.sources.versions import Version

LAST_EXTRACT = "last_extract"


def backfill_soft_target(extracts: Extracts, target: Table) -> Version:
    """Apply pending extracts to a soft-delete target as if each had been synced at its extract time."""
    base = target.head()
    pending = extracts.after(_get_last_extract_time(base))
    if base.exists and not pending.times:
        return base
    replayed_df = replay_soft_syncs(pending, target.scan(base) if base.exists else None)
    return target.publish(
        base, "backfill", replayed_df, marks=_build_progress_marks(pending)
    )


def backfill_stage(
    extracts: Extracts, stage: Table, deleted_rows: Table | None = None
) -> Version:
    """Apply pending extracts to a staging table and append deletions to its deleted-rows table."""
    pending = extracts.after(_get_last_extract_time(stage.head()))
    if stage.exists() and not pending.times:
        return stage.head()
    with restartable_run(stage, "backfill") as run:
        replayed_df = replay_hard_syncs(
            pending, stage.scan(run.base) if run.base.exists else None
        )
        active_paths, deleted_paths = stage.write_apart(
            replayed_df, col(IS_DELETED) == 1, run.base.layout
        )
        history_table = deleted_rows or stage.companion(DELETED_ROWS)
        run.record(
            history_table,
            read_parquet(stage.spark, deleted_paths, replayed_df.schema),
            is_empty=not deleted_paths,
        )
        return run.finish(
            run.base,
            paths=active_paths,
            schema=replayed_df.schema,
            marks=_build_progress_marks(pending),
        )


def store_as_versions(extracts: Extracts, table: Table) -> None:
    """Write all pending extracts unchanged in one pass, committing each as a version at its extract time."""
    head = table.head()
    pending = extracts.after(_get_last_extract_time(head))
    numbered_df = pending.numbered()
    paths_by_version = table.write_split(numbered_df, VERSION) if pending.times else {}
    version_metadata = {
        "schema": numbered_df.drop(VERSION).schema,
        "layout": PLAIN_LAYOUT,
    }
    for index, extract_time in enumerate(pending.times):
        marks = {LAST_EXTRACT: extract_time.isoformat()}
        paths = paths_by_version[str(index)]
        head = table.commit(
            head.successor(
                "extract",
                marks,
                paths=paths,
                commit_time=extract_time,
                **version_metadata,
            )
        )


def guard_against_mass_deletes(
    extracts: Extracts, max_deleted_share: float, audit_table: Table
) -> DataFrame:
    """Check each extract against the delete threshold, then store and return its counts and ``accepted`` flag."""
    counts_ddl = "target_keys bigint, would_insert bigint, would_delete bigint"
    schema = f"{quote_identifier(extracts.time_column)} timestamp_ntz, {counts_ddl}, accepted boolean"
    check_results = check_delete_threshold(extracts, max_deleted_share)
    audit_table.replace(
        create_inline_dataframe(audit_table.spark, check_results, schema)
    )
    return audit_table.read()


def _get_last_extract_time(version: Version) -> datetime | None:
    return (
        datetime.fromisoformat(version.marks[LAST_EXTRACT])
        if LAST_EXTRACT in version.marks
        else None
    )


def _build_progress_marks(applied_extracts: Extracts) -> dict[str, str]:
    return (
        {LAST_EXTRACT: applied_extracts.times[-1].isoformat()}
        if applied_extracts.times
        else {}
    )
