"""Full loads: sync a stored table with a complete extract of its source.

A load joins source and target once, then writes and counts the changed rows. If the counts pass
validation, it rewrites the affected files (see :mod:`lakesync.plans.rewrites`). The source is read
a second time only if there are rows to quarantine.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from lakesync.errors import KeyViolation
from lakesync.functions.columns import (
    Key,
    any_null,
    parse_key_columns,
    quote_identifiers,
    require_columns,
)
from lakesync.functions.times import timestamp
from lakesync.operators.hard_delete import compute_hard_delete_merge, init_stage
from lakesync.operators.keys import CONFLICTING_KEY, ROW_COUNT, get_unmergeable_rows
from lakesync.operators.merge import DELETE
from lakesync.operators.soft_delete import (
    ANY_CHANGE,
    ChangeRule,
    init_soft_target,
    compute_soft_delete_merge,
)
from lakesync.plans.rewrites import read_with_row_positions, stored_changes
from lakesync.plans.runs import Run, restartable_run
from lakesync.plans.tally import LoadReport, ObservedOutcome
from lakesync.sources.table import Table

log = logging.getLogger(__name__)

DELETED_ROWS = "deleted_rows"
QUARANTINE = "quarantine"


def hard_delete_load(
    source: DataFrame,
    stage: Table,
    key: Key,
    run_time: datetime | None = None,
    *,
    source_keys: DataFrame | None = None,
    deleted_rows: Table | None = None,
    quarantine: Table | None = None,
    max_deleted_share: float = 1.0,
    resume: bool = True,
) -> LoadReport:
    """Sync a stage table with its source, moving rows missing from the source to a deleted-rows table.

    Args:
        source: A full extract. The columns it shares with the stage table are compared and copied.
        stage: The table to sync. Like the side tables, it is created if it does not exist.
        key: Key column names, as a list or a comma-separated string.
        run_time: Timestamp for all audit values; defaults to now. A resumed run keeps its original one.
        source_keys: The full source table, if ``source`` is only a cleaned or filtered view of
            it. When given, it alone determines which keys are deleted.
        deleted_rows: Table that receives deleted rows; defaults to ``<stage>_deleted_rows``.
        quarantine: Table for source rows with a null or conflicting key. Matching stage rows are retained.
        max_deleted_share: Maximum fraction of the stage table's rows that the load may delete.
        resume: Whether to resume an interrupted load with its original run time. Disable for a newer extract.

    Raises:
        KeyViolation: The source has null or conflicting keys and no quarantine table is given, or the
            stage table has null or duplicate keys. No table is modified.
        SchemaError: A stage column cannot hold every value of its source type; see ``cast_like``.
        MassDeletion: The deletes would exceed ``max_deleted_share``. No table is modified.
    """
    with restartable_run(stage, "load", run_time, resume) as run:
        target_df = _read_target_rows(run, key, init_stage(source, run.time))
        observed = ObservedOutcome.of_hard_sync(
            compute_hard_delete_merge(source, target_df, key, run.time, source_keys)
        )
        deleted_rows = deleted_rows or stage.companion(DELETED_ROWS)
        return _apply_changes(
            run, observed, source, key, max_deleted_share, quarantine, deleted_rows
        )


def soft_delete_load(
    source: DataFrame,
    target: Table,
    key: Key,
    run_time: datetime | None = None,
    *,
    rule: ChangeRule = ANY_CHANGE,
    quarantine: Table | None = None,
    max_deleted_share: float = 1.0,
    resume: bool = True,
) -> LoadReport:
    """Sync a target table with its source, marking rows missing from the source as tombstones.

    The first load creates the target. ``rule`` defines what counts as a change, and
    ``max_deleted_share`` ignores existing tombstones that remain deleted. See
    :func:`hard_delete_load` for the other arguments and the exceptions.
    """
    with restartable_run(target, "load", run_time, resume) as run:
        target_df = _read_target_rows(run, key, init_soft_target(source, run.time))
        observed = ObservedOutcome.of_soft_sync(
            compute_soft_delete_merge(source, target_df, key, run.time, rule)
        )
        return _apply_changes(run, observed, source, key, max_deleted_share, quarantine)


def require_unique_key(target_df: DataFrame, key: Key) -> None:
    """Raise :class:`KeyViolation` if the target has null or duplicate keys. Reads only the key columns."""
    key = parse_key_columns(key)
    require_columns(target_df, key, "target")
    key_counts = target_df.groupBy(*quote_identifiers(key)).agg(
        count("*").alias(ROW_COUNT)
    )
    for *key_values, row_count in key_counts.filter(
        any_null(key) | (col(ROW_COUNT) > 1)
    ).take(1):
        raise KeyViolation(
            f"the target's key must be filled and unique, but {row_count} of its rows have {key_values}"
        )


def _read_target_rows(run: Run, key: Key, initial_df: DataFrame) -> DataFrame:
    """Read the target, or return an empty DataFrame based on the schema of ``initial_df`` if it does not exist.

    The key is validated unless the last write was a load on the same key.
    """
    if not run.base.exists:
        return read_with_row_positions(
            run.target, replace(run.base, schema=initial_df.schema)
        )
    target_df = read_with_row_positions(run.target, run.base)
    if run.base.paths and run.base.unique_key != parse_key_columns(key):
        require_unique_key(target_df, key)
    return target_df


def _apply_changes(
    run: Run,
    observed: ObservedOutcome,
    source: DataFrame,
    key: Key,
    max_deleted_share: float,
    quarantine: Table | None,
    deleted_rows: Table | None = None,
) -> LoadReport:
    """Write the changes, validate their counts, append to the side tables, and commit the target."""
    with stored_changes(run.target, run.base, observed.outcome, key) as changes:
        report = observed.report(
            run.time, max_deleted_share, allow_bad_keys=quarantine is not None
        )
        if quarantine is not None:
            candidates_df = source if report.has_bad_keys else source.limit(0)
            rejected_df = get_unmergeable_rows(
                candidates_df,
                key,
                changes.rows_with(CONFLICTING_KEY),
                "quarantine_reason",
            )
            run.record(
                quarantine,
                rejected_df.withColumn("quarantine_time", timestamp(run.time)),
                not report.has_bad_keys,
            )
        if deleted_rows is not None:
            run.record(
                deleted_rows, changes.rows_with(DELETE), is_empty=not report.deleted
            )
        metadata = {
            "schema": changes.schema,
            "counts": report.counts(),
            "unique_key": parse_key_columns(key),
        }
        run.finish(
            changes.rewrite(), changes=changes.location if changes else None, **metadata
        )
    log.info("Loaded %s: %s", run.target, report)
    return report
