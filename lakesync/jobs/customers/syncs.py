"""Jobs that sync the customer target and soft-delete customers missing from the source."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lakesync.jobs.tables import CUSTOMER_KEY, RUN_TIME, SOURCE_TIME
from lakesync.jobs.workspace import Workspace
from lakesync.operators.joins import union_all
from lakesync.operators.merge import ChangeSets
from lakesync.operators.soft_delete import (
    ANY_CHANGE,
    VALUE_CHANGES_ONLY,
    ChangeRule,
    changes_since,
    soft_change_sets,
)
from lakesync.plans.loads import QUARANTINE, LoadReport, soft_delete_load
from lakesync.plans.removals import purge_tombstones
from lakesync.sources.table import Table


def soft_target_bootstrap(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Create the customer target from an initial full extract and return it."""
    workspace = Workspace(spark, data_dir, work_dir)
    target = workspace.table("customers_target")
    _run_soft_delete_load(workspace, target, run_time, ANY_CHANGE)
    return target.read()


def soft_delete_sync(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync and return the customer target. Changes to or from null do not trigger an update."""
    return _sync_and_read_target(
        Workspace(spark, data_dir, work_dir), run_time, VALUE_CHANGES_ONLY
    )


def soft_delete_sync_null_safe(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync the customer target with null-safe comparison, reactivating soft-deleted customers that reappear."""
    return _sync_and_read_target(
        Workspace(spark, data_dir, work_dir), run_time, ANY_CHANGE
    )


def soft_sync_ignoring_source_time(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync the customer target, excluding the source timestamp from change detection."""
    return _sync_and_read_target(
        Workspace(spark, data_dir, work_dir), run_time, ChangeRule(ignore=[SOURCE_TIME])
    )


def soft_sync_change_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run :func:`soft_delete_sync` and return the target rows timestamped since the start of the run."""
    workspace = Workspace(spark, data_dir, work_dir)
    target = workspace.working_copy("customers_target")
    report = _run_soft_delete_load(workspace, target, run_time, VALUE_CHANGES_ONLY)
    return changes_since(target.read(), report.run_time)


def soft_insert_set(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the rows that :func:`soft_delete_sync` would insert (dry run)."""
    return _compute_change_sets(Workspace(spark, data_dir), run_time).inserts


def soft_update_set(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the rows that :func:`soft_delete_sync` would update, with their new values (dry run)."""
    return _compute_change_sets(Workspace(spark, data_dir), run_time).updates


def soft_delete_set(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the tombstones that :func:`soft_delete_sync` would write (dry run)."""
    return _compute_change_sets(Workspace(spark, data_dir), run_time).deletes


def tombstone_purge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    retention_days: int = 90,
) -> DataFrame:
    """Move tombstones older than the retention period to an archive and return the rows of both tables."""
    workspace = Workspace(spark, data_dir, work_dir)
    target = workspace.working_copy("customers_target")
    archive = target.companion("archive")
    purge_tombstones(target, archive, before=run_time - timedelta(days=retention_days))
    tables = {"archive": archive, "target": target}
    return union_all(
        table.read().selectExpr(f"'{name}' AS table_name", "*")
        for name, table in tables.items()
    )


def _run_soft_delete_load(
    workspace: Workspace, target: Table, run_time: datetime, rule: ChangeRule
) -> LoadReport:
    source = workspace.input("customers")
    quarantine = target.companion(QUARANTINE)
    return soft_delete_load(
        source, target, CUSTOMER_KEY, run_time, rule=rule, quarantine=quarantine
    )


def _sync_and_read_target(
    workspace: Workspace, run_time: datetime, rule: ChangeRule
) -> DataFrame:
    target = workspace.working_copy("customers_target")
    _run_soft_delete_load(workspace, target, run_time, rule)
    return target.read()


def _compute_change_sets(workspace: Workspace, run_time: datetime) -> ChangeSets:
    source = workspace.input("customers")
    target = workspace.input("customers_target")
    return soft_change_sets(source, target, CUSTOMER_KEY, run_time, VALUE_CHANGES_ONLY)
