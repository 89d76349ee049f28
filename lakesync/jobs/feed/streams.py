"""Streaming jobs that keep tables in sync with the change feed.

Each job processes the feed files that have arrived since its last run in the same ``work_dir``, stops,
and returns its table. To run a stream continuously, call ``start`` on the underlying stream class.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lakesync.jobs.tables import CUSTOMER_ATTRIBUTES, CUSTOMER_KEY
from lakesync.jobs.workspace import Workspace
from lakesync.operators.soft_delete import get_active_rows
from lakesync.streaming.audits import (
    ChangeCountStream,
    ColumnAuditStream,
    DeletionStream,
)
from lakesync.streaming.history import ValidityStream
from lakesync.streaming.replicas import SoftDeleteStream, UpsertStream


def stream_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert changes into the current customers table, seeded with the target's active rows."""
    workspace = Workspace(spark, data_dir, work_dir)
    initial_df = get_active_rows(workspace.input("customers_target"))
    stream = UpsertStream(
        workspace.table("customers_current"), CUSTOMER_KEY, initial_df
    )
    return stream.drain(workspace.stream("customer_feed"))


def stream_soft_delete_sync(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync the soft-delete target and its audit columns from the feed instead of full extracts."""
    workspace = Workspace(spark, data_dir, work_dir)
    initial_target = workspace.working_copy("customers_target")
    stream = SoftDeleteStream(
        workspace.table("customers_streamed"), CUSTOMER_KEY, initial_target
    )
    return stream.drain(workspace.stream("customer_feed"))


def stream_deleted_rows_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Record every customer deletion, deduplicating redelivered events."""
    workspace = Workspace(spark, data_dir, work_dir)
    return DeletionStream(workspace.table("customer_deletions")).drain(
        workspace.stream("customer_feed")
    )


def stream_change_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    late_minutes: int = 60,
) -> DataFrame:
    """Count deliveries, changes and late changes by hour and change type to monitor feed health."""
    workspace = Workspace(spark, data_dir, work_dir)
    stream = ChangeCountStream(
        workspace.table("change_counts"), timedelta(minutes=late_minutes)
    )
    return stream.drain(workspace.stream("customer_feed"))


def stream_validity_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain validity intervals for customer attributes, revising them for late-arriving changes."""
    workspace = Workspace(spark, data_dir, work_dir)
    stream = ValidityStream(
        workspace.table("customer_periods"), CUSTOMER_KEY, CUSTOMER_ATTRIBUTES
    )
    return stream.drain(workspace.stream("customer_feed"))


def stream_column_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Log the old and new value of each customer attribute changed by an update."""
    workspace = Workspace(spark, data_dir, work_dir)
    stream = ColumnAuditStream(
        workspace.table("column_audit"), CUSTOMER_KEY, CUSTOMER_ATTRIBUTES
    )
    return stream.drain(workspace.stream("customer_feed"))
