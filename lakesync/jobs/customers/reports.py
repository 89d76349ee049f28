"""Read-only reports on the customer source and its target."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lakesync.jobs.tables import CUSTOMER_KEY, RUN_TIME, SOURCE_TIME
from lakesync.jobs.workspace import Workspace
from lakesync.operators import diff
from lakesync.operators.keys import latest_by_key, drop_null_keys
from lakesync.operators.soft_delete import IS_DELETED, find_audit_violations


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows with no exact match in the target, without relying on a key."""
    workspace = Workspace(spark, data_dir)
    return diff.changed_rows(
        workspace.input("customers"), workspace.input("customers_target")
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending sync action and changed columns for each customer."""
    workspace = Workspace(spark, data_dir)
    source = workspace.input("customers")
    target = workspace.input("customers_target")
    return diff.snapshot_diff(source, target, CUSTOMER_KEY, tombstone=IS_DELETED)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest source row and their row count before deduplication."""
    customers = drop_null_keys(
        Workspace(spark, data_dir).input("customers"), CUSTOMER_KEY
    )
    return latest_by_key(customers, CUSTOMER_KEY, [SOURCE_TIME], source_rows=count("*"))


def audit_column_check(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report target rows with inconsistent audit columns or future audit timestamps."""
    target = Workspace(spark, data_dir).input("customers_target")
    return find_audit_violations(target, run_time).select(CUSTOMER_KEY, "violation")
