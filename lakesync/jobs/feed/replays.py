"""Batch jobs for the change feed: net changes, rollback, validation and as-of joins."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakesync.functions.times import in_period
from lakesync.jobs.tables import CLAIM_KEY, CUSTOMER_KEY, RUN_TIME
from lakesync.jobs.workspace import Workspace
from lakesync.operators.diff import snapshot_diff
from lakesync.operators.feed import (
    COMMIT_TIME,
    apply_change_feed,
    find_continuity_violations,
    join_as_of,
    net_changes,
    roll_back,
)
from lakesync.operators.soft_delete import get_active_rows

# Maps each pending sync action to the replica mismatch it indicates.
_REPLICA_MISMATCH_TYPES = {
    "conflict": "ambiguous_source",
    "insert": "missing_in_replica",
    "delete": "extra_in_replica",
    "update": "different",
}


def feed_net_changes(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME, days: int = 7
) -> DataFrame:
    """Collapse the last ``days`` days of the feed to one net change per customer, ready for a single merge."""
    return net_changes(
        _read_recent_feed(Workspace(spark, data_dir), run_time, days), CUSTOMER_KEY
    )


def feed_rollback(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    before: datetime = datetime(2024, 5, 18, 14),
) -> DataFrame:
    """Write and return the customer state just before the given time, e.g. to recover from a bad update."""
    workspace = Workspace(spark, data_dir, work_dir)
    current = get_active_rows(workspace.input("customers_target"))
    restored_table = workspace.table("customers_rolled_back")
    restored_table.replace(
        roll_back(current, workspace.input("customer_feed"), CUSTOMER_KEY, before)
    )
    return restored_table.read()


def feed_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each customer's change sequence that indicate missing feed events."""
    return find_continuity_violations(
        Workspace(spark, data_dir).input("customer_feed"), CUSTOMER_KEY
    )


def feed_source_reconciliation(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a replica from the target and the last day of the feed, and report mismatches with the new extract."""
    workspace = Workspace(spark, data_dir)
    active_customers = get_active_rows(workspace.input("customers_target"))
    replica = apply_change_feed(
        active_customers, _read_recent_feed(workspace, run_time, days=1), CUSTOMER_KEY
    )
    actions = snapshot_diff(workspace.input("customers"), replica, CUSTOMER_KEY)
    mismatches = actions.filter("sync_action != 'unchanged'").selectExpr(
        CUSTOMER_KEY, "sync_action AS problem"
    )
    return mismatches.replace(_REPLICA_MISMATCH_TYPES, subset="problem")


def claims_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to its customer's contact details as of the claim's ``modified_time``."""
    workspace = Workspace(spark, data_dir)
    claims = workspace.input("claims").select(CLAIM_KEY, CUSTOMER_KEY, "modified_time")
    contact_cols = ["email", "phone_number", "address"]
    joined = join_as_of(
        claims,
        workspace.input("customer_feed"),
        CUSTOMER_KEY,
        "modified_time",
        contact_cols,
    )
    return joined.withColumnRenamed("state", "customer_state")


def _read_recent_feed(workspace: Workspace, run_time: datetime, days: int) -> DataFrame:
    is_recent = in_period(col(COMMIT_TIME), run_time - timedelta(days=days), run_time)
    return workspace.input("customer_feed").filter(is_recent)
