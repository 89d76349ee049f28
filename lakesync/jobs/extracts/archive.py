"""History tables, backfills and checks derived from the archived customer extracts."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakesync.errors import UnknownVersion
from lakesync.jobs.tables import CUSTOMER_ATTRIBUTES, CUSTOMER_KEY, SOURCE_TIME
from lakesync.jobs.workspace import Workspace
from lakesync.operators.extracts import Extracts, derive_change_feed, build_scd2_history
from lakesync.operators.joins import union_all
from lakesync.operators.sketches import estimate_extract_overlaps
from lakesync.plans.backfill import (
    backfill_soft_target,
    backfill_stage,
    guard_against_mass_deletes,
    store_as_versions,
)

SNAPSHOT_TIME = "snapshot_time"


def change_feed_from_versions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return the change feed derived from the extracts, including pre- and post-images."""
    workspace = Workspace(spark, data_dir, work_dir)
    feed = workspace.table("customer_changes")
    feed.replace(derive_change_feed(_read_extracts(workspace)))
    return feed.read()


def validity_history_from_snapshots(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's attributes."""
    workspace = Workspace(spark, data_dir, work_dir)
    history = workspace.table("customer_history")
    history.replace(build_scd2_history(_read_extracts(workspace), CUSTOMER_ATTRIBUTES))
    return history.read()


def soft_sync_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill a soft-delete target as if the extracts had been synced daily."""
    workspace = Workspace(spark, data_dir, work_dir)
    target = workspace.table("customers_backfilled")
    backfill_soft_target(_read_extracts(workspace), target)
    return target.read()


def hard_sync_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the stage and its deleted-rows history as if synced daily, and return their union."""
    workspace = Workspace(spark, data_dir, work_dir)
    stage = workspace.table("customers_stage")
    deleted_rows = workspace.table("customers_stage_deleted_rows")
    backfill_stage(_read_extracts(workspace), stage, deleted_rows)
    return stage.read().unionByName(deleted_rows.read())


def mass_delete_guard(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_deleted_share: float = 0.2,
) -> DataFrame:
    """Check whether each extract can be synced without exceeding the customer deletion threshold."""
    workspace = Workspace(spark, data_dir, work_dir)
    return guard_against_mass_deletes(
        _read_extracts(workspace),
        max_deleted_share,
        workspace.table("extract_decisions"),
    )


def time_travel_read(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    version: int = 1,
    as_of: datetime = datetime(2024, 5, 27, 12),
) -> DataFrame:
    """Write the extracts as versions of one table, then read it by version number and by timestamp.

    A request with no matching version returns no rows.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    extracts = _read_extracts(workspace)
    table = workspace.table("customer_versions")
    store_as_versions(extracts, table)
    results = [
        extracts.rows.selectExpr(
            "'' AS request", "0 AS table_version", *extracts.columns
        ).limit(0)
    ]
    for request, version_kwargs in {
        "by_version": {"number": version},
        "by_time": {"as_of": as_of},
    }.items():
        with suppress(UnknownVersion):
            resolved_version = table.version(**version_kwargs)
            label_exprs = (
                f"'{request}' AS request",
                f"{resolved_version.number} AS table_version",
            )
            results.append(table.scan(resolved_version).selectExpr(*label_exprs, "*"))
    return union_all(results)


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ID and row overlap of each pair of extracts, to choose between a sync and a full reload."""
    return estimate_extract_overlaps(
        Workspace(spark, data_dir).input("customer_snapshots"),
        CUSTOMER_KEY,
        SNAPSHOT_TIME,
    )


def _read_extracts(workspace: Workspace) -> Extracts:
    return Extracts.of(
        workspace.input("customer_snapshots"),
        CUSTOMER_KEY,
        SNAPSHOT_TIME,
        [SOURCE_TIME],
    )
