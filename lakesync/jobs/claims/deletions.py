"""Jobs for cascading claim deletes and for managing the deleted-rows history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lakesync.jobs.tables import CLAIM_KEY, RUN_TIME
from lakesync.jobs.workspace import Workspace
from lakesync.operators.deleted_rows import (
    to_soft_delete_target,
    describe_deletions,
    daily_row_counts,
)
from lakesync.plans.named_loads import load_soft_target
from lakesync.plans.removals import cascade_deletions, drop_retried_deletions, undelete


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Delete claims missing from the source, cascading to all descendant claims and related classifications.

    Returns each deleted claim with its root claim, cascade depth and classification row count.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    stage = workspace.working_copy("claims_stage")
    classes = workspace.working_copy("claim_classes_stage")
    class_counts = classes.read().groupBy(CLAIM_KEY).agg(count("*").alias("class_rows"))
    deleted = cascade_deletions(
        workspace.input("claims"),
        stage,
        CLAIM_KEY,
        "parent_claim_id",
        [classes],
        run_time,
    )
    return deleted.join(class_counts, CLAIM_KEY, "left").selectExpr(
        CLAIM_KEY,
        "root AS root_claim_id",
        "int(depth) AS depth",
        "coalesce(class_rows, 0) AS class_rows",
    )


def undelete_from_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    since: datetime = datetime(2024, 5, 15),
) -> DataFrame:
    """Restore claims deleted since the given time and return the updated stage."""
    workspace = Workspace(spark, data_dir, work_dir)
    stage = workspace.working_copy("claims_stage")
    undelete(
        stage,
        workspace.working_copy("claims_stage_deleted_rows").read(),
        CLAIM_KEY,
        since,
        run_time,
    )
    return stage.read()


def history_retry_cleanup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Remove duplicate history records written by retried loads and return the remaining deletions."""
    workspace = Workspace(spark, data_dir, work_dir)
    deletions = drop_retried_deletions(
        workspace.working_copy("claims_stage_deleted_rows"), CLAIM_KEY
    )
    deletions = deletions.select(
        CLAIM_KEY, "row_inserted_time", "row_updated_time", "dropped_rows"
    )
    report = describe_deletions(
        deletions, workspace.working_copy("claims_stage").read(), CLAIM_KEY
    )
    return report.withColumn("deletion_no", col("deletion_no").cast("int"))


def stage_size_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claims stage's daily insert, delete and total row counts from the audit columns."""
    workspace = Workspace(spark, data_dir)
    return daily_row_counts(
        workspace.input("claims_stage"),
        workspace.input("claims_stage_deleted_rows"),
        CLAIM_KEY,
    )


def soft_delete_migration(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Migrate the stage and its deleted-rows history to one soft-delete table, then load it by table name."""
    workspace = Workspace(spark, data_dir, work_dir)
    targets = workspace.namespace("targets")
    target = targets.table("claims_target")
    if not target.exists():
        stage = workspace.input("claims_stage")
        deleted_rows = workspace.input("claims_stage_deleted_rows")
        target.replace(to_soft_delete_target(stage, deleted_rows, CLAIM_KEY))
    source_name = workspace.publish_input("claims", workspace.namespace("sources"))
    load_soft_target(
        spark, source_name, f"{targets.name}.{target.name}", CLAIM_KEY, run_time
    )
    return spark.table(target.sql_name)
