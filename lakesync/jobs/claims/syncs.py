"""Full loads that mirror the sources into the claim stage tables and archive deleted rows separately."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from lakesync.functions.contacts import normalize_case
from lakesync.functions.times import month_label
from lakesync.jobs.tables import CLAIM_KEY, CLASS_KEY, RUN_TIME
from lakesync.jobs.workspace import Workspace
from lakesync.operators.dml import delete_where
from lakesync.operators.joins import union_all
from lakesync.plans.changes import table_changes
from lakesync.plans.loads import QUARANTINE, hard_delete_load
from lakesync.plans.named_loads import load_stage
from lakesync.sources.layout import Layout
from lakesync.sources.table import Table

# Source table, target table and key of each nightly stage load.
STAGE_LOADS = (
    ("claims", "claims_stage", CLAIM_KEY),
    ("claim_classes", "claim_classes_stage", CLASS_KEY),
)

# Target Parquet size per load task, in bytes.
BUCKET_BYTES = 512 * 2**20

# Spark's default for spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000


def hard_delete_sync(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync the claims stage with the full claims export and return the stage."""
    stage, _ = _sync_claims(Workspace(spark, data_dir, work_dir), run_time)
    return stage.read()


def deleted_rows_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync the claims stage and return its full deleted-rows history with deletion timestamps."""
    _, deleted_rows = _sync_claims(Workspace(spark, data_dir, work_dir), run_time)
    return deleted_rows.read()


def curated_stage_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load non-draft claims with normalized statuses and return the stage.

    A claim that reverted to draft still exists in the source, so its stage row is left unchanged.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    claims = workspace.input("claims")
    normalized = claims.withColumn("claim_status", normalize_case(col("claim_status")))
    curated = delete_where(normalized, "claim_status = 'draft'")
    stage, deleted_rows = _open_claim_tables(workspace)
    hard_delete_load(
        curated,
        stage,
        CLAIM_KEY,
        run_time,
        source_keys=claims,
        deleted_rows=deleted_rows,
    )
    return stage.read()


def composite_key_sync(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync classifications on a two-column composite key that the source does not enforce.

    Rows with a null or conflicting key are quarantined. Returns the stage's non-nested columns.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    stage = workspace.working_copy("claim_classes_stage")
    source = workspace.input("claim_classes")
    hard_delete_load(
        source, stage, CLASS_KEY, run_time, quarantine=stage.companion(QUARANTINE)
    )
    return stage.read().drop("flags", "review")


def multi_table_stage_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run every load in ``STAGE_LOADS`` and return the row counts for each target table."""
    workspace = Workspace(spark, data_dir, work_dir)
    sources = workspace.namespace("sources")
    stages = workspace.namespace("stages")
    workspace.working_copy("claims_stage_deleted_rows", stages)
    reports = []
    for source, target, key in STAGE_LOADS:
        stage = workspace.working_copy(target, stages)
        source_name = workspace.publish_input(source, sources)
        report = load_stage(
            spark, source_name, f"{stages.name}.{target}", key, run_time
        )
        count_exprs = [f"{count}L AS {name}" for name, count in report.counts().items()]
        reports.append(
            stage.read().selectExpr(
                f"'{target}' AS target_table", *count_exprs, "count(*) AS rows_after"
            )
        )
    return union_all(reports)


def partition_scoped_sync(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync a claims stage partitioned by loss month, rewriting only the changed partitions.

    Returns each partition's row counts before and after the load, and whether it was rewritten.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    loss_month = month_label(col("loss_date"))
    stage = workspace.table("claims_stage_by_month")
    if not stage.exists():
        df = workspace.input("claims_stage").withColumn("loss_month", loss_month)
        stage.replace(df, Layout.partitioned("loss_month"))
    old_version = stage.version()
    source = workspace.input("claims").withColumn("loss_month", loss_month)
    deleted_rows = workspace.working_copy("claims_stage_deleted_rows")
    hard_delete_load(source, stage, CLAIM_KEY, run_time, deleted_rows=deleted_rows)
    new_version = stage.version()

    old_parts = old_version.partitions()
    new_parts = new_version.partitions()
    rewritten_months = [
        month
        for month in {*old_parts, *new_parts}
        if old_parts.get(month) != new_parts.get(month)
    ]
    df = union_all(
        stage.scan(version).select(
            "loss_month", lit(version is new_version).alias("is_after")
        )
        for version in (old_version, new_version)
    )
    return df.groupBy("loss_month").agg(
        expr("count_if(NOT is_after) AS rows_before"),
        expr("count_if(is_after) AS rows_after"),
        col("loss_month").isin(rewritten_months).alias("rewritten"),
    )


def bucketed_stage_sync(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync a claims stage bucketed by key, so that only the source is shuffled.

    The first run buckets the stage, and every load preserves that layout. Returns the stage.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    stage = workspace.table("claims_stage_bucketed")
    if not stage.exists():
        num_buckets = max(
            spark.sparkContext.defaultParallelism,
            workspace.input_bytes("claims_stage") // BUCKET_BYTES,
        )
        stage.replace(
            workspace.input("claims_stage"),
            Layout.bucketed(CLAIM_KEY, min(num_buckets, MAX_BUCKETS)),
        )
    hard_delete_load(workspace.input("claims"), stage, CLAIM_KEY, run_time)
    return stage.read()


def stage_change_feed(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync the claims stage and return that load's inserts, update pre- and post-images, and deletes.

    Downstream tables can apply this change feed instead of rescanning the whole stage.
    """
    stage, _ = _sync_claims(Workspace(spark, data_dir, work_dir), run_time)
    return table_changes(stage, CLAIM_KEY, after=stage.version().number - 1).drop(
        "commit_time"
    )


def _open_claim_tables(workspace: Workspace) -> tuple[Table, Table]:
    return workspace.working_copy("claims_stage"), workspace.working_copy(
        "claims_stage_deleted_rows"
    )


def _sync_claims(workspace: Workspace, run_time: datetime) -> tuple[Table, Table]:
    stage, deleted_rows = _open_claim_tables(workspace)
    hard_delete_load(
        workspace.input("claims"), stage, CLAIM_KEY, run_time, deleted_rows=deleted_rows
    )
    return stage, deleted_rows
