"""Clone the claim tables for development environments and trial runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesync.jobs.tables import CLAIM_KEY
from lakesync.jobs.workspace import Workspace
from lakesync.operators.joins import union_all
from lakesync.operators.merge import when_matched, when_not_matched_by_source
from lakesync.plans.copies import Environments, borrows_files, shallow_clone
from lakesync.plans.edits import merge_into
from lakesync.sources.catalog import NamedTable, Namespace

PRODUCTION_TABLES = ("claims", "claim_classes", "class_codes")


def environment_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, times: int = 2
) -> DataFrame:
    """Load the claim tables into production and refresh the dev and clone environments from it.

    Setup and refresh run for ``times`` iterations to demonstrate that they are idempotent and safe to schedule.
    Returns each table's row and column counts, queried through SQL, and whether it shares files with production.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    prefix = f"{workspace.prefix}env_"
    environments = Environments.create(spark, workspace.location, prefix)
    for name in PRODUCTION_TABLES:
        environments.prod.table(name).replace(workspace.input(name))
    for _ in range(times):
        Environments.create(spark, workspace.location, prefix).refresh()
    return union_all(
        _summarize_table(
            namespace.table(name),
            namespace.name.removeprefix(prefix),
            environments.prod,
        )
        for namespace in Namespace.starting_with(spark, prefix)
        for name in namespace.table_names()
    )


def clone_trial_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Preview deletes and paid amount updates on a shallow clone of the staging table.

    Returns each claim's paid amount in both the unmodified original and the clone.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    original = workspace.working_copy("claims_stage")
    clone = workspace.table("claims_stage_trial")
    shallow_clone(original, clone)
    merge_clauses = [
        when_not_matched_by_source().delete(),
        when_matched().update({"paid_amount": "source.paid_amount"}),
    ]
    merge_into(
        clone,
        workspace.input("claims").select(CLAIM_KEY, "paid_amount"),
        CLAIM_KEY,
        merge_clauses,
    )
    joined_df = (
        original.read()
        .alias("original")
        .join(clone.read().alias("clone"), CLAIM_KEY, "left")
    )
    return joined_df.selectExpr(
        CLAIM_KEY,
        "original.paid_amount AS original_paid",
        f"clone.{CLAIM_KEY} IS NOT NULL AS in_clone",
        "clone.paid_amount AS clone_paid",
    )


def _summarize_table(table: NamedTable, environment: str, prod: Namespace) -> DataFrame:
    df = table.spark.table(table.sql_name)
    return df.selectExpr(
        f"'{environment}' AS environment",
        f"'{table.name}' AS table_name",
        "count(*) AS row_count",
        f"{len(df.columns)} AS column_count",
        f"{borrows_files(table, prod.table(table.name))} AS shares_prod_files",
    )
