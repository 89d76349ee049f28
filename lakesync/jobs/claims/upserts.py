"""Alternative load strategies for the claims stage: upserts, conditional merges and schema evolution."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from lakesync.functions.times import timestamp
from lakesync.jobs.tables import CLAIM_KEY, CLASS_KEY, CUSTOMER_KEY, RUN_TIME
from lakesync.jobs.workspace import Workspace
from lakesync.operators.diff import change_feed
from lakesync.operators.feed import CHANGE_TYPE
from lakesync.operators.hard_delete import (
    delete_audit_values,
    insert_audit_values,
    update_audit_values,
)
from lakesync.operators.joins import union_all
from lakesync.operators.merge import (
    when_matched,
    when_not_matched,
    when_not_matched_by_source,
)
from lakesync.operators.reconcile import compute_group_totals, apply_changes_to_totals
from lakesync.operators.skew import find_hot_keys, join_lookup, add_exists_flag
from lakesync.operators.soft_delete import get_active_rows
from lakesync.operators.validation import (
    OK,
    VERDICT,
    apply_validation_rules,
    validate_keys,
)
from lakesync.plans.edits import merge_into, overwrite_merging_schema
from lakesync.plans.incremental import upsert_load, watermark_load
from lakesync.plans.joined import join_dimension, refresh_joined
from lakesync.plans.quarantine import write_accepted_and_quarantined


def hard_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert claims without deleting any rows and return the stage.

    Use this load when an export may be incomplete.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    stage = workspace.working_copy("claims_stage")
    upsert_load(workspace.input("claims"), stage, CLAIM_KEY, run_time)
    return stage.read()


def upsert_with_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Add new source columns to the stage schema, upsert the claims and return the stage."""
    workspace = Workspace(spark, data_dir, work_dir)
    stage = workspace.working_copy("claims_stage")
    upsert_load(
        workspace.input("claims"), stage, CLAIM_KEY, run_time, evolve_schema=True
    )
    return stage.read()


def watermark_incremental_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert only the claims modified since the last load and return the stage."""
    workspace = Workspace(spark, data_dir, work_dir)
    stage = workspace.working_copy("claims_stage")
    watermark_load(
        workspace.input("claims"), stage, CLAIM_KEY, "modified_time", run_time
    )
    return stage.read()


def conditional_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge claims according to business rules and return the stage.

    Denied claims are deleted if matched and never inserted. A row is updated only if the source
    is newer, and claims missing from the source are soft-deleted.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    stage = workspace.working_copy("claims_stage")
    now = timestamp(run_time)
    clauses = [
        when_matched("source.claim_status = 'denied'").delete(),
        when_matched("source.modified_time > target.modified_time").update_all(
            update_audit_values(now)
        ),
        when_not_matched("source.claim_status != 'denied'").insert_all(
            insert_audit_values(now)
        ),
        when_not_matched_by_source("target.is_deleted = 0").update(
            delete_audit_values(now)
        ),
    ]
    merge_into(stage, workspace.input("claims"), CLAIM_KEY, clauses)
    return stage.read()


def overwrite_with_schema_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the stage with the claims export, keeping existing columns and adding new ones."""
    workspace = Workspace(spark, data_dir, work_dir)
    stage = workspace.working_copy("claims_stage")
    overwrite_merging_schema(stage, workspace.input("claims"))
    return stage.read()


def validated_class_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load classifications with a valid key, claim reference and class code, and quarantine the rest.

    Returns the validation result for each distinct row.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    classes = workspace.input("claim_classes")
    df = validate_keys(classes, CLASS_KEY)
    df = add_exists_flag(
        df, workspace.input("claims"), find_hot_keys(classes, CLAIM_KEY), "has_claim"
    )
    df = join_lookup(
        df, workspace.input("class_codes"), find_hot_keys(classes, "class_code")
    )
    rejection_rules = {
        "unknown_claim": ~col("has_claim"),
        "unknown_code": isnull("is_active"),
        "retired_code": ~col("is_active"),
    }
    validated = apply_validation_rules(df, rejection_rules)

    curated = workspace.table("claim_classes_curated")
    quarantine = workspace.table("claim_classes_quarantine")
    columns = [*classes.columns, "class_group"]
    write_accepted_and_quarantined(
        validated, curated, columns, quarantine, [*columns, VERDICT]
    )
    results = union_all(
        [curated.read().withColumn(VERDICT, lit(OK)), quarantine.read()]
    )
    return results.select("claim_id", "class_seq", "class_code", "class_group", VERDICT)


def incremental_claim_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's claim count and paid total to match the new export.

    Totals are initialized from the stage, then adjusted using only inserted, updated and deleted claims.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    old_claims, new_claims = (
        workspace.input(name).select(CLAIM_KEY, CUSTOMER_KEY, "paid_amount")
        for name in ("claims_stage", "claims")
    )
    totals = workspace.table("claim_totals")
    totals.replace(compute_group_totals(old_claims, CUSTOMER_KEY, "paid_amount"))
    changes = change_feed(old_claims, new_claims, CLAIM_KEY)
    totals.replace(
        apply_changes_to_totals(totals.read(), changes, CUSTOMER_KEY, "paid_amount")
    )
    return totals.read().toDF(
        CUSTOMER_KEY, "claim_count", "paid_total", "count_change", "paid_change"
    )


def incremental_joined_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Incrementally refresh a materialized join of claims and customers when one load changes both sides.

    The first run initializes the table by joining the two targets, timestamped one day before ``run_time``.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    claims = workspace.input("claims_stage").select(
        CLAIM_KEY, CUSTOMER_KEY, "claim_status", "paid_amount"
    )
    customers = get_active_rows(workspace.input("customers_target"))
    dim_cols = [CUSTOMER_KEY, "first_name", "last_name", "email", "address"]
    joined = workspace.table("claims_with_customers")
    dimension = customers.select(*dim_cols)
    if not joined.exists():
        joined.replace(
            join_dimension(
                claims, dimension, CUSTOMER_KEY, run_time - timedelta(days=1)
            )
        )
    claim_changes = change_feed(claims, workspace.input("claims"), CLAIM_KEY)
    customer_changes = change_feed(
        customers, workspace.input("customers"), CUSTOMER_KEY
    ).select(CHANGE_TYPE, *dim_cols)
    refresh_joined(
        joined,
        claim_changes,
        CLAIM_KEY,
        dimension,
        customer_changes,
        CUSTOMER_KEY,
        run_time,
    )
    return joined.read()
