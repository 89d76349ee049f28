"""Read-only reports on source claims and their differences from the stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakesync.functions.contacts import email_from_names, name_part
from lakesync.jobs.tables import CLAIM_KEY, CLASS_KEY, CUSTOMER_KEY
from lakesync.jobs.workspace import Workspace
from lakesync.operators import diff
from lakesync.operators.reconcile import compare_key_ranges, reconcile_by_month
from lakesync.operators.validation import find_orphans
from lakesync.operators.watermark import find_changes_missed_by_watermark


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column, count the claims whose value the next load would populate, set to null or replace."""
    return diff.column_change_counts(
        *_read_claims_and_stage(spark, data_dir), CLAIM_KEY
    )


def nested_payload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff source and staged classifications field by field, including nested structs and arrays."""
    workspace = Workspace(spark, data_dir)
    return diff.field_differences(
        workspace.input("claim_classes"),
        workspace.input("claim_classes_stage"),
        CLASS_KEY,
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile claim counts and paid amounts between source and stage by loss month."""
    monthly_totals = reconcile_by_month(
        *_read_claims_and_stage(spark, data_dir), CLAIM_KEY, "loss_date", "paid_amount"
    )
    return monthly_totals.withColumnsRenamed(
        {
            "month": "loss_month",
            "source_amount": "source_paid",
            "stage_amount": "stage_paid",
        }
    )


def key_range_comparison(
    spark: SparkSession, data_dir: str, width: int = 100
) -> DataFrame:
    """Compare source and stage checksums per claim ID range to find the ranges that need reloading."""
    return compare_key_ranges(
        *_read_claims_and_stage(spark, data_dir), CLAIM_KEY, width
    )


def watermark_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed claims that a ``modified_time`` watermark would miss, with the reason for each."""
    return find_changes_missed_by_watermark(
        *_read_claims_and_stage(spark, data_dir), CLAIM_KEY, "modified_time"
    )


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims whose customer key is null or references an unknown or deleted customer."""
    workspace = Workspace(spark, data_dir)
    claims = workspace.input("claims").select(CLAIM_KEY, CUSTOMER_KEY, "paid_amount")
    return find_orphans(
        claims, workspace.input("customers_target"), CUSTOMER_KEY, "customer"
    ).distinct()


def contact_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each claimant's name into first and last names and derive an email address."""
    claimants = (
        Workspace(spark, data_dir)
        .input("claims")
        .select(CLAIM_KEY, "claimant_name")
        .distinct()
    )
    name = col("claimant_name")
    names = claimants.select(
        CLAIM_KEY,
        name_part(name, 0).alias("first_name"),
        name_part(name, 1).alias("last_name"),
    )
    return names.withColumn(
        "email", email_from_names(col("first_name"), col("last_name"))
    )


def _read_claims_and_stage(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    workspace = Workspace(spark, data_dir)
    return workspace.input("claims"), workspace.input("claims_stage")
