"""Pre-load source profiling: key quality, schema drift and column statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesync.jobs.tables import CLAIM_KEY, CLASS_KEY, CUSTOMER_KEY
from lakesync.jobs.workspace import Workspace
from lakesync.operators import keys
from lakesync.operators.joins import union_all
from lakesync.operators.reconcile import detect_schema_drift
from lakesync.operators.sketches import profile_columns

SOURCE_KEYS = {
    "customers": CUSTOMER_KEY,
    "claims": CLAIM_KEY,
    "claim_classes": CLASS_KEY,
    "customer_snapshots": f"{CUSTOMER_KEY},snapshot_time",
}

SOURCE_TO_TARGET = {
    "claims": "claims_stage",
    "customers": "customers_target",
    "claim_classes": "claim_classes_stage",
}


def key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting keys in each source and report whether it can be merged."""
    workspace = Workspace(spark, data_dir)
    return union_all(
        keys.key_quality(workspace.input(name), key).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, key in SOURCE_KEYS.items()
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shared, source-only and target-only columns of each load, with their completeness."""
    workspace = Workspace(spark, data_dir)
    return union_all(
        detect_schema_drift(
            workspace.input(source), workspace.input(target)
        ).selectExpr(f"'{target}' AS target_table", "*")
        for source, target in SOURCE_TO_TARGET.items()
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and approximate distinct counts per column for the claims source and staging tables."""
    workspace = Workspace(spark, data_dir)
    return union_all(
        profile_columns(workspace.input(name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in ("claims", "claims_stage")
    )
