"""Jobs for transferring customer tables between namespaces and erasing deleted customers' PII."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from lakesync.jobs.tables import CUSTOMER_ATTRIBUTES, CUSTOMER_KEY
from lakesync.jobs.workspace import Workspace
from lakesync.operators.joins import union_all
from lakesync.operators.soft_delete import IS_DELETED
from lakesync.plans.copies import shallow_clone
from lakesync.plans.edits import delete_rows
from lakesync.plans.erasure import erase

log = logging.getLogger(__name__)

CLAIMANT_PII_COLUMNS = ("claimant_name", "notes")

# Maps each table containing PII to the columns to set to null. An empty tuple deletes the rows instead.
ERASED_TABLES = {
    "customers_target": (),
    "customer_snapshots": (),
    "customer_feed": (),
    "claims_stage": CLAIMANT_PII_COLUMNS,
    "claims_stage_deleted_rows": CLAIMANT_PII_COLUMNS,
}


def customer_erasure(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Erase deleted customers' PII from every table and return row counts per table and customer.

    The IDs are persisted first because their tombstones are erased too. Rerun the job to resume an interrupted run.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    tombstones = (
        workspace.working_copy("customers_target")
        .read()
        .filter(IS_DELETED)
        .select(CUSTOMER_KEY)
    )
    erasure_log = workspace.table("erased_customers").create(tombstones.schema)
    excluded_ids = (
        workspace.input("customers")
        .select(CUSTOMER_KEY)
        .union(erasure_log.read())
        .distinct()
    )
    ids_to_erase = tombstones.join(excluded_ids, CUSTOMER_KEY, "left_anti")
    if not ids_to_erase.isEmpty():
        erasure_log.append(ids_to_erase)

    audit_dfs = []
    for name, pii_cols in ERASED_TABLES.items():
        table = workspace.working_copy(name)
        group_exprs = [f"'{name}' AS table_name", CUSTOMER_KEY]
        erase(table, erasure_log.read(), CUSTOMER_KEY, pii_cols)
        has_pii = f"coalesce({', '.join(pii_cols or CUSTOMER_ATTRIBUTES)}) IS NOT NULL AS is_personal"
        audit_dfs.append(
            workspace.input(name).selectExpr(*group_exprs, "false AS remains")
        )
        audit_dfs.append(
            table.read().selectExpr(*group_exprs, "true AS remains", has_pii)
        )
    return (
        union_all(audit_dfs)
        .groupBy("table_name", CUSTOMER_KEY)
        .agg(
            expr("count_if(NOT remains) AS rows_before"),
            expr("count_if(remains) AS rows_after"),
            expr("count_if(is_personal) AS personal_rows"),
        )
    )


def external_table_handover(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Transfer the customer target and a shallow clone to another namespace without copying data.

    Tombstones are deleted from the target but kept in the clone. Both are external tables, stored outside
    either namespace. Returns the table, its version 0 and the clone, read from the destination namespace.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    source_namespace = workspace.namespace("giver")
    dest_namespace = workspace.namespace("taker")
    locations = {
        name: f"{workspace.location}/external/{name}"
        for name in ("customers", "customers_clone")
    }
    table, clone = (
        source_namespace.table(name, location) for name, location in locations.items()
    )
    if not table.exists():
        table.replace(workspace.input("customers_target"))
    shallow_clone(table, clone, version=0)
    delete_rows(table, IS_DELETED)
    table.unregister()
    clone.unregister()

    table, clone = (
        dest_namespace.register(f"received_{name}", location)
        for name, location in locations.items()
    )
    log.info("Handed over %s and %s", table.describe(), clone.describe())
    results = {
        "table": spark.table(table.sql_name),
        "version_0": table.read(0),
        "clone": spark.table(clone.sql_name),
    }
    return union_all(
        df.select(lit(label).alias("reading"), "*") for label, df in results.items()
    )
