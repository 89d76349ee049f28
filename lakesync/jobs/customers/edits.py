"""Load and DML jobs for the customer table. Each job returns the updated table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakesync.jobs.tables import CUSTOMER_KEY, CUSTOMER_SCHEMA, RUN_TIME, SOURCE_TIME
from lakesync.jobs.workspace import Workspace
from lakesync.operators.keys import dedup_by_key, drop_null_keys
from lakesync.plans.edits import delete_rows, update_rows
from lakesync.sources.generator import generate_customers


def customer_datagen(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    seed: int = 0,
) -> DataFrame:
    """Generate a synthetic customer table with the same row count as the source."""
    workspace = Workspace(spark, data_dir, work_dir)
    table = workspace.table("generated_customers").create(CUSTOMER_SCHEMA)
    table.overwrite(
        generate_customers(spark, workspace.input("customers").count(), run_time, seed)
    )
    return table.read()


def customer_table_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the customer table with source rows deduplicated by ID and name."""
    workspace = Workspace(spark, data_dir, work_dir)
    table = workspace.table("customers").create(CUSTOMER_SCHEMA)
    table.overwrite(
        dedup_by_key(
            workspace.input("customers"), [CUSTOMER_KEY, "first_name", "last_name"]
        )
    )
    return table.read()


def update_where(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    old_name: str = "Quorvane",
    new_name: str = "Ombrelisk",
) -> DataFrame:
    """Update last names matching ``old_name`` to ``new_name`` in the customer table."""
    table = Workspace(spark, data_dir, work_dir).working_copy("customers")
    update_rows(table, col("last_name") == old_name, {"last_name": lit(new_name)})
    return table.read()


def delete_where(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    last_names: Sequence[str] = ("Threlmock", "Vrandisk"),
) -> DataFrame:
    """Delete customers with any of the given last names from the customer table."""
    table = Workspace(spark, data_dir, work_dir).working_copy("customers")
    delete_rows(table, col("last_name").isin(*last_names))
    return table.read()


def insert_rows_by_name(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert a placeholder row for each customer referenced by claims but missing from the customer table.

    Only the ID and source timestamp are set, the latter to the earliest ``modified_time`` of the customer's claims.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    table = workspace.working_copy("customers")
    claims_by_customer = drop_null_keys(
        workspace.input("claims"), CUSTOMER_KEY
    ).groupBy(CUSTOMER_KEY)
    earliest_times = claims_by_customer.agg(F.min("modified_time").alias(SOURCE_TIME))
    missing_customers = earliest_times.join(
        table.read().select(CUSTOMER_KEY).distinct(), CUSTOMER_KEY, "left_anti"
    )
    table.append(missing_customers.select(SOURCE_TIME, CUSTOMER_KEY))
    return table.read()
