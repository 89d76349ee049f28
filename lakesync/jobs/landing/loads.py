"""Load CSV and JSON lines from the landing directory and track ingested files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakesync.jobs.tables import CUSTOMER_KEY, CUSTOMER_SCHEMA, RUN_TIME, SOURCE_TIME
from lakesync.jobs.workspace import Workspace
from lakesync.operators.joins import union_all
from lakesync.operators.landing import (
    FILE_NAME,
    LINE_ID,
    RAW_LINE,
    read_csv_records,
    read_json_records,
)
from lakesync.operators.validation import OK, VERDICT
from lakesync.plans.incremental import upsert_newer_records
from lakesync.plans.quarantine import write_accepted_and_quarantined
from lakesync.streaming.landing import LandingStream


def landing_csv_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load valid CSV records into a typed customer table and quarantine invalid lines.

    Returns the validation result for every line except headers and empty lines.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    validated_df = read_csv_records(
        _read_landing_lines(workspace, ".csv"), CUSTOMER_SCHEMA
    )
    target = workspace.table("landed_customers")
    quarantine = workspace.table("landed_csv_quarantine")
    customer_cols = CUSTOMER_SCHEMA.names
    write_accepted_and_quarantined(
        validated_df,
        target,
        [LINE_ID, *customer_cols],
        quarantine,
        [LINE_ID, FILE_NAME, RAW_LINE, VERDICT],
    )
    result_df = union_all(
        [target.read().withColumn(VERDICT, lit(OK)), quarantine.read()]
    )
    return result_df.select(LINE_ID, VERDICT, *customer_cols)


def landing_json_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert each customer's latest valid JSON record unless the target row is newer; return the target."""
    workspace = Workspace(spark, data_dir, work_dir)
    validated_df = read_json_records(
        _read_landing_lines(workspace, ".json"), CUSTOMER_SCHEMA
    )
    target = workspace.working_copy("customers_target")
    quarantine = workspace.table("landed_json_quarantine")
    upsert_newer_records(
        validated_df, target, CUSTOMER_KEY, [SOURCE_TIME, LINE_ID], quarantine, run_time
    )
    return target.read()


def stream_landing_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate landed lines, and return the file ingestion log."""
    workspace = Workspace(spark, data_dir, work_dir)
    stream = LandingStream(
        workspace.table("landed_lines"), workspace.table("landed_files")
    )
    return stream.drain(workspace.stream("customer_landing"))


def _read_landing_lines(workspace: Workspace, suffix: str) -> DataFrame:
    lines = workspace.input("customer_landing").select(LINE_ID, FILE_NAME, RAW_LINE)
    return lines.filter(col(FILE_NAME).endswith(suffix))
