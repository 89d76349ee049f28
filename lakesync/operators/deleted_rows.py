"""Operators on a stage's deleted-rows table: restoring rows, deduplication and historical row counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from lakesync.functions.columns import (
    Key,
    parse_key_columns,
    columns_except,
    quote_identifiers,
)
from lakesync.functions.schema import select_and_cast
from lakesync.functions.times import timestamp
from lakesync.operators import soft_delete
from lakesync.operators.hard_delete import (
    AUDIT_COLUMNS,
    INSERTED_TIME,
    UPDATED_TIME,
    update_audit_values,
)
from lakesync.operators.joins import union_all
from lakesync.operators.keys import earliest_by_key, latest_by_key
from lakesync.operators.skew import add_exists_flag
from lakesync.operators.timeline import Timeline

DROPPED_ROWS = "dropped_rows"


def rows_to_undelete(
    stage: DataFrame,
    deleted_rows: DataFrame,
    key: Key,
    since: datetime,
    run_time: datetime,
) -> DataFrame:
    """Return new stage rows for keys deleted at or after ``since`` that are still missing from the stage.

    Each row keeps the values and insertion time of the key's latest deletion record.
    """
    key = parse_key_columns(key)
    recent_deletions = deleted_rows.filter(col(UPDATED_TIME) >= timestamp(since))
    latest_deletions = latest_by_key(
        recent_deletions, key, [UPDATED_TIME, INSERTED_TIME]
    )
    missing_rows = latest_deletions.join(
        stage.select(*quote_identifiers(key)), key, "left_anti"
    )
    return select_and_cast(
        missing_rows.withColumns(update_audit_values(timestamp(run_time))), stage.schema
    )


def to_soft_delete_target(
    stage: DataFrame, deleted_rows: DataFrame, key: Key
) -> DataFrame:
    """Convert a stage to a soft-delete target, adding each missing key's latest deletion as a tombstone."""
    key = parse_key_columns(key)
    latest_deletions = latest_by_key(deleted_rows, key, [UPDATED_TIME, INSERTED_TIME])
    tombstones = select_and_cast(
        latest_deletions.join(stage.select(*quote_identifiers(key)), key, "left_anti"),
        stage.schema,
    )
    return union_all(
        df.withColumn("_gone", lit(df is tombstones)) for df in (stage, tombstones)
    ).selectExpr(
        *quote_identifiers(columns_except(stage, AUDIT_COLUMNS)),
        f"{INSERTED_TIME} AS {soft_delete.INSERTED_TIME}",
        f"{UPDATED_TIME} AS {soft_delete.UPDATED_TIME}",
        f"""CASE WHEN _gone THEN '{soft_delete.DELETED}'
                 WHEN {INSERTED_TIME} = {UPDATED_TIME} THEN '{soft_delete.INSERTED}'
                 ELSE '{soft_delete.UPDATED}' END AS {soft_delete.OPERATION}""",
        f"_gone AS {soft_delete.IS_DELETED}",
    )


def deduplicate_deletions(deleted_rows: DataFrame, key: Key) -> DataFrame:
    """Keep the earliest record of each deletion and count the removed duplicates in ``dropped_rows``.

    A key can be deleted only once per insertion, so records with the same key and insertion time
    are duplicates from retried runs.
    """
    dedup_key = [*parse_key_columns(key), INSERTED_TIME]
    return earliest_by_key(
        deleted_rows, dedup_key, [UPDATED_TIME], **{DROPPED_ROWS: count("*") - 1}
    )


def describe_deletions(deletions: DataFrame, stage: DataFrame, key: Key) -> DataFrame:
    """Add a per-key sequence number (``deletion_no``) and a ``back_in_stage`` flag to deduplicated deletions."""
    timeline = Timeline(deletions, key, [INSERTED_TIME])
    numbered = timeline.with_number(deletions, "deletion_no").select(
        *quote_identifiers(deletions.columns), "deletion_no"
    )
    return add_exists_flag(numbered, stage, timeline.hot_keys, "back_in_stage")


def daily_row_counts(stage: DataFrame, deleted_rows: DataFrame, key: Key) -> DataFrame:
    """Return the stage's ``inserted``, ``deleted`` and end-of-day (``rows_at_end``) row counts per ``load_date``."""
    lifetime_key = [*quote_identifiers(parse_key_columns(key)), INSERTED_TIME]
    records = union_all(
        [
            stage.select(*lifetime_key, lit(True).alias("_open")),
            deleted_rows.select(*lifetime_key, UPDATED_TIME),
        ]
    )
    lifetimes = records.groupBy(*lifetime_key).agg(
        expr(f"if(max(_open), NULL, min({UPDATED_TIME})) AS _end")
    )
    events = lifetimes.selectExpr(
        f"stack(2, date({INSERTED_TIME}), 1, 0, date(_end), 0, 1) AS (load_date, inserted, deleted)"
    )
    daily_counts = (
        events.filter("load_date IS NOT NULL")
        .groupBy("load_date")
        .agg(F.sum("inserted").alias("inserted"), F.sum("deleted").alias("deleted"))
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    return daily_counts.withColumn(
        "rows_at_end", expr("sum(inserted - deleted)").over(Window.orderBy("load_date"))
    )
