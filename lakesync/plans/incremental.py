"""Upsert loads that never delete: full-source, watermark-based and latest-record upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from lakesync.functions.columns import Key, column, quote_identifiers, common_columns
from lakesync.functions.schema import merge_schemas
from lakesync.functions.times import timestamp
from lakesync.operators import hard_delete, soft_delete
from lakesync.operators.joins import SOURCE, TARGET
from lakesync.operators.keys import latest_by_key
from lakesync.operators.merge import when_matched, when_not_matched
from lakesync.operators.validation import OK, VERDICT
from lakesync.operators.watermark import high_water_mark, filter_between_watermarks
from lakesync.plans.edits import merge_into, write_batch_merge
from lakesync.plans.runs import restartable_run
from lakesync.sources.scratch import ScratchDirectory
from lakesync.sources.table import Table
from lakesync.sources.versions import Version

HIGH_WATER_MARK = "high_water_mark"


def upsert_load(
    source_df: DataFrame,
    stage: Table,
    key: Key,
    run_time: datetime,
    evolve_schema: bool = False,
) -> Version:
    """Upsert new and changed source rows into a staging table.

    With ``evolve_schema``, source-only columns are first added to the table. They are null in
    existing rows, so a non-null source value in one of them counts as a change.
    """
    base = stage.version()
    source_schema = source_df.drop(*hard_delete.AUDIT_COLUMNS).schema
    if evolve_schema and set(source_schema.names) - set(base.schema.names):
        # Every file in a version contains all its columns, so adding a column requires a full table rewrite.
        base = replace(base, schema=merge_schemas(base.schema, source_schema))
        upserted_df = hard_delete.hard_upsert(
            source_df, stage.scan(base), key, run_time
        )
        return stage.publish(
            base, "upsert", upserted_df, gather=not base.layout.is_bucketed_by(key)
        )
    stage_df = stage.scan(base)
    source_df = hard_delete.select_load_columns(source_df, stage_df, key)
    return merge_into(
        stage,
        source_df,
        key,
        hard_delete.build_upsert_clauses(source_df, stage_df, key, run_time),
    )


def watermark_load(
    source_df: DataFrame, stage: Table, key: Key, time_col: str, run_time: datetime
) -> Version:
    """Upsert only the source rows whose ``time_col`` is later than the staging table's high-water mark.

    The first load derives the watermark from the table's rows. The new watermark is committed
    atomically with the data, so it can never get ahead of it. It is computed before the batch is
    read, so rows modified in the meantime are deferred to the next load.
    """
    base = stage.version()
    stage_df = stage.scan(base)
    source_df = hard_delete.select_load_columns(source_df, stage_df, key)
    old_watermark = base.marks.get(HIGH_WATER_MARK) or high_water_mark(
        stage_df, time_col
    )
    new_watermark = high_water_mark(source_df, time_col, after=old_watermark)
    batch_df = filter_between_watermarks(
        source_df, time_col, old_watermark, new_watermark
    )
    merged_version = write_batch_merge(
        stage,
        base,
        batch_df,
        key,
        hard_delete.build_upsert_clauses(source_df, stage_df, key, run_time),
    )
    return stage.commit(
        merged_version.successor("upsert", {HIGH_WATER_MARK: new_watermark})
    )


def upsert_newer_records(
    validated_df: DataFrame,
    target: Table,
    key: Key,
    order_by: Sequence[str],
    quarantine: Table,
    run_time: datetime | None = None,
) -> Version:
    """Upsert the latest record per key into a soft-delete target, unless the target row is at least as recent.

    ``validated_df`` must have a ``verdict`` column; rows that are not 'ok' go to ``quarantine``. The
    first column of ``order_by`` is the record timestamp, and the rest are tiebreakers. A newer record
    restores a soft-deleted row.
    """
    time_col = order_by[0]
    with restartable_run(target, "upsert", run_time) as run, ScratchDirectory(
        target.spark
    ) as scratch:
        data_cols = common_columns(
            validated_df, target.read(), soft_delete.AUDIT_COLUMNS
        )
        validated_df = scratch.save(validated_df).rows
        run.record(
            quarantine, validated_df.filter(f"{VERDICT} != '{OK}'").drop(*data_cols)
        )

        valid_df = validated_df.filter(f"{VERDICT} = '{OK}'").select(
            *quote_identifiers(dict.fromkeys([*data_cols, *order_by]))
        )
        is_newer = column(time_col, TARGET).isNull() | (
            column(time_col, TARGET) < column(time_col, SOURCE)
        )
        run_timestamp = timestamp(run.time)
        clauses = [
            when_matched(is_newer).update_all(
                soft_delete.audit_on_update(run_timestamp)
            ),
            when_not_matched().insert_all(soft_delete.audit_on_insert(run_timestamp)),
        ]
        latest_df = latest_by_key(valid_df, key, order_by)
        return run.finish(write_batch_merge(target, run.base, latest_df, key, clauses))
