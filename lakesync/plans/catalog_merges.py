"""Full loads of catalog tables with native MERGE support, such as Delta Lake or Iceberg.

Source and target are compared in one join, as in :mod:`lakesync.plans.loads`. Only changed rows
are materialized and then applied with a single MERGE, which minimizes file rewrites.
The target must exist and have its audit columns. Null or conflicting source keys fail the load.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakesync.functions.columns import (
    Key,
    all_of,
    column,
    parse_key_columns,
    quote_identifier,
    quote_identifiers,
)
from lakesync.functions.schema import select_and_cast
from lakesync.functions.times import session_now
from lakesync.operators.hard_delete import INSERTED_TIME, compute_hard_delete_merge
from lakesync.operators.merge import ACTION, DELETE, INSERT, UPDATE, drop_merge_metadata
from lakesync.operators.soft_delete import (
    ANY_CHANGE,
    ChangeRule,
    compute_soft_delete_merge,
)
from lakesync.plans.loads import DELETED_ROWS
from lakesync.plans.tally import LoadReport, ObservedOutcome
from lakesync.sources.scratch import ScratchDirectory

log = logging.getLogger(__name__)

_CHANGES = "_changes"


def hard_delete_merge(
    source_df: DataFrame,
    stage: str,
    key: Key,
    run_time: datetime | None = None,
    *,
    source_keys: DataFrame | None = None,
    max_deleted_share: float = 1.0,
) -> LoadReport:
    """Sync the table named ``stage``, first archiving the rows to be deleted in ``<stage>_deleted_rows``.

    Deletions that are already archived are skipped, so a load interrupted between the two
    writes is safe to retry. For the other arguments, see
    :func:`~lakesync.plans.loads.hard_delete_load`.
    """
    spark = source_df.sparkSession
    run_time = run_time or session_now(spark)
    observed = ObservedOutcome.of_hard_sync(
        compute_hard_delete_merge(
            source_df, spark.table(stage), key, run_time, source_keys
        )
    )
    return _apply_changes(
        observed,
        stage,
        parse_key_columns(key),
        run_time,
        max_deleted_share,
        f"{stage}_{DELETED_ROWS}",
    )


def soft_delete_merge(
    source_df: DataFrame,
    target: str,
    key: Key,
    run_time: datetime | None = None,
    *,
    rule: ChangeRule = ANY_CHANGE,
    max_deleted_share: float = 1.0,
) -> LoadReport:
    """Sync the table named ``target`` with the same semantics as :func:`~lakesync.plans.loads.soft_delete_load`."""
    spark = source_df.sparkSession
    run_time = run_time or session_now(spark)
    observed = ObservedOutcome.of_soft_sync(
        compute_soft_delete_merge(source_df, spark.table(target), key, run_time, rule)
    )
    return _apply_changes(
        observed, target, parse_key_columns(key), run_time, max_deleted_share
    )


def _apply_changes(
    observed: ObservedOutcome,
    target: str,
    key: list[str],
    run_time: datetime,
    max_deleted_share: float,
    deleted_rows_table: str | None = None,
) -> LoadReport:
    with ScratchDirectory(observed.outcome.sparkSession) as scratch:
        changes_df = scratch.save(
            observed.outcome.filter(col(ACTION).isin(INSERT, UPDATE, DELETE))
        ).rows
        report = observed.report(run_time, max_deleted_share)
        if deleted_rows_table and report.deleted:
            _append_new_deletions(
                drop_merge_metadata(changes_df.filter(col(ACTION) == DELETE)),
                deleted_rows_table,
                key,
            )
        if report.has_changes:
            _merge(changes_df, target, key)
    log.info("Loaded %s: %s", target, report)
    return report


def _append_new_deletions(deleted_df: DataFrame, table: str, key: list[str]) -> None:
    """Append deletions not yet recorded in ``table``. A key can be deleted only once per insertion."""
    spark = deleted_df.sparkSession
    dedup_key = [*key, INSERTED_TIME]
    if not spark.catalog.tableExists(table):
        deleted_df.write.saveAsTable(table)
        return
    existing_df = spark.table(table)
    new_deletions_df = deleted_df.join(
        existing_df.select(*quote_identifiers(dedup_key)).distinct(),
        dedup_key,
        "left_anti",
    )
    select_and_cast(new_deletions_df, existing_df.schema).write.insertInto(table)


def _merge(changes_df: DataFrame, table: str, key: list[str]) -> None:
    assignments = {
        quote_identifier(name): column(name, _CHANGES)
        for name in drop_merge_metadata(changes_df).columns
    }
    merge_condition = all_of(
        column(name, _CHANGES).eqNullSafe(column(name, table)) for name in key
    )
    writer = changes_df.alias(_CHANGES).mergeInto(table, merge_condition)
    writer = writer.whenMatched(column(ACTION, _CHANGES) == DELETE).delete()
    writer = writer.whenMatched().update(
        {
            name: value
            for name, value in assignments.items()
            if name not in quote_identifiers(key)
        }
    )
    writer.whenNotMatched(column(ACTION, _CHANGES) == INSERT).insert(
        assignments
    ).merge()
