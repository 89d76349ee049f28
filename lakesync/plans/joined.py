"""Incrementally refresh a materialized fact-dimension join from the change feeds of both tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lakesync.functions.columns import (
    Key,
    get_fields,
    parse_key_columns,
    columns_except,
    quote_identifiers,
)
from lakesync.functions.comparison import rows_differ
from lakesync.functions.times import timestamp
from lakesync.operators.feed import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    POSTIMAGE,
    filter_change_types,
)
from lakesync.operators.joins import SOURCE, TARGET, union_all
from lakesync.operators.merge import when_matched, when_not_matched
from lakesync.operators.skew import join_lookup
from lakesync.plans.edits import merge_batch_into
from lakesync.sources.scratch import ScratchDirectory
from lakesync.sources.table import Table
from lakesync.sources.versions import Version

REFRESHED_TIME = "refreshed_time"


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, dim_key: Key, run_time: datetime
) -> DataFrame:
    """Left join facts to a dimension and add ``refreshed_time``. Unmatched facts get null dimension columns."""
    columns = [*fact_df.columns, *columns_except(dim_df, fact_df.columns)]
    return join_lookup(fact_df, dim_df, dim_key).select(
        *quote_identifiers(columns), timestamp(run_time).alias(REFRESHED_TIME)
    )


def refresh_joined(
    joined_table: Table,
    fact_feed_df: DataFrame,
    fact_key: Key,
    old_dim_df: DataFrame,
    dim_feed_df: DataFrame,
    dim_key: Key,
    run_time: datetime,
) -> Version:
    """Apply the change feeds from one fact load and one dimension load to a stored :func:`join_dimension` result.

    Only changed facts and existing facts whose dimension row changed are rejoined. ``refreshed_time`` is
    updated only when a row's values differ, so applying the same changes is idempotent.
    """
    fact_key = parse_key_columns(fact_key)
    dim_key = parse_key_columns(dim_key)
    with ScratchDirectory(joined_table.spark) as scratch:
        fact_changes_df, dim_changes_df = (
            scratch.save(filter_change_types(feed_df, INSERT, POSTIMAGE, DELETE)).rows
            for feed_df in (fact_feed_df, dim_feed_df)
        )
        changed_keys_df = dim_changes_df.select(*quote_identifiers(dim_key))
        existing_facts_df = joined_table.read().select(
            *quote_identifiers(columns_except(fact_changes_df, [CHANGE_TYPE]))
        )
        dependent_facts_df = join_lookup(
            existing_facts_df, changed_keys_df, dim_key, "left_semi"
        ).join(fact_changes_df, fact_key, "left_anti")
        affected_facts_df = scratch.save(
            union_all(
                [
                    fact_changes_df,
                    dependent_facts_df.withColumn(CHANGE_TYPE, lit(POSTIMAGE)),
                ]
            )
        ).rows

        unchanged_dim_df = old_dim_df.join(changed_keys_df, dim_key, "left_anti")
        current_dim_df = unchanged_dim_df.unionByName(
            filter_change_types(dim_changes_df, INSERT, POSTIMAGE).drop(CHANGE_TYPE)
        )
        batch_df = join_dimension(affected_facts_df, current_dim_df, dim_key, run_time)
        has_changed = rows_differ(
            get_fields(
                batch_df, columns_except(batch_df, [CHANGE_TYPE, REFRESHED_TIME])
            ),
            SOURCE,
            TARGET,
        )
        is_deleted = col(CHANGE_TYPE) == DELETE
        clauses = [
            when_matched(is_deleted).delete(),
            when_matched(has_changed).update_all(),
            when_not_matched(~is_deleted).insert_all(),
        ]
        return merge_batch_into(joined_table, batch_df, fact_key, clauses)
