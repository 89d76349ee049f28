"""Audit tables built from a change stream: deletions, column-level changes and hourly counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakesync.functions.columns import (
    Key,
    parse_key_columns,
    columns_except,
    quote_identifiers,
)
from lakesync.functions.times import hour_start
from lakesync.operators.feed import (
    ARRIVED_TIME,
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_TIME,
    COMMIT_VERSION,
    DELETE,
    FEED_COLUMNS,
    FEED_ORDER,
    POSTIMAGE,
    PREIMAGE,
    column_changes,
    filter_change_types,
)
from lakesync.operators.joins import union_all
from lakesync.operators.keys import drop_null_keys
from lakesync.sources.table import Table
from lakesync.streaming.base import LAST_BATCH, TableStream, is_batch_applied
from lakesync.streaming.state import (
    DeduplicationLog,
    add_counts_idempotently,
    filter_to_batch_range,
)


class DeletionStream(TableStream):
    """Appends each delete event exactly once, with the row's last values and its ``deleted_time``."""

    def select(self, stream_df: DataFrame) -> DataFrame:
        data_columns = quote_identifiers(columns_except(stream_df, FEED_COLUMNS))
        deleted_time = col(COMMIT_TIME).alias("deleted_time")
        return filter_change_types(stream_df, DELETE).select(
            CHANGE_ID, *data_columns, COMMIT_VERSION, deleted_time
        )

    def declare(self, empty_df: DataFrame) -> None:
        self.table.create(empty_df.schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        DeduplicationLog(self.table, CHANGE_ID, compact_every=None).add(
            batch_df, batch_id
        )


class ColumnAuditStream(TableStream):
    """Appends one row for each of the ``audited_columns`` changed by an update.

    Preimages and postimages are stored in ``<table>_images`` so that they can be paired however late
    either arrives. Each pair is logged by the batch that completes it.
    """

    def __init__(self, table: Table, key: Key, audited_columns: Sequence[str]):
        super().__init__(table)
        self._key = parse_key_columns(key)
        self._audited = audited_columns
        self._images = DeduplicationLog(table.companion("images"), CHANGE_ID)

    def select(self, stream_df: DataFrame) -> DataFrame:
        images_df = drop_null_keys(
            filter_change_types(stream_df, PREIMAGE, POSTIMAGE), self._key
        )
        return images_df.select(
            *quote_identifiers([*self._key, *self._audited]),
            *FEED_ORDER,
            CHANGE_TYPE,
            COMMIT_TIME,
        )

    def declare(self, empty_df: DataFrame) -> None:
        self.table.create(self._changes(empty_df, empty_df).schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df, previous_df = self._images.add(batch_df, batch_id)
        if is_batch_applied(self.table.head(), batch_id):
            return
        if previous_df is None:
            changes_df = self._changes(new_df, new_df)
        else:
            candidates_df = filter_to_batch_range(previous_df, new_df, COMMIT_VERSION)
            changes_df = self._changes(new_df, new_df.union(candidates_df)).union(
                self._changes(candidates_df, new_df)
            )
        self.table.append(changes_df, marks={LAST_BATCH: batch_id})

    def _changes(self, preimages_df: DataFrame, postimages_df: DataFrame) -> DataFrame:
        return column_changes(preimages_df, postimages_df, self._key, self._audited)


class ChangeCountStream(TableStream):
    """Counts delivered rows, distinct changes and late changes per commit hour and change type.

    A change is late if it first arrived more than ``late_after`` after its commit. Change IDs are
    stored in ``<table>_seen`` for deduplication.
    """

    _GROUP = ("hour_start", CHANGE_TYPE)
    _COUNTS = ("delivered_rows", "change_count", "late_changes")

    def __init__(self, table: Table, late_after: timedelta):
        super().__init__(table)
        self._late_after = late_after
        self._seen = DeduplicationLog(table.companion("seen"), CHANGE_ID)

    def select(self, stream_df: DataFrame) -> DataFrame:
        is_late = col(ARRIVED_TIME) - col(COMMIT_TIME) > self._late_after
        commit_hour = hour_start(col(COMMIT_TIME)).alias("hour_start")
        return stream_df.select(
            CHANGE_ID, commit_hour, CHANGE_TYPE, is_late.alias("is_late")
        )

    def declare(self, empty_df: DataFrame) -> None:
        self.table.create(self._tallies(empty_df, empty_df).schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._seen.add(batch_df, batch_id).fresh
        add_counts_idempotently(
            self.table,
            self._tallies(batch_df, new_df),
            self._GROUP,
            self._COUNTS,
            batch_id,
        )

    def _tallies(self, delivered_df: DataFrame, new_df: DataFrame) -> DataFrame:
        increment_dfs = (
            delivered_df.selectExpr(*self._GROUP, "1L", "0L", "0L"),
            new_df.selectExpr(*self._GROUP, "0L", "1L", "bigint(is_late)"),
        )
        combined_df = union_all(
            df.toDF(*self._GROUP, *self._COUNTS) for df in increment_dfs
        )
        return combined_df.groupBy(*self._GROUP).agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )
