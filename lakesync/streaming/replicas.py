"""Streaming CDC replication into a current-state table or a soft-delete target.

Both are regular tables with one row per key after every batch. A companion ``<table>_positions`` table tracks
the feed position of each key's latest change, including deletes, so an out-of-order change cannot overwrite a
newer one or restore a deleted key. Each batch merges its positions first, then the changes at those positions.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from lakesync.functions.columns import (
    Key,
    parse_key_columns,
    columns_except,
    quote_identifiers,
)
from lakesync.functions.schema import align_columns
from lakesync.operators.feed import (
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_TIME,
    DELETE,
    FEED_COLUMNS,
    FEED_ORDER,
    keyed_changes,
)
from lakesync.operators.keys import latest_by_key
from lakesync.operators.merge import when_matched, when_not_matched
from lakesync.operators.skew import join_lookup
from lakesync.operators.soft_delete import (
    DELETED,
    INSERTED,
    INSERTED_TIME,
    IS_DELETED,
    OPERATION,
    UPDATED,
    UPDATED_TIME,
)
from lakesync.plans.batches import KeyedBatch
from lakesync.sources.scratch import ScratchDirectory
from lakesync.sources.table import Table
from lakesync.streaming.base import TableStream
from lakesync.streaming.state import merge_batch_idempotently

POSITIONS = "positions"

_POSITION = f"struct({', '.join(FEED_ORDER)})"


class UpsertStream(TableStream):
    """Maintains the current row per key with its ``last_change_id``, which is null for rows from ``initial_df``."""

    def __init__(self, table: Table, key: Key, initial_df: DataFrame | None = None):
        super().__init__(table)
        self._key = parse_key_columns(key)
        self._starting_rows = initial_df
        self._positions = table.companion(POSITIONS)

    def select(self, stream: DataFrame) -> DataFrame:
        return keyed_changes(stream, self._key).selectExpr(
            *quote_identifiers(columns_except(stream, FEED_COLUMNS)),
            f"{CHANGE_ID} AS last_change_id",
            f"{CHANGE_TYPE} = '{DELETE}' AS _deletes",
            f"{_POSITION} AS _last",
        )

    def declare(self, empty_df: DataFrame) -> None:
        schema = empty_df.drop("_deletes", "_last").schema
        if self._starting_rows is not None and not self.table.exists():
            # Sort by key so that a batch of adjacent keys, such as the most recent ones, touches few files.
            self.table.replace(
                align_columns(self._starting_rows, schema).orderBy(
                    *quote_identifiers(self._key)
                )
            )
        self.table.create(schema)
        self._positions.create(
            empty_df.select(*quote_identifiers(self._key), "_last").schema
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        position_clauses = [
            when_matched("source._last > target._last").update_all(),
            when_not_matched().insert_all(),
        ]
        target_clauses = [
            when_matched("source._deletes").delete(),
            when_matched().update_all(),
            when_not_matched("NOT source._deletes").insert_all(),
        ]
        with ScratchDirectory(self.table.spark) as scratch:
            latest = KeyedBatch(
                latest_by_key(batch, self._key, ["_last"]), self._key, scratch
            )
            merge_batch_idempotently(
                self._positions, latest, position_clauses, batch_id
            )
            current_df = latest.rows.join(
                latest.found_in(self._positions.read()),
                [*self._key, "_last"],
                "left_semi",
            )
            merge_batch_idempotently(
                self.table, latest.with_rows(current_df), target_clauses, batch_id
            )


class SoftDeleteStream(TableStream):
    """Maintains a soft-delete target initialized as a shallow clone of ``initial_target``.

    Changes committed at or before an initial row's ``updated_time`` are skipped. Audit timestamps are commit
    times. Each key's first change is also tracked, so these timestamps do not depend on arrival order.
    """

    def __init__(self, table: Table, key: Key, initial_target: Table):
        super().__init__(table)
        self._key = parse_key_columns(key)
        self._starting_target = initial_target
        self._positions = table.companion(POSITIONS)

    def select(self, stream: DataFrame) -> DataFrame:
        return keyed_changes(stream, self._key).selectExpr(
            *quote_identifiers(columns_except(stream, FEED_COLUMNS)),
            f"{COMMIT_TIME} AS {UPDATED_TIME}",
            f"{CHANGE_TYPE} = '{DELETE}' AS {IS_DELETED}",
            f"struct({_POSITION} AS position, {COMMIT_TIME}) AS _first",
            f"{_POSITION} AS _last",
        )

    def declare(self, empty_df: DataFrame) -> None:
        if not self.table.exists():
            self.table.commit(
                replace(
                    self.table.mirror(self._starting_target.version(), "shallow clone"),
                    marks={},
                )
            )
        self._positions.create(
            empty_df.select(*quote_identifiers(self._key), "_first", "_last").schema
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        position_bounds = {
            "_first": "least(source._first, target._first)",
            "_last": "greatest(source._last, target._last)",
        }
        position_clauses = [
            when_matched().update(position_bounds),
            when_not_matched().insert_all(),
        ]
        inserted_time_update = {
            INSERTED_TIME: f"if(source._is_new, source.{INSERTED_TIME}, target.{INSERTED_TIME})"
        }
        operation_update = {
            OPERATION: f"if(target.{IS_DELETED}, '{DELETED}', '{UPDATED}')"
        }
        target_clauses = [
            when_matched("source._is_last").update_all(inserted_time_update),
            when_matched().update({**inserted_time_update, **operation_update}),
            when_not_matched().insert_all(),
        ]
        with ScratchDirectory(self.table.spark) as scratch:
            latest = KeyedBatch(self._counted_ends(batch, scratch), self._key, scratch)
            merge_batch_idempotently(
                self._positions, latest, position_clauses, batch_id
            )
            merge_batch_idempotently(
                self.table,
                latest.with_rows(self._with_audit_values(latest)),
                target_clauses,
                batch_id,
            )

    def _counted_ends(self, batch: DataFrame, scratch: ScratchDirectory) -> DataFrame:
        """Return the latest applicable change per key, with the earliest in ``_first`` and an ``_is_new`` key flag."""
        batch_keys = KeyedBatch(
            batch.select(*quote_identifiers(self._key)).distinct(), self._key, scratch
        )
        initial_df = batch_keys.found_in(self.table.read(0)).selectExpr(
            *quote_identifiers(self._key), f"{UPDATED_TIME} AS _since"
        )
        flagged_df = join_lookup(batch, initial_df, self._key).withColumn(
            "_is_new", isnull("_since")
        )
        applicable_df = flagged_df.filter(f"_is_new OR {UPDATED_TIME} > _since").drop(
            "_since"
        )
        latest_df = latest_by_key(
            applicable_df, self._key, ["_last"], _earliest=F.min("_first")
        )
        return latest_df.drop("_first").withColumnRenamed("_earliest", "_first")

    def _with_audit_values(self, latest: KeyedBatch) -> DataFrame:
        changes_df = latest.rows.drop("_first").withColumnRenamed("_last", "_own")
        return changes_df.join(
            latest.found_in(self._positions.read()), self._key
        ).selectExpr(
            "* EXCEPT (_own, _first, _last)",
            "_own = _last AS _is_last",
            f"_first.{COMMIT_TIME} AS {INSERTED_TIME}",
            f"""CASE WHEN {IS_DELETED} THEN '{DELETED}'
                     WHEN _is_new AND _first.position = _last THEN '{INSERTED}' ELSE '{UPDATED}' END AS {OPERATION}""",
        )
