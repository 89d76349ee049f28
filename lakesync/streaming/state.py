"""Table-backed streaming state, stored as one row per key or as a log. Small batches do not shuffle the state."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.functions.columns import Key, column, quote_identifier
from lakesync.operators.keys import distinct_rows
from lakesync.operators.merge import (
    Assignments,
    MergeClause,
    when_matched,
    when_not_matched,
)
from lakesync.plans.batches import KeyedBatch
from lakesync.plans.maintenance import compact
from lakesync.sources.scratch import ScratchDirectory
from lakesync.sources.table import Table
from lakesync.streaming.base import LAST_BATCH, is_batch_applied

# Number of batches between small-file compactions of a stream-managed table.
COMPACT_EVERY = 64


def merge_batch_idempotently(
    table: Table, batch: KeyedBatch, clauses: Sequence[MergeClause], batch_id: int
) -> None:
    """Merge a batch into the files containing its keys, unless the batch has already been applied."""
    base = table.version()
    if is_batch_applied(base, batch_id):
        return
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        base = compact(table)
    table.commit(
        batch.merge_into(table, base, clauses).successor(
            "merge", {LAST_BATCH: batch_id}
        )
    )


def add_counts_idempotently(
    table: Table,
    totals_df: DataFrame,
    key: Key,
    count_columns: Sequence[str],
    batch_id: int,
    extra_assignments: Assignments | None = None,
) -> None:
    """Add the per-key ``count_columns`` in ``totals_df`` to the stored counts and apply ``extra_assignments``."""
    increments = {name: f"target.{name} + source.{name}" for name in count_columns}
    clauses = [
        when_matched().update({**increments, **(extra_assignments or {})}),
        when_not_matched().insert_all(),
    ]
    with ScratchDirectory(table.spark) as scratch:
        merge_batch_idempotently(
            table, KeyedBatch(totals_df, key, scratch), clauses, batch_id
        )


class DeduplicatedBatch(NamedTuple):
    """The rows first seen in this batch (``fresh``) and the rows from previous batches, if any (``earlier``)."""

    fresh: DataFrame
    earlier: DataFrame | None


class DeduplicationLog:
    """An append-only table that deduplicates redelivered rows, identified by ``id_column``.

    Small files are compacted every ``compact_every`` batches. If it is None, files are never rewritten.
    """

    def __init__(
        self, table: Table, id_column: str, compact_every: int | None = COMPACT_EVERY
    ):
        self.table = table
        self._identity = id_column
        self._compact_every = compact_every

    def add(self, df: DataFrame, batch_id: int) -> DeduplicatedBatch:
        """Append the batch's distinct rows that are not yet in the log. A replay returns the same result.

        Only the log's ID column is read, filtered to the IDs in the batch. If IDs increase over time,
        Spark can also use file statistics to skip files below the batch's minimum ID.
        """
        head = self.table.head()
        if not is_batch_applied(head, batch_id):
            with ScratchDirectory(self.table.spark) as scratch:
                new_df = distinct_rows(df)
                if head.paths:
                    if self._compact_every and batch_id % self._compact_every == 0:
                        head = compact(self.table)
                    batch = KeyedBatch(new_df, [self._identity], scratch)
                    candidates_df = filter_to_batch_range(
                        self.table.scan(head), batch.rows, self._identity
                    )
                    existing_ids_df = batch.found_in(
                        candidates_df.select(quote_identifier(self._identity))
                    )
                    new_df = batch.rows.join(
                        existing_ids_df, self._identity, "left_anti"
                    )
                head = self.table.publish(
                    head,
                    "append",
                    new_df,
                    kept=head.paths,
                    marks={LAST_BATCH: batch_id},
                )
        *previous_paths, new_path = head.paths
        return DeduplicatedBatch(
            self.table.scan(head, [new_path]),
            self.table.scan(head, previous_paths) if previous_paths else None,
        )


def filter_to_batch_range(
    df: DataFrame, batch: DataFrame, column_name: str
) -> DataFrame:
    """Return the rows whose ``column_name`` is between its minimum and maximum in ``batch``, inclusive."""
    min_value, max_value = batch.agg(
        F.min(quote_identifier(column_name)), F.max(quote_identifier(column_name))
    ).first()
    return df.filter(column(column_name).between(min_value, max_value))
