"""Apply batches that affect a small part of a stored table without shuffling the table."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, lit

from lakesync.errors import KeyViolation
from lakesync.functions.columns import (
    Key,
    any_null,
    parse_key_columns,
    quote_identifiers,
)
from lakesync.functions.schema import cast_like, require_lossless_cast
from lakesync.operators.joins import BROADCAST_BYTES, estimate_broadcast_size
from lakesync.operators.keys import CONFLICT, ROW_COUNT
from lakesync.operators.merge import MergeClause, get_merged_rows, compute_merge_outcome
from lakesync.sources.scratch import ScratchDirectory
from lakesync.sources.table import Table
from lakesync.sources.versions import Version


class KeyedBatch:
    """A materialized batch with one row per key. Its keys are broadcast if they fit within ``broadcast_bytes``.

    If ``rows`` comes from ``prepare_source``, conflicting keys are also counted.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Key,
        scratch: ScratchDirectory,
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        self._key = parse_key_columns(key)
        has_invalid_key = any_null(self._key) | (
            col(CONFLICT) if CONFLICT in rows.columns else False
        )
        self.rows, self._measured = scratch.save(
            rows,
            key_bytes=estimate_broadcast_size(key),
            bad_keys=count_if(has_invalid_key),
        )
        self._is_small = (self._measured["key_bytes"] or 0) <= broadcast_bytes
        keys_df = self.rows.select(*quote_identifiers(self._key))
        self._keys = broadcast(keys_df) if self._is_small else keys_df

    def with_rows(self, rows: DataFrame) -> KeyedBatch:
        """Return a copy of the batch with new ``rows``, whose keys must be a subset of the original keys."""
        new_batch = copy(self)
        new_batch.rows = rows
        return new_batch

    def found_in(self, target_df: DataFrame) -> DataFrame:
        """Return the rows of ``target_df`` that match a key in the batch."""
        return target_df.join(self._keys, self._key, "left_semi")

    def merge_into(
        self, table: Table, base: Version, clauses: Sequence[MergeClause]
    ) -> Version:
        """Rewrite the files in ``base`` that contain the batch's keys and return the uncommitted merged version."""
        if any(clause.needs_whole_target for clause in clauses):
            raise ValueError(
                "a batch cannot tell which rows are missing from the source"
            )
        if self._measured["bad_keys"]:
            raise KeyViolation(
                f"the batch has {self._measured['bad_keys']} null or conflicting keys"
            )
        if self._measured["key_bytes"] is None:
            return base

        require_lossless_cast(base.schema, self.rows.schema)
        affected_files = table.files_holding(
            base, self.found_in(table.scan_with_files(base))
        )
        target_df = table.scan_files(base, affected_files)
        source_df = cast_like(self.rows, target_df).withColumns(
            {ROW_COUNT: lit(1), CONFLICT: lit(False)}
        )
        outcome_df = compute_merge_outcome(
            self.found_in(target_df) if self._is_small else target_df,
            source_df,
            self._key,
            clauses,
        )
        merged_df = base.layout.gather(get_merged_rows(outcome_df))
        if self._is_small:
            merged_df = target_df.join(self._keys, self._key, "left_anti").unionByName(
                merged_df
            )
        return table.rewrite_files(base, affected_files, merged_df)
