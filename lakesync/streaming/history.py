"""Validity periods (SCD Type 2) maintained from a change stream and corrected for late-arriving changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from lakesync.functions.columns import Key, parse_key_columns, quote_identifiers
from lakesync.operators.feed import (
    CHANGE_ID,
    CHANGE_TYPE,
    COMMIT_TIME,
    COMMIT_VERSION,
    FEED_ORDER,
    INSERT,
    keyed_changes,
    validity_periods,
)
from lakesync.operators.skew import join_lookup
from lakesync.sources.scratch import ScratchDirectory
from lakesync.sources.table import FILE, Table
from lakesync.sources.versions import Version
from lakesync.streaming.base import LAST_BATCH, TableStream, is_batch_applied
from lakesync.streaming.state import DeduplicationLog


class ValidityStream(TableStream):
    """Maintains one row per key and period in which the ``tracked_columns`` did not change.

    All changes are retained in ``<table>_changes``, because a late arrival can turn a subsequent no-op
    into a real change. Each batch replays a key's changes from the batch's earliest commit for that key.
    Open and closed periods are stored in separate files, so history that ended before that commit is
    neither read nor rewritten.
    """

    def __init__(self, table: Table, key: Key, tracked_columns: Sequence[str]):
        super().__init__(table)
        self._key = parse_key_columns(key)
        self._tracked = tracked_columns
        self._log = DeduplicationLog(table.companion("changes"), CHANGE_ID)

    def select(self, stream_df: DataFrame) -> DataFrame:
        columns = quote_identifiers([*self._key, *self._tracked])
        return keyed_changes(stream_df, self._key).select(
            *columns, *FEED_ORDER, CHANGE_TYPE, COMMIT_TIME
        )

    def declare(self, empty_df: DataFrame) -> None:
        self.table.create(self._periods(empty_df).schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df, previous_df = self._log.add(batch_df, batch_id)
        base_version = self.table.version()
        if is_batch_applied(base_version, batch_id):
            return
        if previous_df is None:
            updated_version = base_version.limited_to(
                self._write(self._periods(new_df))
            )
        else:
            updated_version = self._revise(
                base_version, new_df, previous_df.union(new_df)
            )
        self.table.commit(updated_version.successor("revise", {LAST_BATCH: batch_id}))

    def read(self) -> DataFrame:
        """Return the validity periods, each with its opening ``change_id``, ``valid_from`` and ``valid_to``."""
        return self.table.read().drop(COMMIT_VERSION, "end_version")

    def _periods(self, changes_df: DataFrame) -> DataFrame:
        return validity_periods(changes_df, self._key, self._tracked)

    def _write(self, periods_df: DataFrame) -> list[str]:
        closed_paths, open_paths = self.table.write_apart(
            periods_df, isnull("end_version")
        )
        return closed_paths + open_paths

    def _revise(
        self, base_version: Version, new_df: DataFrame, changes_df: DataFrame
    ) -> Version:
        with ScratchDirectory(self.table.spark) as scratch:
            min_versions_df = new_df.groupBy(*quote_identifiers(self._key)).agg(
                F.min(COMMIT_VERSION).alias("_since")
            )
            batch_keys_df, metrics = scratch.save(
                min_versions_df, earliest=F.min("_since")
            )
            if (min_version := metrics["earliest"]) is None:
                return base_version

            def join_batch_keys(df: DataFrame) -> DataFrame:
                return join_lookup(df, batch_keys_df, self._key, "inner")

            # Filters on the batch's earliest commit are pushed down to the scan; per-key filters follow the join.
            pushdown_filter = f"end_version IS NULL OR end_version >= {min_version}"
            is_affected = expr(
                "_since IS NOT NULL AND (end_version IS NULL OR end_version >= _since)"
            )
            candidates_df = self.table.scan_with_files(base_version).filter(
                pushdown_filter
            )
            candidates_df = join_batch_keys(
                candidates_df.select(*quote_identifiers(self._key), "end_version", FILE)
            )
            affected_files = self.table.files_holding(
                base_version, candidates_df.filter(is_affected)
            )
            existing_df = join_lookup(
                self.table.scan_files(base_version, affected_files),
                batch_keys_df,
                self._key,
            )
            # Seed each key with the period active at its earliest new commit, instead of replaying older changes.
            seed_df = existing_df.filter(is_affected).filter(
                f"{COMMIT_VERSION} < _since"
            )
            seed_df = seed_df.withColumns(
                {CHANGE_TYPE: lit(INSERT), COMMIT_TIME: col("valid_from")}
            )
            recent_df = join_batch_keys(
                changes_df.filter(f"{COMMIT_VERSION} >= {min_version}")
            )
            recent_df = recent_df.filter(f"{COMMIT_VERSION} >= _since").drop("_since")
            replay_df = scratch.save(
                recent_df.union(seed_df.select(*quote_identifiers(recent_df.columns)))
            ).rows
            unaffected_df = existing_df.filter(~is_affected).drop("_since")
            return base_version.exchanging(
                affected_files,
                self._write(self._periods(replay_df).unionByName(unaffected_df)),
            )
