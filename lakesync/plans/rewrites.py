"""Apply a merge outcome to a stored table using copy-on-write.

The changed rows are written first and used to validate the merge and find the touched files. Only those files
are rewritten. The changes then serve as the new version's change feed, or are deleted if it is never committed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from lakesync.functions.columns import Key, parse_key_columns, quote_identifiers
from lakesync.operators.joins import (
    BROADCAST_BYTES,
    SOURCE,
    TARGET,
    in_source,
    join_by_key,
)
from lakesync.operators.keys import NULL_KEY, ROW_COUNT
from lakesync.operators.merge import (
    ACTION,
    BEFORE,
    DELETE,
    INSERT,
    KEPT,
    UNCHANGED,
    UPDATE,
)
from lakesync.sources.layout import PLAIN_LAYOUT
from lakesync.sources.scratch import ScratchDirectory
from lakesync.sources.storage import observe_metrics, read_parquet
from lakesync.sources.table import FILE, Table, collect_file_uris
from lakesync.sources.versions import FileSelection, Version

# Row index within a file. Together with ``FILE``, it identifies a stored row regardless of its values.
ROW = "_row_in_file"

# Estimated broadcast size of one (``FILE``, ``ROW``) pair.
_ROW_POSITION_BYTES = 64


def read_with_row_positions(table: Table, base: Version) -> DataFrame:
    """Read ``base`` with ``FILE`` and ``ROW`` columns, as the merge target for :func:`stored_changes`."""
    row_index = col("_metadata.row_index") if base.paths else lit(None).cast("bigint")
    return table.scan_with_files(base).withColumn(ROW, row_index)


def read_recorded_changes(table: Table, version: Version) -> DataFrame:
    """Read the change feed of ``version``: each row's post-image, ``ACTION`` and pre-image (``BEFORE``)."""
    schema = StructType(
        [
            *version.schema,
            StructField(BEFORE, version.schema),
            StructField(ACTION, StringType()),
        ]
    )
    return read_parquet(table.spark, [version.changes], schema)


class Changes:
    """The materialized change set of a merge. ``schema`` is the table's schema."""

    def __init__(
        self, table: Table, base: Version, outcome: DataFrame, key: Key, location: str
    ):
        self._table = table
        self._base = base
        self._key = parse_key_columns(key)
        self.location = location
        changes_df = outcome.filter(
            f"{ACTION} NOT IN ('{UNCHANGED}', '{NULL_KEY}')"
        ).drop(KEPT, ROW_COUNT)
        is_outdated = expr(f"{ACTION} IN ('{UPDATE}', '{DELETE}')")
        metrics = {
            "outdated": count_if(is_outdated),
            "inserted": expr(f"count_if({ACTION} = '{INSERT}')"),
            "census": collect_file_uris(when(is_outdated, col(FILE))),
        }
        observed_df, observation = observe_metrics(changes_df, metrics)
        # Inserts into an empty plain-layout table get their own partition, which is reused as the table's data.
        self._is_first_fill = not base.paths and base.layout == PLAIN_LAYOUT
        with base.layout.joining(table.spark):
            observed_df.write.parquet(
                location,
                mode="errorifexists",
                partitionBy=ACTION if self._is_first_fill else None,
            )
        self._measured = observation.get
        self._rows = read_parquet(table.spark, [location], changes_df.schema)
        self.schema = (
            base.schema
            if base.exists
            else changes_df.drop(ACTION, BEFORE, FILE, ROW).schema
        )

    def __bool__(self) -> bool:
        return bool(self._measured["outdated"] or self._measured["inserted"])

    def rows_with(self, *actions: str) -> DataFrame:
        """Return the post-images of rows with any of the given actions."""
        return self._rows.filter(col(ACTION).isin(*actions)).selectExpr(
            *quote_identifiers(self.schema.names)
        )

    def rewrite(self) -> Version:
        """Rewrite the touched files and return the resulting table state, from which to build the next version."""
        table, base = self._table, self._base
        if not self:
            return base
        if self._is_first_fill and self._measured["inserted"]:
            return base.exchanging(
                FileSelection(), [f"{self.location}/{ACTION}={INSERT}"]
            )
        touched_files = table.files_in(base, self._measured["census"])
        if base.layout.is_bucketed_by(self._key) and not touched_files.singles:
            return table.rewrite_files(
                base, touched_files, self._merged_by_bucket(touched_files)
            )

        position_columns = [xxhash64(FILE).alias(FILE), ROW]
        outdated_df = self._rows.filter(col(ACTION).isin(UPDATE, DELETE)).select(
            *position_columns
        )
        existing_df = table.scan_files(
            base,
            touched_files,
            f"xxhash64(_metadata.file_path) {FILE}",
            f"_metadata.row_index {ROW}",
        )
        can_broadcast = (
            self._measured["outdated"] * _ROW_POSITION_BYTES <= BROADCAST_BYTES
        )
        retained_df = existing_df.join(
            broadcast(outdated_df) if can_broadcast else outdated_df,
            [FILE, ROW],
            "left_anti",
        ).drop(FILE, ROW)
        upserts_df = self.rows_with(INSERT, UPDATE)
        merged_df = (
            retained_df.union(base.layout.gather(upserts_df))
            if can_broadcast
            else base.layout.gather(retained_df.union(upserts_df))
        )
        return table.rewrite_files(base, touched_files, merged_df)

    def _merged_by_bucket(self, touched_files: FileSelection) -> DataFrame:
        """Merge by bucket, shuffling only the changes regardless of their size. Produces one file per bucket."""
        changes_df = self._rows.filter(col(ACTION).isin(INSERT, UPDATE, DELETE))
        joined_df = join_by_key(
            changes_df,
            self._table.scan(self._base.limited_to(touched_files.paths)),
            self._key,
        )
        new_row, old_row = (
            struct(*quote_identifiers(self.schema.names, side))
            for side in (SOURCE, TARGET)
        )
        retained_df = joined_df.filter(f"{ACTION} IS DISTINCT FROM '{DELETE}'")
        return retained_df.select(
            when(in_source(), new_row).otherwise(old_row).alias("_row")
        ).select("_row.*")


@contextmanager
def stored_changes(
    table: Table, base: Version, outcome: DataFrame, key: Key
) -> Iterator[Changes]:
    """Materialize the changes of a merge whose target was read with :func:`read_with_row_positions`.

    The change files are deleted on exit unless they were committed inside the block.
    """
    with ScratchDirectory(table.spark, table.data_location) as scratch_dir:
        try:
            yield Changes(table, base, outcome, key, scratch_dir.location)
        finally:
            if (
                table.head().number > base.number
                and table.version(base.number + 1).changes == scratch_dir.location
            ):
                scratch_dir.keep()


def commit_outcome(
    table: Table, base: Version, operation: str, outcome: DataFrame, key: Key
) -> Version:
    """Commit a merge outcome as the version after ``base``.

    The merge target must have been read with :func:`read_with_row_positions`.
    """
    with stored_changes(table, base, outcome, key) as changes:
        return table.commit(
            changes.rewrite().successor(
                operation, changes=changes.location if changes else None
            )
        )
