"""Version history and change data feed for stored tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from lakesync.functions.columns import Key, quote_identifiers
from lakesync.functions.schema import select_and_cast
from lakesync.functions.times import timestamp
from lakesync.operators import merge
from lakesync.operators.diff import change_feed
from lakesync.operators.feed import (
    CHANGE_TYPE,
    COMMIT_TIME,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
)
from lakesync.operators.joins import explode_labels, union_all
from lakesync.plans.rewrites import read_recorded_changes
from lakesync.sources.inline import create_inline_dataframe
from lakesync.sources.storage import folder_of, location_of
from lakesync.sources.table import Table
from lakesync.sources.versions import FileSelection, Version


def describe_versions(spark: SparkSession, versions: Iterable[Version]) -> DataFrame:
    """Return one row per version with its number, commit time, operation and load counts."""
    rows = [
        (
            version.number,
            version.commit_time,
            version.operation,
            list(version.counts.items()),
        )
        for version in versions
    ]
    schema = "version bigint, commit_time timestamp_ntz, operation string, counts map<string, bigint>"
    return create_inline_dataframe(spark, rows, schema)


def table_changes(
    table: Table, key: Key | None, after: int, until: int | None = None
) -> DataFrame:
    """Return the change feed from version ``after`` (exclusive) through ``until`` (default: latest).

    Each row includes the ``commit_version`` and ``commit_time`` of the version that made the change.
    Loads and merges record their changes, which are read directly. For other writes, the added and
    removed files are compared by ``key``, which must be unique in the table. Without a key, entire
    rows are compared, producing only deletes and inserts.
    """
    start_version = table.version(after)
    end_version = table.version(until)
    versions = [
        start_version,
        *(
            table.version(number)
            for number in range(start_version.number + 1, end_version.number + 1)
        ),
    ]
    version_pairs = list(pairwise(versions)) or [
        (end_version, replace(end_version, changes=None))
    ]
    return union_all(
        (
            _read_recorded_feed(table, new)
            if new.changes
            else _diff_versions(table, old, new, key)
        ).select(
            lit(new.number).cast("bigint").alias(COMMIT_VERSION),
            timestamp(new.commit_time).alias(COMMIT_TIME),
            "*",
        )
        for old, new in version_pairs
    )


def _read_recorded_feed(table: Table, version: Version) -> DataFrame:
    actions = {
        INSERT: merge.INSERT,
        PREIMAGE: merge.UPDATE,
        POSTIMAGE: merge.UPDATE,
        DELETE: merge.DELETE,
    }
    conditions = {
        change_type: col(merge.ACTION) == action
        for change_type, action in actions.items()
    }
    is_after_image = col(CHANGE_TYPE).isin(INSERT, POSTIMAGE)
    row_image = when(
        is_after_image, struct(*quote_identifiers(version.schema.names))
    ).otherwise(col(merge.BEFORE))
    feed_df = explode_labels(
        read_recorded_changes(table, version), CHANGE_TYPE, conditions
    )
    return (
        feed_df.select(CHANGE_TYPE, row_image.alias("_row"))
        .filter("_row IS NOT NULL")
        .select(CHANGE_TYPE, "_row.*")
    )


def _diff_versions(
    table: Table, old: Version, new: Version, key: Key | None
) -> DataFrame:
    removed_files = _files_only_in(old, new)
    added_files = _files_only_in(new, old)
    removed_df = select_and_cast(table.scan_files(old, removed_files), new.schema)
    added_df = table.scan_files(new, added_files)
    if key is not None:
        return change_feed(removed_df, added_df, key)
    if removed_files and added_files:
        removed_df, added_df = removed_df.exceptAll(added_df), added_df.exceptAll(
            removed_df
        )
    changes_by_type = {DELETE: removed_df, INSERT: added_df}
    return union_all(
        df.select(lit(change_type).alias(CHANGE_TYPE), "*")
        for change_type, df in changes_by_type.items()
    )


def _files_only_in(version: Version, other: Version) -> FileSelection:
    file_uris = set(other.limited_to(version.paths).removed) - set(version.removed)
    repinned_paths = {
        location_of(uri) for uri, _ in version.pinned.items() - other.pinned.items()
    }
    full_scan_paths = set(version.paths) - set(other.paths) | repinned_paths
    return FileSelection(
        sorted(full_scan_paths),
        sorted(uri for uri in file_uris if folder_of(uri) not in full_scan_paths),
    )
