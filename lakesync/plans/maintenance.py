"""Table maintenance: compact small files and find unreferenced data."""

from __future__ import annotations

from collections.abc import Sequence

from lakesync.plans.runs import get_latest_added_paths
from lakesync.sources.storage import Folder, get_parent_folder
from lakesync.sources.table import Table
from lakesync.sources.versions import Version

SMALL_FILE_BYTES = 128 * 2**20


def compact(table: Table, threshold_bytes: int = SMALL_FILE_BYTES) -> Version:
    """Compact a table's small data paths into one. Intended for append-heavy tables.

    The latest writes are excluded because an unfinished run or batch may still need them.
    """
    base = table.version()
    eligible_paths = set(base.paths[:-1]) - get_latest_added_paths(base)
    small_paths = {
        path
        for path in eligible_paths
        if Folder(table.spark, path).size() < threshold_bytes
    }
    if len(small_paths) < 2:
        return base
    compacted_paths = table.write_files(
        table.scan(base, sorted(small_paths)).hint("rebalance"), base.layout
    )
    return table.commit(
        base.successor(
            "compact",
            paths=compacted_paths + [p for p in base.paths if p not in small_paths],
        )
    )


def find_unused_folders(tables: Sequence[Table], keep_versions: int) -> list[str]:
    """Return the data folders not referenced by the latest ``keep_versions`` versions of any given table.

    The library never deletes table data; pass this list to an external cleanup job. Include every table
    that shares files with another, such as a shallow clone, and call this only while no job is writing.
    """
    if keep_versions < 1:
        raise ValueError("the current version must be kept")
    referenced_paths = set()
    for table in tables:
        for version in table.history()[-keep_versions:]:
            for path in (*version.paths, version.changes):
                while path and path not in referenced_paths:
                    referenced_paths.add(path)
                    path = get_parent_folder(path)
    return [
        folder
        for table in tables
        for folder in table.data_folders()
        if folder not in referenced_paths
    ]
