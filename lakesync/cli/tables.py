"""Generic table commands. A table argument containing a slash is a path; otherwise it is a catalog name.

Write commands return the latest table version in the same format as ``history``.
"""

from __future__ import annotations

import json
from argparse import ArgumentParser
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakesync.cli.parsers import AddParser, add_command
from lakesync.operators.soft_delete import ANY_CHANGE, VALUE_CHANGES_ONLY
from lakesync.plans import maintenance
from lakesync.plans.changes import describe_versions, table_changes
from lakesync.plans.copies import deep_clone, land_database_table, shallow_clone
from lakesync.plans.loads import QUARANTINE, hard_delete_load, soft_delete_load
from lakesync.sources.catalog import NamedTable
from lakesync.sources.jdbc import Connection
from lakesync.sources.layout import Layout
from lakesync.sources.table import Table


def add_table_commands(add_parser: AddParser) -> None:
    """Register the table subcommands."""
    parser = add_command(add_parser, "hard-sync", hard_sync)
    _add_load_arguments(parser)

    parser = add_command(add_parser, "soft-sync", soft_sync)
    _add_load_arguments(parser)
    parser.add_argument(
        "--ignore", nargs="+", default=(), help="columns that never cause an update"
    )
    parser.add_argument(
        "--value-changes-only",
        action="store_true",
        help="pass over changes to or from null",
    )

    parser = add_command(add_parser, "extract", extract)
    parser.add_argument(
        "connection_file",
        type=Path,
        help="a JSON file with the JDBC 'url' and its 'properties'",
    )
    parser.add_argument("source", help="the table's name in the database")
    parser.add_argument("table", help="the table to create or replace")
    parser.add_argument(
        "--split-by", help="whole-number columns by which to divide the read"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="the most connections at a time"
    )

    parser = add_command(add_parser, "adopt", adopt)
    parser.add_argument("source", help="a Parquet file or folder")
    parser.add_argument("table", help="the table to create or replace")

    parser = add_command(add_parser, "clone", clone)
    parser.add_argument("source", help="the table to copy")
    parser.add_argument("table", help="the table to create or replace")
    parser.add_argument(
        "--shallow",
        action="store_true",
        help="share the source's files instead of copying them",
    )
    parser.add_argument("--version", type=int, help="default: the newest")

    parser = add_command(add_parser, "restore", restore)
    parser.add_argument("table")
    parser.add_argument("version", type=int)

    parser = add_command(add_parser, "rearrange", rearrange)
    parser.add_argument("table")
    parser.add_argument(
        "--partition-by",
        help="the column in whose values changes gather, such as a month",
    )
    parser.add_argument(
        "--bucket-by", help="the key, as column names separated by commas"
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=200,
        help="about one for every 512 MB; default: 200",
    )

    parser = add_command(add_parser, "compact", compact)
    parser.add_argument("table")

    parser = add_command(add_parser, "show", show)
    parser.add_argument("table")
    parser.add_argument("--version", type=int, help="default: the newest")
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the newest version at that time, in UTC",
    )

    parser = add_command(add_parser, "history", history)
    parser.add_argument("table")

    parser = add_command(add_parser, "changes", changes)
    parser.add_argument("table")
    parser.add_argument(
        "--key", required=True, help="column names, separated by commas"
    )
    parser.add_argument(
        "--after",
        type=int,
        required=True,
        help="the last version that is known already",
    )
    parser.add_argument("--until", type=int, help="default: the newest")


def hard_sync(
    spark: SparkSession, source: str, table: str, quarantine: bool, **options
) -> DataFrame:
    """Sync a table with a full extract, moving rows missing from the source to <table>_deleted_rows."""
    stage_table = _table(spark, table)
    quarantine_table = stage_table.companion(QUARANTINE) if quarantine else None
    hard_delete_load(
        _rows(spark, source), stage_table, quarantine=quarantine_table, **options
    )
    return _describe_latest_version(stage_table)


def soft_sync(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: bool,
    ignore: Sequence[str],
    value_changes_only: bool,
    **options,
) -> DataFrame:
    """Sync a table with a full extract, soft-deleting rows missing from the source."""
    target_table = _table(spark, table)
    quarantine_table = target_table.companion(QUARANTINE) if quarantine else None
    rule = replace(
        VALUE_CHANGES_ONLY if value_changes_only else ANY_CHANGE, ignore=ignore
    )
    soft_delete_load(
        _rows(spark, source),
        target_table,
        rule=rule,
        quarantine=quarantine_table,
        **options,
    )
    return _describe_latest_version(target_table)


def extract(
    spark: SparkSession,
    connection_file: Path,
    source: str,
    table: str,
    split_by: str | None,
    connections: int,
) -> DataFrame:
    """Copy a database table over JDBC.

    Credentials are read from a file to keep them out of process listings and shell history.
    """
    connection = Connection(**json.loads(connection_file.read_text(encoding="utf-8")))
    target_table = _table(spark, table)
    land_database_table(connection, source, target_table, split_by, connections)
    return _describe_latest_version(target_table)


def adopt(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Register existing Parquet data as a table's contents without modifying the files."""
    target_table = _table(spark, table)
    target_table.adopt(source)
    return _describe_latest_version(target_table)


def clone(
    spark: SparkSession, source: str, table: str, shallow: bool, version: int | None
) -> DataFrame:
    """Create or replace a deep or shallow clone of a table."""
    clone_fn = shallow_clone if shallow else deep_clone
    target_table = _table(spark, table)
    clone_fn(_table(spark, source), target_table, version)
    return _describe_latest_version(target_table)


def restore(spark: SparkSession, table: str, version: int) -> DataFrame:
    """Restore a table to an earlier version."""
    target_table = _table(spark, table)
    target_table.restore(version)
    return _describe_latest_version(target_table)


def rearrange(
    spark: SparkSession,
    table: str,
    partition_by: str | None,
    bucket_by: str | None,
    buckets: int,
) -> DataFrame:
    """Rewrite a table with partitioning, bucketing or both to reduce the cost of later loads."""
    target_table = _table(spark, table)
    layout = (
        Layout.bucketed(bucket_by, buckets, partition_by)
        if bucket_by
        else Layout(partition_by)
    )
    target_table.replace(target_table.read(), layout)
    return _describe_latest_version(target_table)


def compact(spark: SparkSession, table: str) -> DataFrame:
    """Compact the small files that accumulate in a table after many small writes."""
    return describe_versions(spark, [maintenance.compact(_table(spark, table))])


def show(
    spark: SparkSession, table: str, version: int | None, as_of: datetime | None
) -> DataFrame:
    """Read a table, optionally as of an earlier version or timestamp."""
    return _table(spark, table).read(version, as_of)


def history(spark: SparkSession, table: str) -> DataFrame:
    """List a table's versions, newest first, with a summary of each load."""
    return describe_versions(spark, reversed(_table(spark, table).history()))


def changes(
    spark: SparkSession, table: str, key: str, after: int, until: int | None
) -> DataFrame:
    """List the rows inserted, updated or deleted since a given version."""
    return table_changes(_table(spark, table), key, after, until)


def _add_load_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("source", help="a table, or a Parquet file or folder")
    parser.add_argument(
        "table", help="the table to bring in step; the first load creates it"
    )
    parser.add_argument(
        "--key", required=True, help="column names, separated by commas"
    )
    parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="default: now, in UTC"
    )
    parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set rows with bad keys aside instead of failing",
    )
    parser.add_argument(
        "--max-deleted-share",
        type=float,
        default=1.0,
        help="fail if more of the table would go",
    )
    parser.add_argument(
        "--no-resume",
        dest="resume",
        action="store_false",
        help="do not keep a stopped load's time",
    )


def _table(spark: SparkSession, name_or_path: str) -> Table:
    return (
        Table(spark, name_or_path)
        if "/" in name_or_path
        else NamedTable.resolve(spark, name_or_path)
    )


def _rows(spark: SparkSession, name_or_path: str) -> DataFrame:
    if "/" not in name_or_path:
        return spark.table(name_or_path)
    table = Table(spark, name_or_path)
    return table.read() if table.exists() else spark.read.parquet(name_or_path)


def _describe_latest_version(table: Table) -> DataFrame:
    return describe_versions(table.spark, [table.version()])
