"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite Parquet files that it is reading, and a failed write leaves partial output.
Every write therefore goes to a new folder under ``data/``, and a small manifest under ``_versions/``
then lists the folders that make up the table. Readers see either the old version or the new one.
Files are never overwritten or deleted, which also enables restores and shallow clones.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    lit,
    regexp_replace,
    struct,
    transform,
    unix_micros,
)
from pyspark.sql.types import StructType

from lakesync.errors import UnknownTable, UnknownVersion
from lakesync.functions.columns import is_true
from lakesync.functions.schema import align_columns
from lakesync.functions.times import to_naive_utc, utc_now
from lakesync.sources.layout import PLAIN_LAYOUT, Layout
from lakesync.sources.storage import (
    Folder,
    Journal,
    escape_glob,
    folder_of,
    location_of,
    get_parent_folder,
    read_parquet,
)
from lakesync.sources.versions import FileSelection, Version, file_filter_sql

FILE = "_file"

# Maximum number of files that a version tracks individually. Above this, their folders are rewritten in full.
MAX_SINGLE_FILES = 20_000

# Maximum number of files to read by explicit path. Above this, listing their folders and filtering is faster.
_FILES_READ_BY_NAME = 32


class Table:
    """A versioned Parquet table at a location, created by its first write.

    If two writers start from the same version, the second to commit fails with ``ConcurrentWrite``.
    This is guaranteed only where a rename cannot overwrite a file, as on HDFS; on other storage,
    use one writer per table at a time. ``clock`` supplies each version's commit time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.spark = spark
        self.location = Folder(spark, location).location
        self.data_location = f"{self.location}/data"
        self._clock = clock
        self._journal = Journal(spark, f"{self.location}/_versions")

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.location!r})"

    def companion(self, suffix: str) -> Table:
        """Return the sibling table at ``<location>_<suffix>``."""
        return Table(self.spark, f"{self.location}_{suffix}")

    # Versions

    def head(self) -> Version:
        """Return the latest version, or an empty placeholder version if the table does not exist."""
        version_count = len(self._journal)
        return (
            Version.from_record(self._journal.read(version_count - 1))
            if version_count
            else Version()
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return len(self._journal) > 0

    def history(self) -> list[Version]:
        """Return all readable versions, oldest first."""
        head = self.head()
        return [
            Version.from_record(self._journal.read(n))
            for n in range(head.first_readable, head.number + 1)
        ]

    def version(
        self, number: int | None = None, as_of: datetime | None = None
    ) -> Version:
        """Return version ``number``, or the latest committed at or before ``as_of``, or by default the latest."""
        head = self.head()
        if number is not None:
            if not head.first_readable <= number <= head.number:
                raise UnknownVersion(f"{self} has no version {number}")
            return Version.from_record(self._journal.read(number))
        if as_of is not None:
            candidates = [
                version
                for version in self.history()
                if version.commit_time <= to_naive_utc(as_of)
            ]
            if not candidates:
                raise UnknownVersion(f"{self} has no version committed by {as_of}")
            return candidates[-1]
        if not head.exists:
            raise UnknownTable(f"{self} does not exist")
        return head

    # Reading

    def read(
        self, version: int | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, selected as in :meth:`version`. Later writes do not affect it."""
        return self.scan(self.version(version, as_of))

    def read_partitions(self, partition_values: Collection[str]) -> DataFrame:
        """Read the given partitions of the latest version without listing or opening any other files."""
        version = self.version()
        selected_paths = set().union(
            *(
                paths
                for value, paths in version.partitions().items()
                if value in partition_values
            )
        )
        return self.scan(
            version, [path for path in version.paths if path in selected_paths]
        )

    def scan(self, version: Version, paths: Sequence[str] | None = None) -> DataFrame:
        """Read ``version``, optionally restricted to a subset of its paths."""
        if paths is not None:
            version = replace(version.limited_to(paths), layout=PLAIN_LAYOUT)
        df = version.layout.read(self.spark, version.paths, version.schema)
        file_filter = version.file_condition()
        return df.filter(file_filter) if file_filter else df

    def scan_with_files(self, version: Version) -> DataFrame:
        """Read ``version``, adding each row's source file URI in the ``FILE`` column."""
        file_uri = (
            col("_metadata.file_path") if version.paths else lit(None).cast("string")
        )
        return self.scan(version).withColumn(FILE, file_uri)

    def scan_files(
        self, version: Version, files: FileSelection, *metadata_exprs: str
    ) -> DataFrame:
        """Read the selected ``files`` of ``version``, adding columns from SQL expressions over ``_metadata``."""
        if not files:
            null_metadata = lit(None).cast(
                "struct<file_path: string, row_index: bigint>"
            )
            return (
                self.scan(version, [])
                .withColumn("_metadata", null_metadata)
                .selectExpr("* EXCEPT (_metadata)", *metadata_exprs)
            )
        dfs = [self.scan(version, files.paths)] if files.paths else []
        if len(files.singles) > _FILES_READ_BY_NAME:
            folders = sorted(set(map(folder_of, files.singles)))
            dfs.append(
                read_parquet(self.spark, folders, version.schema).filter(
                    file_filter_sql(files.singles)
                )
            )
        elif files.singles:
            dfs.append(
                read_parquet(
                    self.spark, list(map(location_of, files.singles)), version.schema
                )
            )
        first_df, *other_dfs = (df.selectExpr("*", *metadata_exprs) for df in dfs)
        return first_df.union(*other_dfs) if other_dfs else first_df

    # Finding the files affected by a change

    def files_holding(self, version: Version, rows: DataFrame) -> FileSelection:
        """Select the files to rewrite for ``rows``, which must come from :meth:`scan_with_files`."""
        return (
            self.files_in(version, rows.agg(collect_file_uris(col(FILE))).first()[0])
            if version.paths
            else FileSelection()
        )

    def files_in(self, version: Version, affected_uris: Row) -> FileSelection:
        """Select the files to rewrite, given the result of :func:`collect_file_uris`.

        An entire folder is selected if most of its files would be removed, or if there would be
        too many files to track individually.
        """
        version_paths = set(version.paths)
        if len(affected_uris.files) + len(version.removed) > MAX_SINGLE_FILES:
            folders = set(map(location_of, affected_uris.folders))
            return FileSelection(
                [
                    path
                    for path in version.paths
                    if path in folders or get_parent_folder(path) in folders
                ]
            )
        full_rewrite_paths = version_paths & set(map(location_of, affected_uris.files))
        file_uris = [
            uri
            for uri in affected_uris.files
            if location_of(uri) not in full_rewrite_paths
        ]
        removed_counts = Counter(map(folder_of, [*file_uris, *version.removed]))
        for folder in set(map(folder_of, file_uris)):
            if (
                2 * removed_counts[folder]
                > Folder(self.spark, folder).data_file_count()
            ):
                full_rewrite_paths.add(folder)
        return FileSelection(
            sorted(full_rewrite_paths),
            sorted(
                uri for uri in file_uris if folder_of(uri) not in full_rewrite_paths
            ),
        )

    # Single-step writes

    def create(
        self,
        schema: StructType | str,
        layout: Layout = PLAIN_LAYOUT,
        marks: Mapping[str, Any] | None = None,
    ) -> Table:
        """Create an empty table if it does not exist."""
        head = self.head()
        if not head.exists:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self.commit(head.successor("create", marks, schema=schema, layout=layout))
        return self

    def adopt(self, path: str) -> Version:
        """Import existing Parquet data as the table's content without modifying the source.

        A file or flat folder is referenced in place; files written to the folder later are ignored.
        Partitioned data is copied, because its files do not contain the partition columns.
        """
        root, mtime_cutoffs = Folder(self.spark, path), {}
        source_df = self.spark.read.parquet(escape_glob(root.location))
        if not root.is_file():
            files_df = self.spark.read.format("binaryFile").load(
                escape_glob(root.location)
            )
            folder_uri = _folder_uri(col("_metadata.file_path"))
            mtime = unix_micros("modificationTime")
            max_folder_uri, max_mtime = files_df.agg(
                F.max(folder_uri), F.max(mtime)
            ).first()
            if location_of(max_folder_uri) != root.location:
                return self.replace(source_df)
            mtime_cutoffs = {max_folder_uri: max_mtime}
        version_fields = {
            "paths": [root.location],
            "removed": [],
            "pinned": mtime_cutoffs,
        }
        return self.commit(
            self.head().successor(
                "adopt", schema=source_df.schema, layout=PLAIN_LAYOUT, **version_fields
            )
        )

    def replace(self, rows: DataFrame, layout: Layout = PLAIN_LAYOUT) -> Version:
        """Create the table from ``rows``, or replace its data, schema and layout."""
        head = self.head()
        paths = self.write_files(rows, layout)
        return self.commit(
            head.successor("replace", schema=rows.schema, layout=layout, paths=paths)
        )

    def overwrite(self, rows: DataFrame) -> Version:
        """Overwrite the data, keeping the schema and layout. Columns are matched by name."""
        return self.publish(self.head(), "overwrite", rows)

    def append(
        self, rows: DataFrame, marks: Mapping[str, Any] | None = None
    ) -> Version:
        """Append ``rows`` without rewriting existing data. Columns are matched by name."""
        head = self.head()
        return self.publish(head, "append", rows, kept=head.paths, marks=marks)

    def restore(self, number: int) -> Version:
        """Restore an earlier version and its progress markers as a new version. No data is copied or lost."""
        return self.commit(self.mirror(self.version(number), "restore"))

    def forget_history(self) -> Version:
        """Expire all earlier versions, so that ``find_unused_folders`` lists their data for cleanup."""
        head = self.version()
        if head.first_readable == head.number:
            return head
        return self.commit(
            head.successor("forget history", first_readable=head.number + 1)
        )

    def publish(
        self,
        base_version: Version,
        operation: str,
        rows: DataFrame,
        *,
        kept: Sequence[str] = (),
        marks: Mapping[str, Any] | None = None,
        gather: bool = True,
    ) -> Version:
        """Commit ``rows`` plus the ``kept`` paths on top of ``base_version``, using its schema and layout."""
        schema = base_version.schema if base_version.exists else rows.schema
        new_paths = self.write_files(
            align_columns(rows, schema), base_version.layout, gather
        )
        return self.commit(
            base_version.successor(
                operation, marks, schema=schema, paths=[*kept, *new_paths]
            )
        )

    # Two-step writes: stage the data files, then commit the version

    def write_files(
        self, rows: DataFrame, layout: Layout = PLAIN_LAYOUT, gather: bool = True
    ) -> list[str]:
        """Write data files without committing them, and return their folders.

        Disable ``gather`` to avoid a shuffle when rows are already clustered by partition or bucket,
        such as those read from the table's own files. The result is correct either way.
        """
        folder = self._new_folder()
        layout.write(layout.gather(rows) if gather else rows, folder)
        return self._paths_in(folder, layout)

    def write_split(
        self,
        rows: DataFrame,
        split_by: str,
        layout: Layout = PLAIN_LAYOUT,
        gather: bool = True,
    ) -> dict[str, list[str]]:
        """Like :meth:`write_files`, but partition the output by ``split_by``, which is not stored in the files.

        Returns the folders keyed by the column's value as a string; absent values map to an empty list.
        """
        folder = self._new_folder()
        layout.write(layout.gather(rows) if gather else rows, folder, [split_by])
        split_folders = Folder(self.spark, folder).subfolders()
        return defaultdict(
            list,
            {
                path.rpartition("=")[2]: self._paths_in(path, layout)
                for path in split_folders
            },
        )

    def write_apart(
        self, rows: DataFrame, condition: Column, layout: Layout = PLAIN_LAYOUT
    ) -> tuple[list[str], list[str]]:
        """Write ``rows`` split by ``condition`` in one pass, and return the (non-matching, matching) paths."""
        paths = self.write_split(
            rows.withColumn("_apart", is_true(condition)), "_apart", layout
        )
        return paths["false"], paths["true"]

    def rewrite_files(
        self, version: Version, files: FileSelection, rows: DataFrame
    ) -> Version:
        """Write ``rows`` without repartitioning, and return an uncommitted version in which they replace ``files``."""
        new_paths = self.write_files(
            align_columns(rows, version.schema), version.layout, gather=False
        )
        return version.exchanging(files, new_paths)

    def mirror(self, source_version: Version, operation: str) -> Version:
        """Return an uncommitted next version with the content and progress markers of ``source_version``."""
        copied_fields = (
            "schema",
            "layout",
            "paths",
            "removed",
            "pinned",
            "marks",
            "unique_key",
        )
        return replace(
            self.head().successor(operation),
            **{name: getattr(source_version, name) for name in copied_fields},
        )

    def commit(self, version: Version) -> Version:
        """Commit a version whose data files have already been written."""
        commit_time = to_naive_utc(version.commit_time or self._clock())
        version = replace(version.limited_to(version.paths), commit_time=commit_time)
        self._journal.add(version.number, version.to_record())
        return version

    def data_folders(self) -> list[str]:
        """List all data folders, including those that no version references."""
        has_data = Folder(self.spark, self.location).holds("data")
        return Folder(self.spark, self.data_location).subfolders() if has_data else []

    def _new_folder(self) -> str:
        return f"{self.data_location}/{uuid4().hex}"

    def _paths_in(self, folder: str, layout: Layout) -> list[str]:
        return (
            Folder(self.spark, folder).subfolders() if layout.partition_by else [folder]
        )


def collect_file_uris(uri: Column) -> Column:
    """Aggregate file URIs into a struct of distinct ``folders`` and up to ``MAX_SINGLE_FILES + 1`` ``files``."""
    files = collect_set(uri)
    folders = array_distinct(transform(files, _folder_uri))
    return struct(
        folders.alias("folders"), F.slice(files, 1, MAX_SINGLE_FILES + 1).alias("files")
    )


def _folder_uri(uri: Column) -> Column:
    return regexp_replace(uri, "/[^/]*$", "")
