"""Table version metadata. A version consists of data folders, minus any files that have since been rewritten."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql.types import StructType

from lakesync.functions.columns import sql_text
from lakesync.sources.layout import Layout
from lakesync.sources.storage import folder_of, location_of


@dataclass(frozen=True)
class FileSelection:
    """A subset of a version's data: entire ``paths``, plus individual file URIs (``singles``) from other folders."""

    paths: Sequence[str] = ()
    singles: Sequence[str] = ()

    def __bool__(self) -> bool:
        return bool(self.paths or self.singles)


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot. The default instance represents a table that does not exist yet.

    Attributes:
        paths: The Parquet folders, or imported files, that contain the data.
        removed: The URIs of logically deleted files in those folders.
        pinned: The latest file modification time at import, in microseconds, for each imported
            folder URI. Files added to the folder later are ignored.
        marks: Job progress markers, such as a high-water mark, committed atomically with the data.
        finished_runs: The number of completed runs of each restartable operation.
        first_readable: The number of the oldest version that can still be read.
        counts: Metrics reported by the operation that created this version, such as rows inserted.
        changes: The folder containing that operation's change data, if it recorded any.
        unique_key: Key columns known to be non-null and unique because a load created this version.
    """

    number: int = -1
    operation: str = ""
    commit_time: datetime | None = None
    schema: StructType = field(default_factory=StructType)
    layout: Layout = field(default_factory=Layout)
    paths: Sequence[str] = ()
    removed: Sequence[str] = ()
    pinned: Mapping[str, int] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)
    finished_runs: Mapping[str, int] = field(default_factory=dict)
    first_readable: int = 0
    counts: Mapping[str, int] = field(default_factory=dict)
    changes: str | None = None
    unique_key: list[str] | None = None

    @property
    def exists(self) -> bool:
        """Whether the table exists at this version. False before its first write."""
        return self.number >= 0

    def successor(
        self, operation: str, marks: Mapping[str, Any] | None = None, **fields
    ) -> Version:
        """Return the next version, with ``marks`` merged in and ``fields`` overridden."""
        defaults = {
            "commit_time": None,
            "counts": {},
            "changes": None,
            "unique_key": None,
        }
        marks = {**self.marks, **(marks or {})}
        return replace(
            self,
            number=self.number + 1,
            operation=operation,
            marks=marks,
            **{**defaults, **fields},
        )

    def exchanging(
        self, old_files: FileSelection, new_paths: Sequence[str] = ()
    ) -> Version:
        """Return a copy with ``old_files`` replaced by ``new_paths``, as the basis for :meth:`successor`."""
        removed_paths = set(old_files.paths)
        paths = [
            *(path for path in self.paths if path not in removed_paths),
            *new_paths,
        ]
        return replace(
            self, paths=paths, removed=[*self.removed, *old_files.singles]
        ).limited_to(paths)

    def limited_to(self, paths: Sequence[str]) -> Version:
        """Return a copy with only ``paths`` and the ``removed`` and ``pinned`` entries that apply to them."""
        selected_paths = set(paths)
        removed = [uri for uri in self.removed if folder_of(uri) in selected_paths]
        pinned = {
            uri: max_mtime
            for uri, max_mtime in self.pinned.items()
            if location_of(uri) in selected_paths
        }
        return replace(self, paths=list(paths), removed=removed, pinned=pinned)

    def whole_folders_of(self, files: FileSelection) -> FileSelection:
        """Expand ``files`` to entire folders, also including every folder that has a removed file."""
        return FileSelection(
            sorted({*files.paths, *map(folder_of, [*files.singles, *self.removed])})
        )

    def file_condition(self) -> str | None:
        """Return a SQL predicate for the active files in ``paths``, if needed. Spark applies it during file listing."""
        predicates = [f"NOT {file_filter_sql(self.removed)}"] if self.removed else []
        for uri, max_mtime in self.pinned.items():
            is_after_cutoff = (
                f"unix_micros(_metadata.file_modification_time) > {max_mtime}"
            )
            predicates.append(
                f"NOT ({is_after_cutoff} AND startswith(_metadata.file_path, {sql_text(f'{uri}/')}))"
            )
        return " AND ".join(predicates) or None

    def partitions(self) -> dict[str, set[str]]:
        """Map each partition value of a partitioned table, as a string, to its paths and removed files."""
        paths_by_partition: dict[str, set[str]] = {}
        for path in (*self.paths, *map(location_of, self.removed)):
            partition_value = path.rpartition(f"/{self.layout.folder_column}=")[
                2
            ].partition("/")[0]
            paths_by_partition.setdefault(unquote(partition_value), set()).add(path)
        return paths_by_partition

    def to_record(self) -> dict:
        """Serialize the version to a JSON-compatible dict."""
        return {
            **vars(self),
            "commit_time": self.commit_time.isoformat(),
            "schema": self.schema.jsonValue(),
            "layout": asdict(self.layout),
        }

    @classmethod
    def from_record(cls, record: dict) -> Version:
        """Deserialize a version from the output of :meth:`to_record`."""
        parsed_fields = {
            "commit_time": datetime.fromisoformat(record["commit_time"]),
            "schema": StructType.fromJson(record["schema"]),
            "layout": Layout(**record["layout"]),
        }
        return cls(**{**record, **parsed_fields})


def file_filter_sql(uris: Sequence[str]) -> str:
    """Build a SQL predicate that matches rows from the given files."""
    return f"_metadata.file_path IN ({', '.join(map(sql_text, uris))})"
