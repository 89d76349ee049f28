"""Utilities for folders, small JSON records and Parquet files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from os.path import commonprefix
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import ArrayType, StructType

from lakesync.errors import ConcurrentWrite


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._path_class(str(location))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)
        self.location: str = self._path.toString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def holds(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder called ``name``."""
        return self._fs.exists(self._child(name))

    def subfolders(self) -> list[str]:
        """Return the sorted locations of the immediate subfolders."""
        statuses = self._fs.listStatus(self._path)
        return sorted(
            status.getPath().toString() for status in statuses if status.isDirectory()
        )

    def is_file(self) -> bool:
        """Return whether the location is a file rather than a folder."""
        return self._fs.isFile(self._path)

    def data_file_count(self) -> int:
        """Count the immediate children, excluding those that Spark treats as hidden."""
        return len(
            self._fs.globStatus(
                self._path_class(f"{escape_glob(self.location)}/[^_.]*")
            )
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> bool:
        """Create a small file atomically by renaming a temporary file. Return False if it already exists."""
        if self.holds(name):
            return False
        temp_path = self._child(f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.holds(name) and self._fs.rename(temp_path, self._child(name))

    def _child(self, name: str):
        return self._path_class(self._path, name)


class Journal:
    """An append-only log of immutable JSON records in a folder, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        self._texts: dict[int, str] = {}
        self._length = 0

    def __len__(self) -> int:
        # Exponential search takes only a few requests and avoids listing every record.
        step = 1
        while step:
            if self._folder.holds(self._name(self._length + step - 1)):
                self._length += step
                step *= 2
            else:
                step //= 2
        return self._length

    def read(self, index: int) -> dict:
        """Return the record at ``index``, which must exist."""
        if index not in self._texts:
            self._texts[index] = self._folder.read_text(self._name(index))
        return json.loads(self._texts[index])

    def add(self, index: int, record: dict) -> None:
        """Append the next record, or raise :class:`ConcurrentWrite` if one already exists at ``index``."""
        text = json.dumps(record)
        if not self._folder.add_text(self._name(index), text):
            raise ConcurrentWrite(
                f"{self._folder.location} already has an entry {index}"
            )
        self._texts[index] = text
        self._length = index + 1

    @staticmethod
    def _name(index: int) -> str:
        return f"{index:010d}.json"


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to ``df``. The first action on the result populates the observation."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *metric_columns), observation


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files and folders into one DataFrame. Columns missing from a file are read as null."""
    if not paths:
        return (
            spark.range(1)
            .select(inline(lit(None).cast(ArrayType(schema.toNullable()))))
            .limit(0)
        )
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\{},*?\[\]])", r"\\\1", path)


def glob_of(paths: Sequence[str]) -> str:
    """Build a single glob pattern that matches exactly ``paths``, which must not be empty."""
    if len(paths) == 1:
        return escape_glob(paths[0])
    root = get_parent_folder(commonprefix(list(paths)))
    alternatives = ",".join(escape_glob(path[len(root) + 1 :]) for path in paths)
    return f"{escape_glob(root)}/{{{alternatives}}}"


def globs_by_filesystem(paths: Sequence[str]) -> list[str]:
    """Group ``paths`` by file system and return one :func:`glob_of` pattern per group."""
    paths_by_filesystem: dict[str, list[str]] = {}
    for path in paths:
        paths_by_filesystem.setdefault(re.match(r"\w+:(//[^/]*)?", path)[0], []).append(
            path
        )
    return list(map(glob_of, paths_by_filesystem.values()))


def location_of(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format of :attr:`Folder.location`."""
    return re.sub(r"^(\w+):///", r"\1:/", unquote(uri))


def folder_of(uri: str) -> str:
    """Return the normalized location of a file URI's parent folder."""
    return get_parent_folder(location_of(uri))


def get_parent_folder(location: str) -> str:
    """Return the parent folder of a file or folder."""
    return location.rpartition("/")[0]
