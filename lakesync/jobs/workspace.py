"""Access to a job's input and working tables."""

from __future__ import annotations

from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from lakesync.jobs.tables import DECLARED_SCHEMAS
from lakesync.sources.catalog import Namespace
from lakesync.sources.scratch import new_scratch_location
from lakesync.sources.storage import Folder
from lakesync.sources.table import Table
from lakesync.streaming.base import read_file_stream


class Workspace:
    """A job's read-only input directory and writable working directory."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self._data_dir = data_dir
        self._work_dir = work_dir

    @cached_property
    def location(self) -> str:
        """The directory containing the job's working tables."""
        return str(self._work_dir or new_scratch_location(self.spark, "job"))

    @property
    def prefix(self) -> str:
        """The name prefix that isolates this workspace in the shared catalog."""
        return f"lakesync_{sha256(self.location.encode()).hexdigest()[:12]}_"

    def input(self, name: str) -> DataFrame:
        """Read an input table."""
        reader = (
            self.spark.read.schema(DECLARED_SCHEMAS[name])
            if name in DECLARED_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self._path(name))

    def input_bytes(self, name: str) -> int:
        """Return the total size of an input table's files in bytes."""
        return Folder(self.spark, self._path(name)).size()

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream using its declared schema."""
        return read_file_stream(self.spark, self._path(name), DECLARED_SCHEMAS[name])

    def table(self, name: str, **options) -> Table:
        """Return a handle to a working table, which may not exist yet."""
        return Table(self.spark, f"{self.location}/{name}", **options)

    def namespace(self, name: str) -> Namespace:
        """Get or create a catalog namespace scoped to this workspace."""
        return Namespace.create(
            self.spark, f"{self.prefix}{name}", f"{self.location}/{name}"
        )

    def working_copy(self, name: str, namespace: Namespace | None = None) -> Table:
        """Return a writable copy of an input table that shares the input's files until the first write."""
        table = namespace.table(name) if namespace else self.table(name)
        if not table.exists():
            table.adopt(self._path(name))
        return table

    def publish_input(self, name: str, namespace: Namespace) -> str:
        """Register an input's current snapshot in the catalog without copying it; return its qualified name."""
        namespace.table(name).adopt(self._path(name))
        return f"{namespace.name}.{name}"

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"
