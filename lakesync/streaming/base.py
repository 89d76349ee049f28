"""File stream reader and base class for applying micro-batches to tables exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakesync.errors import LakesyncError, UnknownTable
from lakesync.sources.storage import Folder, escape_glob, read_parquet
from lakesync.sources.table import Table
from lakesync.sources.versions import Version

LAST_BATCH = "last_batch"

# Maximum bytes per core in a micro-batch, which bounds the batch size when processing a backlog.
BYTES_PER_CORE = 512 * 2**20


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or a landing folder of Parquet files, as a stream."""
    parent_folder, _, name = Folder(spark, path).location.rpartition("/")
    if not Folder(spark, f"{parent_folder}/").holds(name):
        raise UnknownTable(f"there is nothing to stream at {path}")
    reader = spark.readStream.schema(schema)
    # By default, Spark ignores files that are more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    # Spark can stream a single file only if its path is a glob pattern.
    return reader.parquet(f"{escape_glob(parent_folder)}/{{{escape_glob(name)}}}")


def is_batch_applied(version: Version, batch_id: int) -> bool:
    """Return whether the batch has already been committed. Spark may replay a batch after a restart."""
    last_batch_id = version.marks.get(LAST_BATCH, -1)
    if batch_id < last_batch_id:
        raise LakesyncError(
            f"batch {batch_id} follows batch {last_batch_id}: the stream's checkpoint was lost"
        )
    return batch_id == last_batch_id


class TableStream(ABC):
    """Base class for a stream that maintains ``table``. Its checkpoint is stored in the table's folder."""

    def __init__(self, table: Table):
        self.table = table

    @abstractmethod
    def select(self, stream_df: DataFrame) -> DataFrame:
        """Select the required rows and columns. Doing this on the stream allows pushdown to the file scan."""

    @abstractmethod
    def declare(self, empty_df: DataFrame) -> None:
        """Create any missing tables from an empty batch so that they are readable immediately."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of selected rows, skipping it if it has already been applied."""

    def read(self) -> DataFrame:
        """Return the result of all batches applied so far."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query, or resume after the last completed batch. ``trigger_options`` are passed to Spark."""
        selected_df = self.select(stream_df)
        if LAST_BATCH not in self.table.head().marks:
            self.declare(read_parquet(stream_df.sparkSession, [], selected_df.schema))
        writer = selected_df.writeStream.foreachBatch(self.apply)
        writer = writer.option("checkpointLocation", f"{self.table.location}/_stream")
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()
