"""Physical layouts of a table's Parquet files. The layout determines the cost of a load.

Plain: a load shuffles both the source and the table, then rewrites the whole table.
Partitioned by a column: a load rewrites only the files that contain changes. Use this when changes
are concentrated in a few partitions, such as recent months.
Bucketed by the key: a load shuffles only the source and scans the table without a shuffle. Use this
when changes are spread across the whole table. A table can be both partitioned and bucketed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakesync.functions.columns import (
    Key,
    column,
    parse_key_columns,
    quote_identifiers,
    sql_text,
)
from lakesync.session import session_settings
from lakesync.sources.storage import glob_of, read_parquet


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and bucketing spec. The default is plain: neither partitioned nor bucketed."""

    partition_by: str | None = None
    bucket_by: list[str] = field(default_factory=list)
    buckets: int = 0

    @classmethod
    def partitioned(cls, column_name: str) -> Layout:
        """Create a layout partitioned by ``column_name``, with one folder per value."""
        return cls(partition_by=column_name)

    @classmethod
    def bucketed(
        cls, key: Key, num_buckets: int, partition_by: str | None = None
    ) -> Layout:
        """Create a layout bucketed and sorted by a unique ``key``. A load runs one task per bucket."""
        if num_buckets < 1:
            raise ValueError("a bucketed table needs at least one bucket")
        return cls(partition_by, parse_key_columns(key), num_buckets)

    @property
    def folder_column(self) -> str:
        """The name of the partition column's copy, used in folder names so that files retain every column."""
        return f"_{self.partition_by}"

    def is_bucketed_by(self, key: Key) -> bool:
        """Return whether ``key`` matches the bucket columns, so a full join on it preserves the bucketing."""
        return parse_key_columns(key) == self.bucket_by

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to reduce the number of output files. A plain layout needs no shuffle."""
        if self.buckets:
            return df.repartition(self.buckets, *quote_identifiers(self.bucket_by))
        # Rebalancing coalesces small partitions and splits skewed ones across tasks.
        return (
            df.hint("rebalance", column(self.partition_by)) if self.partition_by else df
        )

    def write(self, df: DataFrame, folder: str, split_by: Sequence[str] = ()) -> None:
        """Write ``df`` to a new folder, adding a partition level for each column in ``split_by``."""
        spark = df.sparkSession
        partition_columns = list(split_by)
        if self.partition_by:
            df = df.withColumn(self.folder_column, column(self.partition_by))
            partition_columns.append(self.folder_column)
        if not self.buckets:
            df.write.parquet(
                folder, mode="errorifexists", partitionBy=partition_columns or None
            )
            return
        writer = df.write.bucketBy(self.buckets, *self.bucket_by).sortBy(
            *self.bucket_by
        )
        with self.joining(spark), _temporary_catalog_name(spark) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                partitionBy=partition_columns or None,
                path=folder,
            )

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read ``paths``, attaching any bucketing metadata so that Spark can join without a shuffle."""
        if not (self.buckets and paths):
            return read_parquet(spark, paths, schema)
        key_sql = ", ".join(quote_identifiers(self.bucket_by))
        with _temporary_catalog_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {self.buckets} BUCKETS"
                f" LOCATION {sql_text(glob_of(paths))}"
            )
            return spark.table(table_name)

    def joining(self, spark: SparkSession) -> AbstractContextManager[None]:
        """Return a context manager in which joins neither shuffle nor sort a bucketed table.

        The other side of the join must be shuffled into exactly the table's buckets, which requires
        session-level settings. Each thread that loads a bucketed table therefore needs its own session.
        """
        settings = {
            "spark.sql.shuffle.partitions": self.buckets,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": self.buckets,
            "spark.sql.legacy.bucketedTableScan.outputOrdering": True,
        }
        return session_settings(spark, settings if self.buckets else {})


PLAIN_LAYOUT = Layout()


@contextmanager
def _temporary_catalog_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table keeps its files.
    """
    table_name = f"lakesync_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
