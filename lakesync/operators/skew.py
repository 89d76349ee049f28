"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if no aggregation shares its shuffle, and it measures
skew in compressed bytes, which understates repeated values. Hot keys are therefore detected by sampling
and salted. The sample affects only how rows are partitioned, never the results.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from lakesync.functions.columns import Key, column, parse_key_columns, quote_identifiers
from lakesync.functions.comparison import is_orderable
from lakesync.functions.schema import select_and_cast
from lakesync.sources.storage import observe_metrics

# Session config key and default for the minimum number of rows that justifies a separate task.
SEGMENT_ROWS_SETTING = "spark.lakesync.segmentRows"
SEGMENT_ROWS = 20_000

# Expected number of sampled rows per segment of that size.
SAMPLES_PER_SEGMENT = 16

# Bytes per row, used to convert a size estimate to a row count.
_BYTES_PER_KEY = 8

# Keep salt buckets smaller than a partition, since several can hash to the same partition.
_SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that have more rows than an average shuffle partition.

    The number of hot keys cannot exceed the number of partitions. ``total_rows`` is the estimated
    input row count, and ``salts`` is the number of salt buckets needed for the most frequent key.
    """

    key: list[str]
    hashes: tuple[int, ...] = ()
    total_rows: int = 0
    salts: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return expr(
            f"{_key_hash(self.key)} IN ({', '.join(f'{value}L' for value in self.hashes)})"
        )

    def divide(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Add ``salt_column`` to distribute hot-key rows across salt buckets. Other rows get salt 0.

        Hashing the row content spreads distinct rows, and including the partition ID spreads
        duplicates. Unlike a random salt, both are stable across task retries.
        """
        hash_columns = quote_identifiers(
            field.name for field in df.schema if is_orderable(field.dataType)
        )
        salt = pmod(F.hash(*hash_columns, spark_partition_id()), self.salts)
        return df.withColumn(salt_column, when(self.is_hot(), salt).otherwise(0))

    def repeat(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate hot-key rows once for each value that :meth:`divide` can assign to ``salt_column``."""
        max_salt = when(self.is_hot(), self.salts - 1).otherwise(0)
        return df.withColumn(salt_column, explode(sequence(lit(0), max_salt)))


def get_min_segment_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows that justifies a separate task."""
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, str(SEGMENT_ROWS)))


def find_hot_keys(df: DataFrame, key: Key) -> HotKeys:
    """Detect hot keys, including null, by sampling. Skips inputs that Spark estimates to be very small."""
    key = parse_key_columns(key)
    spark = df.sparkSession
    hashes = df.selectExpr(f"{_key_hash(key)} AS hash")
    min_rows = get_min_segment_rows(spark)
    if _estimate_size_bytes(hashes) < min_rows * _BYTES_PER_KEY:
        return HotKeys(key)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, SAMPLES_PER_SEGMENT / min_rows)
    counts, observation = observe_metrics(
        hashes.sample(fraction, seed=0).groupBy("hash").count(),
        {"size": F.sum("count")},
    )
    top_keys = (
        counts.filter(col("count") > min_rows * fraction)
        .orderBy(desc("count"))
        .take(num_partitions)
    )
    samples_per_partition = (
        observation.get["size"] if top_keys else 0
    ) / num_partitions
    hot_key_counts = {
        key_hash: count for key_hash, count in top_keys if count > samples_per_partition
    }
    if not hot_key_counts:
        return HotKeys(key)
    num_salts = ceil(
        _SALTS_PER_PARTITION * max(hot_key_counts.values()) / samples_per_partition
    )
    return HotKeys(
        key, tuple(hot_key_counts), int(observation.get["size"] / fraction), num_salts
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Key | HotKeys, how: str = "left"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a lookup table that has no hot keys.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. Hot keys in ``df`` are salted, and only
    their matching ``lookup_df`` rows are replicated for each salt. If ``df`` is expensive to
    compute, pass the :class:`HotKeys` of its upstream input as ``key``.
    """
    hot_keys = key if isinstance(key, HotKeys) else find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup_df, hot_keys.key, how)
    # Join key types must match for equal values to produce the same hash.
    lookup_df = select_and_cast(
        lookup_df,
        [df.schema[f.name] if f.name in hot_keys.key else f for f in lookup_df.schema],
    )
    return (
        hot_keys.divide(df, "_salt")
        .join(hot_keys.repeat(lookup_df, "_salt"), [*hot_keys.key, "_salt"], how)
        .drop("_salt")
    )


def join_many_to_many(left: DataFrame, right: DataFrame, key: Key) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on either side. Join key types must match."""
    left_hot_keys = find_hot_keys(left, key)
    right_hot_keys = find_hot_keys(right, key)
    salt_columns = []
    if left_hot_keys:
        salt_columns.append("_left_salt")
        left = left_hot_keys.divide(left, "_left_salt")
        right = left_hot_keys.repeat(right, "_left_salt")
    if right_hot_keys:
        salt_columns.append("_right_salt")
        left = right_hot_keys.repeat(left, "_right_salt")
        right = right_hot_keys.divide(right, "_right_salt")
    return left.join(right, [*parse_key_columns(key), *salt_columns]).drop(
        *salt_columns
    )


def add_exists_flag(
    df: DataFrame, lookup_df: DataFrame, key: Key | HotKeys, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's key exists in ``lookup_df``."""
    key_columns = key.key if isinstance(key, HotKeys) else parse_key_columns(key)
    lookup_keys = (
        lookup_df.select(*quote_identifiers(key_columns))
        .distinct()
        .withColumn(flag_column, lit(True))
    )
    return join_lookup(df, lookup_keys, key).withColumn(
        flag_column, column(flag_column).isNotNull()
    )


def _key_hash(key: list[str]) -> str:
    return f"xxhash64({', '.join(quote_identifiers(key))})"


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
