"""Helpers for adding columns to a document DataFrame, regardless of its other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakesync.functions.columns import require_columns
from lakesync.llm.arrays import iter_batch_slices

# Bloom filter size in 64-bit words, which also caps the number of rows broadcast.
_BLOOM_FILTER_WORDS = 1 << 19


def private_name(label: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{label}_{uuid4().hex[:12]}"


def text_column(docs: DataFrame) -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    require_columns(docs, ["text"], "table of documents")
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def doc_id_column(docs: DataFrame) -> Column:
    """Return the ``doc_id`` column cast to long."""
    require_columns(docs, ["doc_id"], "table of documents")
    return col("doc_id").cast("long")


def row_key(docs: DataFrame) -> list[Column]:
    """Return the composite key (``doc_id``, ``text_hash``), which distinguishes texts that share an ID."""
    return [doc_id_column(docs).alias("doc_id"), xxhash64("text").alias("text_hash")]


def with_row_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add :func:`row_key` as temporary columns and return the DataFrame and the new column names."""
    key_cols = [private_name("doc_id"), private_name("text_hash")]
    return docs.withColumns(dict(zip(key_cols, row_key(docs)))), key_cols


def join_by_row_key(
    docs: DataFrame, values_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``values_df`` (:func:`row_key` plus one value) to add ``output_col``. Unmatched rows get null."""
    keyed_df, key_cols = with_row_key(docs)
    return keyed_df.join(values_df.toDF(*key_cols, output_col), key_cols, "left").drop(
        *key_cols
    )


def bloom_prefilter(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep ``docs`` whose ``doc_id`` is in ``ids_df``, plus some false positives, without shuffling them.

    This keeps a downstream join from shuffling texts that it would drop. The Bloom filter has a fixed size,
    so its false positive rate rises as ``ids_df`` grows beyond ten million IDs.
    """
    word_col = private_name("word")
    bits_col = private_name("bits")
    bit_index = pmod(xxhash64("doc_id"), 64 * _BLOOM_FILTER_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap_df = ids_df.groupBy(shiftright(bit_index, 6).alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    joined_df = docs.withColumn(word_col, shiftright(bit_index, 6)).join(
        broadcast(bitmap_df), word_col
    )
    return joined_df.where(col(bits_col).bitwiseAND(bit_mask) != 0).drop(
        word_col, bits_col
    )


def with_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[..., Mapping],
    schema: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``metrics_fn`` to a few megabytes of whole texts at a time.

    ``metrics_fn`` takes an Arrow array of texts plus one for each of ``extra_cols``, and returns arrays by column name.
    """
    output_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_type))

    def compute_batch_metrics(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for batch_slice in iter_batch_slices(arrays[0]):
                metrics = metrics_fn(*(array[batch_slice] for array in arrays))
                yield pa.StructArray.from_arrays(
                    [pa.array(metrics[f.name], f.type) for f in fields], fields=fields
                )

    # Mark the UDF nondeterministic so that a filter on an output column does not make Spark evaluate it twice.
    metrics_expr = arrow_udf(compute_batch_metrics, output_type).asNondeterministic()(
        text_column(docs), *extra_cols
    )
    temp_col = private_name("measures")
    return (
        docs.withColumn(temp_col, metrics_expr)
        .withColumns({f: col(temp_col)[f] for f in output_type.names})
        .drop(temp_col)
    )


def with_running_total(
    df: DataFrame, output_col: str, group_key: Column, sort_hash: Column, amount: Column
) -> DataFrame:
    """Add ``output_col``, the running total of ``amount`` per ``group_key``, excluding the current row.

    Rows are ordered by the 64-bit ``sort_hash``. Each group is bucketed into hash ranges, one or two per shuffle
    partition, and only the bucket totals go to a single task, so groups can be any size. ``df`` is read twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_col, order_col, amount_col, offset_col = map(
        private_name, ("part", "order", "size", "before")
    )
    bucket = struct(
        group_key.alias("group"),
        shiftright(order_col, 64 - num_partitions.bit_length()).alias("range"),
    )
    bucketed_df = df.withColumns({order_col: sort_hash, amount_col: amount}).withColumn(
        bucket_col, bucket
    )

    group_window = Window.partitionBy(f"{bucket_col}.group").orderBy(
        f"{bucket_col}.range"
    )
    totals_df = bucketed_df.groupBy(bucket_col).agg(F.sum(amount_col).alias(amount_col))
    offsets_df = totals_df.select(
        bucket_col,
        (F.sum(amount_col).over(group_window) - col(amount_col)).alias(offset_col),
    )

    bucket_window = (
        Window.partitionBy(bucket_col)
        .orderBy(order_col, amount_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = col(offset_col) + F.sum(amount_col).over(bucket_window) - col(amount_col)
    return (
        bucketed_df.join(offsets_df, bucket_col)
        .withColumn(output_col, total)
        .drop(bucket_col, order_col, amount_col, offset_col)
    )
