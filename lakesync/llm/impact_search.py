"""Exact top-k inner-product search over a sharded impact-ordered index.

Each block of queries is run once against each shard, in a task of bounded size. A shard returns its local top k per
query (see :mod:`lakesync.llm.impact_index`), and Spark applies the top-k limit before and after a single shuffle.
"""

from __future__ import annotations

from dataclasses import fields
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, row_number, xxhash64

from lakesync.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    owners,
    arrow_to_numpy,
)
from lakesync.llm.impact_index import ImpactShard
from lakesync.sources.scratch import materialize

# Inner products of vectors whose squared norms are below this fit into a long.
_MAX_SQUARED_NORM = 2.0**62

# Storage type of each shard array. The norm limit guarantees that vector components fit into an int.
_SHARD_FIELD_TYPES = {
    field.name: "long" if field.name == "ids" else "int"
    for field in fields(ImpactShard)
}
_NUMPY_TYPES = {"long": np.int64, "int": np.int32}
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize_embeddings(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and ``vector``, which holds floor(``scale`` * x) for each component x of ``embedding``.

    Drops rows with a null id, and vectors that are null, contain a null or non-finite component, or are large
    enough (a norm of at least 2 ** 31 after scaling) that a score could overflow. Other columns are not read.
    """
    scaled = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> {scale} * double(x)) AS x",
    )
    is_valid = f"vec_id IS NOT NULL AND aggregate(x, 0D, (sum, x) -> sum + x * x) < {_MAX_SQUARED_NORM}D"
    return scaled.filter(is_valid).selectExpr(
        "vec_id", "transform(x, x -> floor(x)) AS vector"
    )


def build_impact_index(vectors: DataFrame, shard_vectors: int = 8192) -> DataFrame:
    """Build and checkpoint an index over the output of :func:`quantize_embeddings`.

    Returns one row per ``shard`` of about ``shard_vectors`` vectors. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        shard = ImpactShard.build(rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]))
        arrays = {
            name: getattr(shard, name).ravel().astype(_NUMPY_TYPES[sql_type])
            for name, sql_type in _SHARD_FIELD_TYPES.items()
        }
        columns = {
            name: to_list_array(array, [0, len(array)])
            for name, array in arrays.items()
        }
        return pa.table({"shard": rows["shard"][:1], **columns})

    num_shards = max(1, ceil(vectors.count() / shard_vectors))
    sharded = _deduplicate_vectors(vectors).withColumn(
        "shard", pmod(xxhash64("vec_id"), num_shards)
    )
    schema = ", ".join(
        [
            "shard long",
            *(
                f"{name} array<{sql_type}>"
                for name, sql_type in _SHARD_FIELD_TYPES.items()
            ),
        ]
    )
    return materialize(sharded.groupBy("shard").applyInArrow(build_shard, schema))


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int = 20, block_queries: int = 8192
) -> DataFrame:
    """Find each query's top ``k`` vectors by inner product, excluding its own id.

    ``queries`` is the output of :func:`quantize_embeddings`, and is deduplicated by id.
    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the lower id. A query gets
    fewer rows if the index has fewer than ``k`` other ids, and none if the index is empty.
    """

    def search_shard(shard_row: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard_row) or not len(query_block):
            return _HITS_SCHEMA.empty_table()
        arrays = {
            name: arrow_to_numpy(shard_row[name][0].values).astype(np.int64)
            for name in _SHARD_FIELD_TYPES
        }
        shard = ImpactShard(
            **{**arrays, "vectors": arrays["vectors"].reshape(len(arrays["ids"]), -1)}
        )
        query_ids = query_block["vec_id"].to_numpy()
        query_vectors = _to_matrix(query_block["vector"], shard.vectors.shape[1])
        # Fetch one extra hit, since a query may match itself.
        hit_tables = (
            pa.table([query_ids[query_idx], *hits], _HITS_SCHEMA)
            for query_idx, *hits in shard.search(query_vectors, k + 1)
        )
        return pa.concat_tables(hit_tables)

    last_shard = index.agg(F.max("shard")).first()[0] or 0
    num_blocks = max(1, ceil(queries.count() / block_queries))
    shards = index.selectExpr("*", f"explode(sequence(0L, {num_blocks - 1})) AS block")
    key_exprs = [
        f"explode(sequence(0L, {last_shard})) AS shard",
        f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
    ]
    # This stage is compute-heavy for its data size, so the partition count is fixed rather than left to AQE.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards, query_blocks = (
        df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
        for df in (shards, _deduplicate_vectors(queries).selectExpr("*", *key_exprs))
    )
    hits = shards.cogroup(query_blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.filter("query_id != vec_id").select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to ``width`` (by default, the longest vector's length)."""
    vectors = vectors.combine_chunks()
    offsets = lengths_to_offsets(arrow_to_numpy(vectors.value_lengths()))
    rows = owners(offsets)
    matrix = np.zeros((len(vectors), max(width or 1, np.diff(offsets).max())), np.int64)
    matrix[rows, np.arange(len(rows)) - offsets[rows]] = arrow_to_numpy(
        vectors.flatten()
    )
    return matrix[:, :width]
