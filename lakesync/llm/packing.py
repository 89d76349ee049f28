"""Pack documents into fixed-length training sequences, splitting only those that exceed the length.

Spark builds a histogram of piece lengths, :mod:`lakesync.llm.packing_plan` converts it into packing patterns,
and each piece is assigned a position based on its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakesync.functions.columns import quote_identifiers
from lakesync.functions.comparison import is_orderable
from lakesync.llm.arrays import (
    to_string_array,
    lengths_to_offsets,
    owners,
    iter_batch_slices,
    arrow_to_numpy,
)
from lakesync.llm.documents import (
    doc_id_column,
    private_name,
    text_column,
    with_running_total,
)
from lakesync.llm.packing_plan import Pattern, plan_packing
from lakesync.llm.vocabulary import Vocabulary
from lakesync.sources.inline import create_inline_dataframe
from lakesync.sources.scratch import materialize

# Token ids are stored as little-endian uint32, the format that training data loaders memory-map.
TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and binary ``ids``.

    ``end_id`` is appended to every document, so null or empty text produces only that token. A document longer than
    ``capacity`` is split into full pieces, with the remainder first. Rows are split independently, even if their id
    is null or duplicated. Other columns are not read, and empty input produces no pieces.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = vocabulary.encode(batch["text"])
        ids = np.insert(
            arrow_to_numpy(encoded.values), arrow_to_numpy(encoded.offsets)[1:], end_id
        ).astype(TOKEN_ID_DTYPE)
        token_counts = arrow_to_numpy(encoded.value_lengths()).astype(np.int64) + 1
        doc_offsets = lengths_to_offsets(-(-token_counts // capacity))
        row_idx = owners(doc_offsets)
        piece_idx = np.arange(len(row_idx)) - doc_offsets[row_idx]
        end = (token_counts[row_idx] - 1) % capacity + 1 + piece_idx * capacity
        length = np.minimum(end, capacity)
        columns = {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": np.int32(piece_idx),
            "start": end - length,
        }
        binary_ids = to_string_array(
            ids, lengths_to_offsets(length * TOKEN_ID_DTYPE.itemsize), pa.binary()
        )
        return pa.record_batch({**columns, "length": length, "ids": binary_ids})

    return docs.select(
        doc_id_column(docs).alias("doc_id"), text_column(docs).alias("text")
    ).mapInArrow(
        lambda batches: (
            tokenize_batch(batch[chunk])
            for batch in batches
            for chunk in iter_batch_slices(batch["text"])
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it. ``length`` must be from 1 to ``capacity``.

    Both outputs are zero-based with no gaps, and overwrite existing columns of the same name. Other columns are
    preserved. Rows of equal length are ordered by hash, and duplicate rows are placed separately. Empty input gives
    empty output.

    The input is checkpointed. Only the length histogram is collected to the driver, and the broadcast plan has a few
    rows per length.
    """
    pieces = materialize(pieces)
    length = col("length").cast("long")
    histogram = dict(
        pieces.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    rank_col = private_name("rank")
    plan_col = private_name("place")
    hash_columns = quote_identifiers(
        field.name for field in pieces.schema if is_orderable(field.dataType)
    )
    ranked = with_running_total(
        pieces, rank_col, length, xxhash64(*hash_columns), lit(1)
    )
    schema = "length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long"
    plan_df = create_inline_dataframe(
        pieces.sparkSession, _iter_placements(plan_packing(histogram, capacity)), schema
    )
    join_condition = expr(
        f"length = {plan_col}.length AND {rank_col} >= {plan_col}.first_rank AND {rank_col} < {plan_col}.end_rank"
    )
    joined = ranked.join(
        broadcast(plan_df.select(struct("*").alias(plan_col))), join_condition
    )
    relative_rank = f"({rank_col} - {plan_col}.first_rank)"
    output_columns = {
        "sequence_id": expr(
            f"{plan_col}.first_sequence + {relative_rank} div {plan_col}.each"
        ),
        "offset": expr(
            f"{plan_col}.first_offset + {relative_rank} % {plan_col}.each * length"
        ),
    }
    return joined.withColumns(output_columns).drop(rank_col, plan_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its binary ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids_expr = (
        "aggregate(pieces.ids, X'', (before, next) -> concat(before, next)) AS ids"
    )
    grouped = packed_pieces.groupBy("sequence_id").agg(pieces)
    return grouped.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def _iter_placements(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield each length in each pattern with its rank range, pieces per sequence, first sequence and first offset."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_sequences in plan.items():
        offset = 0
        for length, count in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_sequences, count, sequence_id, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences
