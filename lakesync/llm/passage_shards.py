"""Partition a corpus into reference shards so that each passage is streamed through only one shard.

Streaming every document through every shard would be quadratic in the corpus size. Instead, each window of
words gets an *anchor*: the minimum hash of its shorter n-grams (winnowing: Schleimer, Wilkerson and Aiken,
2003). Identical windows have the same anchor, so routing a window to the shard of the first document with that
anchor co-locates it with all its duplicates. Anchors are used only for routing; the automata do the matching.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from lakesync.llm.arrays import WordBatch, reduce_sliding_windows, iter_batch_slices
from lakesync.llm.documents import bloom_prefilter
from lakesync.operators.skew import join_lookup
from lakesync.sources.scratch import ScratchDirectory

# A passage is a ``text`` span of ``words`` words starting at word ``offset`` of a document. A shard is built from
# passages that may recur in a later document, and streams passages that may appear in an earlier one.
_PASSAGES_SCHEMA = (
    "shard long, doc_id long, text_hash long, offset long, words long, is_reference boolean, is_streamed boolean,"
    " text binary"
)
_PASSAGE_ID_EXPR = "xxhash64(text_hash, offset, length(text)) AS passage"

# More distinct reference passages than this in a shard indicates skew from a common phrase or large duplicate cluster.
_MAX_SHARD_PASSAGES = 200


def shard_passages(
    texts: DataFrame, window: int, max_shard_words: int, scratch: ScratchDirectory
) -> tuple[DataFrame, ...]:
    """Return the reference passages, the passages to stream against them, and each shard's size in ``words``.

    ``texts`` must have ``doc_id``, ``text_hash`` and ``text``. Shard size is bounded by ``max_shard_words`` plus the
    length of one document. A shard that is too large, or has too many passages because of a common phrase, is
    resharded using each full window as its anchor. Only the first document is then needed as a reference.
    """
    full_docs = texts.selectExpr(
        "doc_id", "text_hash", "0L AS offset", "binary(text) AS text"
    )
    is_oversized = expr(
        f"words > {max_shard_words} OR passages > {_MAX_SHARD_PASSAGES}"
    )
    passages = _route_to_shards(full_docs, window, (window + 1) // 2, scratch)
    references = _distinct_references(passages, scratch)
    sizes, metrics = scratch.save(
        _compute_shard_sizes(references), crowded=count_if(is_oversized)
    )
    if metrics["crowded"]:
        oversized = sizes.filter(is_oversized).select("shard")
        to_reshard = join_lookup(passages, oversized, "shard", "left_semi").select(
            *full_docs.columns
        )
        resharded = _route_to_shards(
            scratch.save(to_reshard.repartition("doc_id")).rows, window, window, scratch
        )
        passages = join_lookup(passages, oversized, "shard", "left_anti").unionByName(
            resharded
        )
        references = join_lookup(
            references, oversized, "shard", "left_anti"
        ).unionByName(_distinct_references(resharded, scratch))
        sizes = _compute_shard_sizes(references)
    return (
        references,
        passages.filter("is_streamed").drop("is_reference", "is_streamed"),
        sizes,
    )


def _distinct_references(passages: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Deduplicate reference passages within each shard, keeping the lowest ``doc_id``."""
    grouped = passages.filter("is_reference").groupBy("shard", "text", "words")
    return scratch.save(grouped.agg(F.min("doc_id").alias("doc_id"))).rows


def _compute_shard_sizes(references: DataFrame) -> DataFrame:
    return references.groupBy("shard").agg(
        F.sum("words").alias("words"), count("*").alias("passages")
    )


def _route_to_shards(
    passages: DataFrame, window: int, anchor_words: int, scratch: ScratchDirectory
) -> DataFrame:
    """Extract the spans of ``passages`` whose anchors occur in multiple documents and assign each to a shard."""
    passages = passages.selectExpr("*", _PASSAGE_ID_EXPR)
    anchors = passages.select("doc_id", "passage", "text").mapInArrow(
        lambda batches: (
            _compute_anchor_spans(b[chunk], window, anchor_words)
            for b in batches
            for chunk in iter_batch_slices(b["text"])
        ),
        "doc_id long, passage long, anchor long, start int, end int",
    )
    anchors = scratch.save(anchors).rows
    doc_id_ranges = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("shard"), F.max("doc_id").alias("last")
    )
    shared_anchors = join_lookup(
        anchors, doc_id_ranges.filter("shard < last"), "anchor", "inner"
    )
    is_reference = "doc_id = shard" if anchor_words == window else "doc_id < last"
    span_expr = f"struct(shard, start, end, {is_reference} AS is_reference)"
    spans = shared_anchors.groupBy("doc_id", "passage").agg(
        expr(f"sort_array(collect_set({span_expr})) AS parts")
    )
    spans = scratch.save(spans).rows
    return scratch.save(
        bloom_prefilter(passages, spans)
        .join(spans, ["doc_id", "passage"])
        .mapInArrow(_extract_subpassages, _PASSAGES_SCHEMA)
    ).rows


def _compute_anchor_spans(
    passages: pa.RecordBatch, window: int, anchor_words: int
) -> pa.RecordBatch:
    """Return the word span [``start``, ``end``) of each run of consecutive windows with the same ``anchor``."""
    words = WordBatch(passages["text"])
    starts = words.window_starts(window)
    anchors = reduce_sliding_windows(
        reduce_sliding_windows(words.hashes(), anchor_words),
        window - anchor_words + 1,
        np.minimum,
    )[starts]
    row_idx = words.owners[starts]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (row_idx[1:] != row_idx[:-1])
    first = np.flatnonzero(is_boundary[:-1])
    last = np.flatnonzero(is_boundary[1:])
    row_offsets = words.bounds[row_idx[first]]
    columns = {
        name: passages[name].take(row_idx[first]) for name in ("doc_id", "passage")
    }
    span = {
        "start": np.int32(starts[first] - row_offsets),
        "end": np.int32(starts[last] + window - row_offsets),
    }
    return pa.record_batch({**columns, "anchor": anchors[first].view(np.int64), **span})


def _extract_subpassages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand each passage's ``parts`` into separate passages, merging overlapping spans in the same shard."""
    for batch in (
        input_batch[chunk]
        for input_batch in batches
        for chunk in iter_batch_slices(input_batch["text"])
    ):
        row_idx = batch["parts"].value_parent_indices().to_numpy()
        shard, start, end, is_reference = (
            np.asarray(field) for field in batch["parts"].flatten().flatten()
        )
        first = np.flatnonzero(
            np.r_[
                True,
                (row_idx[1:] != row_idx[:-1])
                | (shard[1:] != shard[:-1])
                | (start[1:] > end[:-1]),
            ]
        )
        row_idx, shard, start, end = (
            row_idx[first],
            shard[first],
            start[first],
            np.maximum.reduceat(end, first),
        )
        words = [text.split() for text in batch["text"].to_pylist()]
        doc_id, text_hash, offset = (
            batch[name].to_numpy()[row_idx]
            for name in ("doc_id", "text_hash", "offset")
        )
        yield pa.record_batch(
            {
                "shard": shard,
                "doc_id": doc_id,
                "text_hash": text_hash,
                "offset": offset + start,
                "words": np.int64(end - start),
                "is_reference": np.logical_or.reduceat(is_reference, first),
                "is_streamed": doc_id > shard,
                "text": [
                    b" ".join(words[i][low:high])
                    for i, low, high in zip(row_idx, start, end)
                ],
            }
        )
