"""Substring deduplication: remove long passages that already occur in an earlier document.

A suffix automaton is built for each reference shard (see :mod:`lakesync.llm.passage_shards`). Query passages are
streamed through it to compute matching statistics, and maximal spans that reach the length threshold are removed.

The most heavily queried automata are broadcast, up to a fixed number of words, so their query passages are
matched without a shuffle. This handles skew from text shared by many documents. The full reference set grows with
the corpus, so beyond that limit passages are shuffled to the task that builds their shard's automaton.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    isnotnull,
    lit,
    sort_array,
)

from lakesync.llm.arrays import WHITESPACE, WordBatch, iter_batch_slices
from lakesync.llm.documents import (
    join_by_row_key,
    private_name,
    row_key,
    text_column,
    with_text_metrics,
)
from lakesync.llm.passage_shards import shard_passages
from lakesync.llm.suffix_automaton import SuffixAutomaton
from lakesync.operators.skew import find_hot_keys
from lakesync.sources.scratch import ScratchDirectory, materialize

_MATCHES_SCHEMA = "doc_id long, text_hash long, start long, end long"
_MATCHES_PER_BATCH = 10_000


def dedup_substrings(
    docs: DataFrame,
    min_words: int = 50,
    max_shard_words: int = 250_000,
    max_broadcast_words: int = 100_000,
) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_words`` words that also occurs under a lower ``doc_id``.

    Adds ``removed_spans`` (``start`` and ``end`` as word offsets into the input), ``n_words`` (before removal) and
    ``n_removed``. Matches are computed on the original text. Whitespace following a removed word is also removed;
    all other whitespace is preserved. Repeats within a document, or across rows that share an id, are kept.

    Null text becomes an empty string. Rows with a null id are neither deduplicated nor used as references. Texts
    may be of any length. Empty input gives empty output, and existing columns with the output names are
    overwritten. ``max_shard_words`` and ``max_broadcast_words`` do not affect the result.
    """
    texts = docs.select(*row_key(docs), text_column(docs).alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        references, queries, shard_sizes = shard_passages(
            texts, min_words, max_shard_words, scratch
        )
        shards = _select_broadcast_shards(
            queries, shard_sizes, max_broadcast_words, min_words
        )
        is_broadcast = expr(
            f"shard IN ({', '.join(f'{shard}L' for shard in shards)})"
            if shards
            else "false"
        )
        broadcast_matches = _match_by_broadcast(
            references.filter(is_broadcast), queries.filter(is_broadcast), min_words
        )
        shuffle_matches = _match_by_shuffle(
            references.filter(~is_broadcast), queries.filter(~is_broadcast), min_words
        )
        spans = sort_array(collect_set(array("start", "end"))).alias("spans")
        matches = materialize(
            broadcast_matches.union(shuffle_matches)
            .groupBy("doc_id", "text_hash")
            .agg(spans)
        )

    spans_col = private_name("spans")
    schema = "text string, removed_spans array<struct<start: long, end: long>>, n_words long, n_removed long"
    return with_text_metrics(
        join_by_row_key(docs, matches, spans_col), _remove_spans, schema, col(spans_col)
    ).drop(spans_col)


def _select_broadcast_shards(
    queries: DataFrame, shard_sizes: DataFrame, max_words: int, min_words: int
) -> list[int]:
    """Select the shards with the most query words per reference word, up to ``max_words`` reference words in total."""
    query_volume = queries.groupBy("shard").agg(F.sum("words").alias("demand"))
    ranked_shards = query_volume.join(
        shard_sizes.filter(col("words") <= max_words), "shard"
    ).orderBy(expr("-demand / words"), "shard")
    top_shards = ranked_shards.select("shard", "words").take(max_words // min_words)
    return [
        row.shard
        for row, total in zip(top_shards, accumulate(row.words for row in top_shards))
        if total <= max_words
    ]


def _match_by_broadcast(
    references: DataFrame, queries: DataFrame, min_words: int
) -> DataFrame:
    """Match ``queries`` against broadcast automata, built on the executors from the size-bounded ``references``."""

    def build_automaton(shard: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton()
        for passage in _rows(shard.sort_by("doc_id").to_batches()):
            automaton.add(passage["text"].split(), passage["doc_id"])
        return pa.table(
            {"shard": shard["shard"][:1], "tables": [pickle.dumps(automaton.tables)]}
        )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        automata = {}
        for passage in _rows(batches):
            if (shard := passage["shard"]) not in automata:
                automata[shard] = SuffixAutomaton(
                    pickle.loads(broadcast_tables.value[shard])
                )
            yield from _iter_matches(automata[shard], passage, min_words)

    serialized_tables = (
        references.groupBy("shard")
        .applyInArrow(build_automaton, "shard long, tables binary")
        .collect()
    )
    broadcast_tables = queries.sparkSession.sparkContext.broadcast(
        dict(serialized_tables)
    )
    return queries.mapInArrow(_with_batched_output(match_partition), _MATCHES_SCHEMA)


def _match_by_shuffle(
    references: DataFrame, queries: DataFrame, min_words: int
) -> DataFrame:
    """Match ``queries`` by partitioning on shard and sorting each shard's references before its queries.

    Hot shards are salted, so their automata are built by several tasks.
    """

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        automaton, current_key = SuffixAutomaton(), None
        for passage in _rows(batches):
            if current_key != (current_key := (passage["shard"], passage["salt"])):
                automaton = SuffixAutomaton()
            if passage["offset"] is None:
                automaton.add(passage["text"].split(), passage["doc_id"])
            else:
                yield from _iter_matches(automaton, passage, min_words)

    if hot_keys := find_hot_keys(queries, "shard"):
        references, queries = hot_keys.repeat(references, "salt"), hot_keys.divide(
            queries, "salt"
        )
    else:
        references, queries = (
            df.withColumn("salt", lit(0)) for df in (references, queries)
        )
    passages = references.unionByName(queries, allowMissingColumns=True).repartition(
        "shard", "salt"
    )
    sorted_passages = passages.sortWithinPartitions(
        "shard", "salt", isnotnull("offset"), "doc_id"
    )
    return sorted_passages.mapInArrow(
        _with_batched_output(match_partition), _MATCHES_SCHEMA
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
        for row in batch[row_slice].to_pylist()
    )


def _iter_matches(
    automaton: SuffixAutomaton, passage: dict, min_words: int
) -> Iterator[tuple[int, int, int, int]]:
    for start, end in automaton.matched_spans(
        passage["text"].split(), passage["doc_id"], min_words
    ):
        yield passage["doc_id"], passage["text_hash"], passage[
            "offset"
        ] + start, passage["offset"] + end


def _with_batched_output(
    match_partition: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
) -> Callable:
    def iter_match_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matches = match_partition(batches)
        while match_rows := list(islice(matches, _MATCHES_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*match_rows))),
                names=["doc_id", "text_hash", "start", "end"],
            )

    return iter_match_batches


def _remove_spans(texts: pa.Array, matches: pa.Array) -> dict:
    output_texts = texts.to_pylist()
    removed_spans = [_merge_spans(spans or ()) for spans in matches.to_pylist()]
    for row, spans in enumerate(removed_spans):
        if spans:
            body = output_texts[row].lstrip(WHITESPACE)
            words = re.findall(f"[^{WHITESPACE}]+[{WHITESPACE}]*", body)
            for start, end in reversed(spans):
                del words[start:end]
            output_texts[row] = output_texts[row].removesuffix(body) + "".join(words)
    n_removed = [sum(end - start for start, end in spans) for spans in removed_spans]
    return {
        "text": output_texts,
        "removed_spans": removed_spans,
        "n_words": WordBatch(texts).counts,
        "n_removed": n_removed,
    }


def _merge_spans(spans: Iterable[list[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged
