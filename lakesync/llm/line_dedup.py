"""Incremental cross-document line deduplication using only DataFrame operations.

An LSM-style index maps the hash of every line seen so far to the document that owns it. Each sorted run is
Parquet data, bucketed and sorted by hash. A new batch shuffles only its own hashes, anti-joins them against each
run with a sort-merge join, and writes the unmatched hashes as a level-0 run. When a level reaches ``fanout`` runs,
they are compacted into one run at the next level, so the run count is logarithmic in the number of batches.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from lakesync.llm.arrays import WHITESPACE
from lakesync.llm.documents import join_by_row_key, private_name, row_key, text_column
from lakesync.sources.layout import Layout
from lakesync.sources.scratch import ScratchDirectory, materialize
from lakesync.sources.table import Table
from lakesync.sources.versions import Version

# Lines shorter than this after normalization, such as closing braces and headings, are never removed.
MIN_KEY_LENGTH = 10

# Use two 64-bit hashes: a single hash would collide thousands of times across a trillion lines.
_HASH_COLUMNS = ["hash_a", "hash_b"]

# Version metadata key that stores the compaction level of each path in the index.
_LEVELS = "levels"


class LineIndex:
    """Index from line hash to owning document, stored in ``table``. Each append or compaction commits a version."""

    def __init__(self, table: Table, buckets: int | None = None, fanout: int = 4):
        if fanout < 2:
            raise ValueError("a compaction needs at least two runs")
        buckets = buckets or int(table.spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = table.create(
            "hash_a long, hash_b long, doc_id long",
            Layout.bucketed(_HASH_COLUMNS, buckets),
        )
        self.fanout = fanout

    def levels(self) -> list[int]:
        """Return the compaction level of each run, oldest first."""
        return self.table.head().marks.get(_LEVELS, [])

    def dedup_batch(
        self, docs: DataFrame, min_length: int = MIN_KEY_LENGTH
    ) -> DataFrame:
        """Index a batch of documents and deduplicate it as in :func:`dedup_lines`. Earlier batches take precedence.

        This is idempotent: retrying a batch after a failure gives the same result and does not change line ownership.
        """
        with ScratchDirectory(docs.sparkSession) as scratch:
            lines = scratch.save(hash_lines(docs, min_length)).rows
            self.add(lines)
            with self.table.head().layout.joining(docs.sparkSession):
                owners = scratch.save(self.owners_of(lines)).rows
            return _remove_lines(docs, _find_duplicate_positions(lines, owners))

    def add(self, lines: DataFrame) -> None:
        """Insert unseen hashes from :func:`hash_lines`, each with its lowest ``doc_id``, then compact the index."""
        head = self.table.head()
        with head.layout.joining(self.table.spark):
            new_hashes = lines.groupBy(*_HASH_COLUMNS).agg(
                F.min("doc_id").alias("doc_id")
            )
            for run in self._runs(head):
                new_hashes = new_hashes.join(
                    run.hint("merge"), _HASH_COLUMNS, "left_anti"
                )
            self.table.publish(
                head,
                "add run",
                new_hashes,
                kept=head.paths,
                marks={_LEVELS: [*self.levels(), 0]},
                gather=False,
            )
        self.compact()

    def compact(self) -> None:
        """Merge the runs of each full level into one. Runs share the same bucketing, so no shuffle is needed."""
        while (levels := self.levels()) and levels.count(levels[-1]) >= self.fanout:
            head = self.table.head()
            start = levels.index(levels[-1])
            merged = head.layout.read(self.table.spark, head.paths[start:], head.schema)
            compacted = merged.groupBy(*_HASH_COLUMNS).agg(
                F.min("doc_id").alias("doc_id")
            )
            metadata = {_LEVELS: [*levels[:start], levels[-1] + 1]}
            self.table.publish(
                head,
                "compact runs",
                compacted,
                kept=head.paths[:start],
                marks=metadata,
                gather=False,
            )

    def owners(self) -> DataFrame:
        """Return every hash in the index with the ``doc_id`` that owns it."""
        head = self.table.head()
        return reduce(
            DataFrame.union, (self.table.scan(head, [path]) for path in head.paths)
        )

    def owners_of(self, lines: DataFrame) -> DataFrame:
        """Look up the :meth:`owners` of already indexed ``lines``. Only their hashes are shuffled, never the runs."""
        hashes = lines.select(*_HASH_COLUMNS).distinct().hint("merge")
        return reduce(
            DataFrame.union,
            (
                run.join(hashes, _HASH_COLUMNS, "left_semi")
                for run in self._runs(self.table.head())
            ),
        )

    def _runs(self, head: Version) -> list[DataFrame]:
        return [
            head.layout.read(self.table.spark, [path], head.schema)
            for path in head.paths
        ]


def dedup_lines(
    docs: DataFrame, batches: int = 4, fanout: int = 3, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Remove lines from ``text`` whose normalized form appears in a document with a lower ``doc_id``.

    Adds ``n_lines`` (the original line count) and ``n_dropped``. Documents are loaded into a new :class:`LineIndex`
    in ``batches`` ascending id ranges; the result does not depend on the number of batches.

    A document keeps every copy of a line it owns. Null or empty text counts as one empty line. Rows with the same
    id share ownership, and rows with a null id are neither indexed nor deduplicated. Text length is unlimited.
    Empty input gives empty output, and existing columns with the same names as the output columns are overwritten.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        quantiles = [i / batches for i in range(1, batches + 1)]
        lines, metrics = scratch.save(
            hash_lines(docs, min_length),
            ends=percentile_approx("doc_id", quantiles, 100),
        )
        boundaries = sorted(set((metrics["ends"] or [])[:-1]))
        index = LineIndex(
            Table(docs.sparkSession, f"{scratch.location}/index"), fanout=fanout
        )
        remaining = lines
        for boundary in boundaries:
            index.add(remaining.filter(col("doc_id") <= boundary))
            remaining = lines.filter(col("doc_id") > boundary)
        index.add(remaining)
        return _remove_lines(docs, _find_duplicate_positions(lines, index.owners()))


def normalize_line(line: Column) -> Column:
    """Trim surrounding whitespace and lowercase ASCII letters only."""
    stripped = btrim(line, lit(WHITESPACE))
    # Fast path: `lower` is several times faster than `translate` and is equivalent on ASCII input.
    is_ascii = octet_length(line) == length(line)
    return when(is_ascii, lower(stripped)).otherwise(
        translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    )


def hash_lines(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return the row key, ``position`` and hashes of each normalized line of at least ``min_length`` code points."""
    lines = docs.select(
        *row_key(docs),
        posexplode(split(text_column(docs), "\n")).alias("position", "line"),
    )
    meets_min_length = length(btrim("line", lit(WHITESPACE))) >= min_length
    keys = lines.filter(isnotnull("doc_id") & meets_min_length).withColumn(
        "key", normalize_line(col("line"))
    )
    return keys.selectExpr(
        "doc_id",
        "text_hash",
        "position",
        "xxhash64(key) AS hash_a",
        "xxhash64(1, key) AS hash_b",
    )


def _find_duplicate_positions(lines: DataFrame, owners: DataFrame) -> DataFrame:
    """Return, per document, the ``positions`` of lines owned by another document."""
    # Including doc_id in the join key avoids skew, even for a line that appears in every document.
    duplicates = lines.join(owners, [*_HASH_COLUMNS, "doc_id"], "left_anti")
    return materialize(
        duplicates.groupBy("doc_id", "text_hash").agg(
            collect_set("position").alias("positions")
        )
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    lines_col = private_name("lines")
    positions_col = private_name("positions")
    joined = join_by_row_key(docs, duplicates, positions_col).withColumn(
        lines_col, split(text_column(docs), "\n")
    )
    dropped = coalesce(positions_col, array())
    retained = transform(
        array_except(sequence(lit(0), size(lines_col) - 1), dropped),
        lambda i: get(lines_col, i),
    )
    output_columns = {
        "text": array_join(retained, "\n"),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": size(dropped).cast("long"),
    }
    return joined.withColumns(output_columns).drop(lines_col, positions_col)
