"""Streaming ingestion of a landing directory with line-level deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from lakesync.operators.joins import union_all
from lakesync.operators.keys import earliest_by_key
from lakesync.operators.landing import FILE_NAME, LANDED_TIME, LINE_ID, RAW_LINE
from lakesync.sources.scratch import ScratchDirectory
from lakesync.sources.storage import observe_metrics, read_parquet
from lakesync.sources.table import Table
from lakesync.sources.versions import Version
from lakesync.streaming.base import LAST_BATCH, TableStream, is_batch_applied
from lakesync.streaming.state import add_counts_idempotently

LINE_HASH = "line_hash"

_RAW_COLUMNS = (LINE_HASH, RAW_LINE, LINE_ID, FILE_NAME)
# Lines are matched on exact text. The hash comes first only because it is much cheaper to sort and broadcast.
_LINE_KEY = [LINE_HASH, RAW_LINE]

_COUNTS = ("line_count", "empty_lines", "new_lines", "repeated_lines")
_EXTRA_LEDGER_ASSIGNMENTS = {
    LANDED_TIME: f"least(source.{LANDED_TIME}, target.{LANDED_TIME})",
    "nothing_new": "source.new_lines + target.new_lines = 0",
}


class LandingStream(TableStream):
    """Deduplicates non-empty lines into a raw table, keeping the occurrence with the lowest ``line_id``.

    The ledger tracks total, empty and new line counts per file, which exposes duplicate file
    deliveries. If a duplicate with a lower ID arrives late, the line is reattributed to its file.
    """

    def __init__(self, raw_table: Table, ledger: Table):
        super().__init__(raw_table)
        self.ledger = ledger

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(LINE_HASH, xxhash64(RAW_LINE)).select(
            *_RAW_COLUMNS, LANDED_TIME
        )

    def declare(self, empty_df: DataFrame) -> None:
        self.table.create(empty_df.select(*_RAW_COLUMNS).schema)
        self.ledger.create(_aggregate_by_file(_build_ledger_entries(empty_df)).schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        base = self.table.version()
        if is_batch_applied(base, batch_id):
            return
        with ScratchDirectory(self.table.spark) as scratch:
            upserts_df, metrics = observe_metrics(
                self._credits(batch, base, scratch), {"moved": count("_held_id")}
            )
            new_paths = self.table.write_files(upserts_df)
        upserts_df = read_parquet(self.table.spark, new_paths, upserts_df.schema)
        reattributed_df = upserts_df.filter("_held_id IS NOT NULL")
        ledger_entries = [
            _build_ledger_entries(batch),
            upserts_df.selectExpr(FILE_NAME, "1L AS new_lines"),
            reattributed_df.selectExpr(
                f"_held_file AS {FILE_NAME}", "-1L AS new_lines"
            ),
        ]
        # Commit the raw table last so that a replayed batch computes the same attribution.
        add_counts_idempotently(
            self.ledger,
            _aggregate_by_file(union_all(ledger_entries)),
            FILE_NAME,
            _COUNTS,
            batch_id,
            _EXTRA_LEDGER_ASSIGNMENTS,
        )
        retained = (
            self._without(base, reattributed_df) if metrics.get["moved"] else base
        )
        self.table.commit(
            retained.successor(
                "ingest", {LAST_BATCH: batch_id}, paths=[*retained.paths, *new_paths]
            )
        )

    def read(self) -> DataFrame:
        """Return the ledger, including each file's ``repeated_lines`` count and ``nothing_new`` flag."""
        return self.ledger.read()

    def _credits(
        self, batch: DataFrame, base: Version, scratch: ScratchDirectory
    ) -> DataFrame:
        """Return the lines to upsert into the raw table, each with the ID and file of the row it replaces, if any."""
        deduplicated_df = earliest_by_key(
            batch.filter(f"{RAW_LINE} != ''").select(*_RAW_COLUMNS),
            _LINE_KEY,
            [LINE_ID],
        )
        raw_df = self.table.scan(base)
        if base.paths:
            # Scan only the raw table's hash column, then read the text from files with a matching hash.
            deduplicated_df = scratch.save(deduplicated_df).rows
            hashes_df = scratch.save(deduplicated_df.select(LINE_HASH)).rows
            hash_matches_df = self.table.scan_with_files(base).join(
                hashes_df, LINE_HASH, "left_semi"
            )
            candidate_files = self.table.files_holding(base, hash_matches_df)
            raw_df = self.table.scan_files(base, candidate_files).join(
                hashes_df, LINE_HASH, "left_semi"
            )
        existing_df = raw_df.toDF(*_LINE_KEY, "_held_id", "_held_file")
        return deduplicated_df.join(existing_df, _LINE_KEY, "left").filter(
            f"_held_id IS NULL OR {LINE_ID} < _held_id"
        )

    def _without(self, base: Version, reattributed_df: DataFrame) -> Version:
        replaced_ids_df = reattributed_df.selectExpr(f"_held_id AS {LINE_ID}")
        affected_files = self.table.files_holding(
            base,
            self.table.scan_with_files(base).join(
                replaced_ids_df, LINE_ID, "left_semi"
            ),
        )
        retained_df = self.table.scan_files(base, affected_files).join(
            replaced_ids_df, LINE_ID, "left_anti"
        )
        return self.table.rewrite_files(base, affected_files, retained_df)


def _build_ledger_entries(lines_df: DataFrame) -> DataFrame:
    return lines_df.selectExpr(
        FILE_NAME,
        LANDED_TIME,
        "1L AS line_count",
        f"bigint({RAW_LINE} = '') AS empty_lines",
        "0L AS new_lines",
    )


def _aggregate_by_file(entries_df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("line_count", "empty_lines", "new_lines")
    )
    totals_df = (
        entries_df.fillna(0)
        .groupBy(FILE_NAME)
        .agg(F.min(LANDED_TIME).alias(LANDED_TIME), *sum_exprs)
    )
    duplicate_count_expr = "line_count - empty_lines - new_lines AS repeated_lines"
    return totals_df.selectExpr(
        "*", duplicate_count_expr, "new_lines = 0 AS nothing_new"
    )
