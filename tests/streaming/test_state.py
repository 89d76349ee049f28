"""Tests for streaming state persisted in tables."""

import pytest

from lakesync import LakesyncError
from lakesync.streaming.base import read_file_stream
from lakesync.streaming.state import DeduplicationLog, add_counts_idempotently
from tests.support import assert_same_rows

SCHEMA = "key int, total bigint"


def test_batch_rewrites_only_files_with_matching_keys(spark, frame, table):
    totals = table("totals")
    totals.replace(
        spark.range(0, 8, 1, 4).selectExpr("int(id) AS key", "100L AS total")
    )
    add_counts_idempotently(totals, frame(SCHEMA, (0, 1), (8, 1)), "key", ["total"], 0)
    assert len(totals.version().removed) == 1
    assert_same_rows(totals.read().filter("total != 100"), [(0, 101), (8, 1)])


def test_skips_replayed_batch_and_detects_lost_checkpoint(frame, table, monkeypatch):
    monkeypatch.setattr("lakesync.streaming.state.COMPACT_EVERY", 4)
    totals = table("totals").create(SCHEMA)
    for batch_id in (0, 1, 2, 3, 3):
        add_counts_idempotently(
            totals, frame(SCHEMA, (batch_id % 3, 1)), "key", ["total"], batch_id
        )
    assert_same_rows(totals.read(), [(0, 2), (1, 1), (2, 1)])
    with pytest.raises(LakesyncError, match="checkpoint"):
        add_counts_idempotently(totals, frame(SCHEMA, (0, 1)), "key", ["total"], 0)


def test_log_deduplicates_by_key_and_is_idempotent_on_replay(frame, table):
    log = DeduplicationLog(table("log"), "id")
    assert log.add(frame("id int", (1,), (1,), (3,)), 0).earlier is None
    for _ in range(2):
        new_df, existing_df = log.add(frame("id int", (2,), (3,)), 1)
        assert_same_rows(new_df, [(2,)])
        assert_same_rows(existing_df, [(1,), (3,)])
    assert log.add(frame("id int"), 2).fresh.isEmpty()


def test_log_compacts_small_files_without_data_loss(frame, table):
    log = DeduplicationLog(table("log"), "id", compact_every=4)
    for batch_id in range(5):
        assert_same_rows(
            log.add(frame("id int", (0,), (batch_id,)), batch_id).fresh, [(batch_id,)]
        )
    assert len(log.table.version().paths) == 3
    assert log.table.read().count() == 5


def test_read_file_stream_rejects_missing_path(spark, tmp_path):
    with pytest.raises(LakesyncError, match="nothing to stream"):
        read_file_stream(spark, str(tmp_path / "misspelt"), spark.range(0).schema)
