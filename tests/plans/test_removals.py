"""Tests for tombstone purges, cascading deletes and undeletes on versioned tables."""

from datetime import datetime

import pytest

from lakesync import hard_delete_load
from lakesync.operators.hard_delete import init_stage
from lakesync.plans.removals import (
    cascade_deletions,
    drop_retried_deletions,
    purge_tombstones,
    undelete,
)
from tests.support import Outage, assert_same_rows, outage_at_commit

THEN = datetime(2024, 1, 1)
NOW = datetime(2024, 1, 2)
LATER = datetime(2024, 1, 3)


def test_purge_archives_each_row_once_across_retries(frame, table):
    rows = [(1, THEN, True), (2, NOW, True), (3, THEN, False)]
    target = table("target")
    archive = table("archive")
    target.replace(
        frame("id int, updated_time timestamp_ntz, is_deleted boolean", *rows)
    )
    with outage_at_commit(1), pytest.raises(Outage):
        purge_tombstones(target, archive, before=NOW)
    for _ in range(2):
        purge_tombstones(target, archive, before=NOW)
        assert_same_rows(archive.read(), rows[:1])
        assert_same_rows(target.read(), rows[1:])


def test_cascade_retry_archives_each_row_once_with_original_run_time(frame, table):
    stage, lines = table("stage"), table("lines")
    stage.replace(
        init_stage(
            frame("id int, parent int", (1, None), (2, 1), (3, 2), (4, None)), THEN
        )
    )
    lines.replace(init_stage(frame("id int, line int", (3, 1), (3, 2), (4, 1)), THEN))
    source = frame("id int", (2,), (3,), (4,))
    with outage_at_commit(1), pytest.raises(Outage):
        cascade_deletions(source, stage, "id", "parent", [lines], NOW)
    with outage_at_commit(3), pytest.raises(Outage):
        cascade_deletions(source, stage, "id", "parent", [lines], LATER)

    deleted_df = cascade_deletions(source, stage, "id", "parent", [lines], LATER)
    assert_same_rows(deleted_df, [(1, 1, 0), (2, 1, 1), (3, 1, 2)])
    for name, deleted_rows in {
        "stage": [(1, None), (2, 1), (3, 2)],
        "lines": [(3, 1), (3, 2)],
    }.items():
        assert_same_rows(table(name).read().select("id"), [(4,)])
        assert_same_rows(
            table(f"{name}_deleted_rows").read(),
            [(*row, 1, THEN, NOW) for row in deleted_rows],
        )


def test_undelete_restores_rows_idempotently(frame, table):
    stage = table("stage")
    hard_delete_load(frame("id int, name string", (1, "a")), stage, "id", THEN)
    hard_delete_load(frame("id int, name string"), stage, "id", NOW)
    for _ in range(2):
        undelete(
            stage, table("stage_deleted_rows").read(), "id", since=NOW, run_time=LATER
        )
        assert_same_rows(stage.read(), [(1, "a", 0, THEN, LATER)])


def test_history_deduplication_keeps_schema_and_earliest_record(frame, table):
    history = table("history")
    schema = "id int, row_inserted_time timestamp_ntz, row_updated_time timestamp_ntz"
    history.replace(frame(schema, (1, THEN, LATER), (1, THEN, NOW), (1, THEN, NOW)))
    assert_same_rows(drop_retried_deletions(history, "id"), [(1, THEN, NOW, 2)])
    assert_same_rows(history.read(), [(1, THEN, NOW)])
    assert_same_rows(drop_retried_deletions(history, "id"), [(1, THEN, NOW, 0)])
