"""Tests for small-file compaction."""

import pytest
from lakesync.plans.maintenance import compact
from tests.support import assert_same_rows


def test_compaction_merges_all_small_writes_except_latest(frame, table):
    log_table = table("log")
    for row_id in range(4):
        latest_path = log_table.append(frame("id int", (row_id,))).paths[-1]
    assert compact(log_table).paths[1:] == [latest_path]
    assert compact(log_table).number == 4
    assert_same_rows(log_table.read(), [(0,), (1,), (2,), (3,)])
