"""Tests for incremental loads using a modification-time watermark."""

from datetime import datetime

import pytest

from lakesync.operators.hard_delete import init_stage
from lakesync.operators.watermark import filter_between_watermarks
from lakesync.plans.incremental import HIGH_WATER_MARK, watermark_load
from tests.support import Outage, assert_same_rows, executed_plan, outage_at_commit

SCHEMA = "id int, name string, edited timestamp_ntz"
FIRST, SECOND, THIRD = (
    datetime(2024, 1, 1, 0, 0, 0, microsecond) for microsecond in (1, 2, 3)
)
RUN_TIME = datetime(2024, 2, 1)


@pytest.fixture
def stage(frame, table):
    table("stage").replace(
        init_stage(frame(SCHEMA, (1, "a", FIRST), (2, "b", FIRST)), RUN_TIME)
    )
    return table("stage")


def test_loads_only_rows_after_stored_watermark(frame, stage):
    source = frame(SCHEMA, (1, "silent", FIRST), (2, "c", SECOND), (3, "no time", None))
    watermark_load(source, stage, "id", "edited", RUN_TIME)
    assert stage.version().marks[HIGH_WATER_MARK] == str(SECOND)
    watermark_load(
        frame(SCHEMA, (2, "silent", SECOND), (4, "d", THIRD)),
        stage,
        "id",
        "edited",
        RUN_TIME,
    )
    watermark_load(frame(SCHEMA), stage, "id", "edited", RUN_TIME)
    assert stage.version().marks[HIGH_WATER_MARK] == str(THIRD)
    assert_same_rows(stage.read().select("id", "name"), [(1, "a"), (2, "c"), (4, "d")])


def test_loads_all_rows_without_watermark(frame, stage):
    stage.overwrite(frame(SCHEMA))
    watermark_load(
        frame(SCHEMA, (1, "a", None), (2, "b", FIRST)), stage, "id", "edited", RUN_TIME
    )
    assert stage.read().count() == 2


def test_watermark_stays_consistent_with_data_after_failure_or_restore(frame, stage):
    source = frame(SCHEMA, (3, "c", SECOND))
    with outage_at_commit(0), pytest.raises(Outage):
        watermark_load(source, stage, "id", "edited", RUN_TIME)
    watermark_load(source, stage, "id", "edited", RUN_TIME)
    stage.restore(0)
    watermark_load(source, stage, "id", "edited", RUN_TIME)
    assert stage.read(1).count() == stage.read().count() == 3


def test_watermark_filter_is_pushed_down(stage):
    plan = executed_plan(
        filter_between_watermarks(stage.read(), "edited", "2023-01-01", "2025-01-01")
    )
    assert "GreaterThan(edited" in plan.partition("PushedFilters")[2]
