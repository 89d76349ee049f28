"""Tests for partitioned and bucketed tables."""

from datetime import datetime

import pytest

from lakesync import Layout, delete_rows, hard_delete_load, hard_delete_sync
from lakesync.operators.hard_delete import init_stage
from tests.support import assert_same_rows, count_shuffles

MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)
BUCKETS = 3


def numbers(spark, start, end, factor):
    return spark.range(start, end, 1, 4).selectExpr("id", f"id * {factor} AS value")


@pytest.fixture
def bucketed(spark, table):
    stage = table("stage")
    stage.replace(
        init_stage(numbers(spark, 0, 100, 1), MONDAY), Layout.bucketed("id", BUCKETS)
    )
    return stage


def test_reads_selected_partitions_with_special_character_values(frame, table):
    rows = [(1, "a"), (2, "a/b=c %20"), (3, None), (4, ""), (5, "{x}")]
    people = table("people")
    people.replace(frame("id int, kind string", *rows), Layout.partitioned("kind"))
    assert_same_rows(table("people").read(), rows)
    assert_same_rows(
        people.read_partitions(["a/b=c %20", "{x}", "absent"]), [rows[1], rows[4]]
    )


def test_sync_with_bucketed_table_shuffles_only_source(spark, bucketed):
    with bucketed.version().layout.joining(spark):
        synced_df, _ = hard_delete_sync(
            numbers(spark, 50, 150, 2), bucketed.read(), "id", TUESDAY
        )
        assert count_shuffles(synced_df) == 1


def test_load_writes_one_file_per_bucket(spark, bucketed, table):
    hard_delete_load(numbers(spark, 50, 150, 2), table("stage"), "id", TUESDAY)
    assert len(bucketed.read().inputFiles()) == BUCKETS
    assert_same_rows(bucketed.read().select("id", "value"), numbers(spark, 50, 150, 2))


def test_append_and_delete_preserve_bucketing(spark, bucketed):
    bucketed.append(
        init_stage(numbers(spark, 100, 120, 1).selectExpr("int(id)", "value"), MONDAY)
    )
    delete_rows(bucketed, "id = 0")
    report = hard_delete_load(numbers(spark, 1, 120, 1), bucketed, "id", TUESDAY)
    assert (report.inserted, report.updated, report.deleted, report.unchanged) == (
        0,
        0,
        0,
        119,
    )


def test_bucketing_does_not_leak_session_config_or_catalog_tables(spark, bucketed):
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    bucketed.overwrite(bucketed.read())
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
    assert spark.catalog.listTables(pattern="lakesync*") == []


def test_bucketed_layout_requires_at_least_one_bucket():
    with pytest.raises(ValueError, match="at least one"):
        Layout.bucketed("id", 0)
