"""Tests that backfilling from an archive matches running a load for each day."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from lakesync import SchemaError, hard_delete_load, soft_delete_load
from lakesync.functions.times import timestamp
from lakesync.operators.extracts import Extracts, check_delete_threshold
from lakesync.plans.backfill import (
    backfill_soft_target,
    backfill_stage,
    store_as_versions,
)
from tests.support import assert_same_rows

SCHEMA = "taken timestamp_ntz, id int, name string"
DAYS = [datetime(2024, 1, day) for day in range(1, 6)]


@pytest.fixture
def archive(frame):
    rng = random.Random(3)
    rows = [
        (day, key, rng.choice([None, "a", "a", "a"]))
        for day in DAYS
        for key in rng.sample(range(60), 40)
    ]
    return frame(SCHEMA, *rows)


def extracts_until(archive, day):
    return Extracts.of(archive.filter(col("taken") <= timestamp(day)), "id", "taken")


def snapshot_on(archive, day):
    return archive.filter(col("taken") == timestamp(day)).drop("taken")


@pytest.mark.parametrize(
    ("backfill", "load", "suffixes"),
    [
        (backfill_stage, hard_delete_load, ["", "_deleted_rows"]),
        (backfill_soft_target, soft_delete_load, [""]),
    ],
)
def test_two_step_backfill_matches_daily_loads(
    archive, table, backfill, load, suffixes
):
    for day in DAYS:
        load(snapshot_on(archive, day), table("daily"), "id", day)
    versions = [
        backfill(extracts_until(archive, day), table("backfilled")).number
        for day in (DAYS[2], DAYS[-1], DAYS[-1])
    ]
    assert versions == [0, 1, 1]
    for suffix in suffixes:
        assert_same_rows(
            table(f"backfilled{suffix}").read(), table(f"daily{suffix}").read()
        )


def test_backfill_rejects_target_with_column_missing_from_archive(archive, table):
    hard_delete_load(
        snapshot_on(archive, DAYS[0]).withColumn("queue", lit("q")),
        table("stage"),
        "id",
        DAYS[0],
    )
    with pytest.raises(SchemaError, match="queue"):
        backfill_stage(extracts_until(archive, DAYS[-1]), table("stage"))


def test_store_as_versions_commits_each_extract_once(archive, table):
    versioned_table = table("versions")
    for day in (DAYS[1], DAYS[-1], DAYS[-1]):
        store_as_versions(extracts_until(archive, day), versioned_table)
    assert [version.commit_time for version in versioned_table.history()] == DAYS
    assert_same_rows(
        versioned_table.read(as_of=datetime(2024, 1, 3, 12)),
        snapshot_on(archive, DAYS[2]),
    )


def test_delete_threshold_compares_against_last_accepted_extract(frame):
    daily_keys = [range(10), range(7), range(3), range(2, 11), range(2, 11)]
    archive = frame(
        SCHEMA,
        *[(day, key, "a") for day, keys in zip(DAYS, daily_keys) for key in keys],
    )
    results = check_delete_threshold(
        Extracts.of(archive, "id", "taken"), max_deleted_share=0.2
    )
    expected = [
        (0, 10, 0, True),
        (10, 0, 3, False),
        (10, 0, 7, False),
        (10, 1, 2, True),
        (9, 0, 0, True),
    ]
    assert [result[1:] for result in results] == expected
