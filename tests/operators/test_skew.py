"""Tests for joins and window functions on skewed data, where one hot key accounts for a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    count,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from lakesync.operators.skew import (
    SEGMENT_ROWS_SETTING,
    find_hot_keys,
    join_many_to_many,
    join_lookup,
)
from lakesync.operators.timeline import FOLLOWING, PREVIOUS, Timeline
from lakesync.session import session_settings
from tests.support import assert_same_rows

ROWS = 6000


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    settings = {
        SEGMENT_ROWS_SETTING: 50,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def rows(spark):
    return spark.range(0, ROWS, 1, 24).selectExpr(
        "if(id % 3 = 0, 7, id % 500) AS key",
        "id * 7919 % 6007 AS time",
        "if(id % 701 = 0, id, NULL) AS rare",
    )


def largest_partition_fraction(df):
    return (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0] / ROWS
    )


def test_find_hot_keys_flags_only_skewed_key(rows):
    assert_same_rows(
        rows.filter(find_hot_keys(rows, "key").is_hot()).select("key").distinct(),
        [(7,)],
    )
    assert not find_hot_keys(rows, "time")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, rows, how):
    rows = rows.union(rows.selectExpr("bigint(NULL)", "time", "rare"))
    lookup_df = spark.range(300).selectExpr("int(id) AS key", "-id AS found")
    assert_same_rows(
        join_lookup(rows, lookup_df, "key", how), rows.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, rows):
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS found")
    assert largest_partition_fraction(rows.join(lookup_df, "key")) > 1 / 3
    assert (
        largest_partition_fraction(join_lookup(rows, lookup_df, "key", "inner")) < 1 / 7
    )


def test_lookup_join_distributes_hot_key_from_single_input_partition(spark, rows):
    assert (
        largest_partition_fraction(
            join_lookup(rows.coalesce(1), spark.range(500).toDF("key"), "key", "inner")
        )
        < 1 / 7
    )


def test_many_to_many_join_handles_hot_keys_on_both_sides(spark, rows):
    right_df = spark.range(900).selectExpr(
        "if(id < 300, 8, if(id < 400, 7, id % 500)) AS key", "id"
    )
    aggs = count("*"), bit_xor(xxhash64("time", "id"))
    assert_same_rows(
        join_many_to_many(rows, right_df, "key").agg(*aggs),
        rows.join(right_df, "key").agg(*aggs),
    )
    assert (
        largest_partition_fraction(
            join_many_to_many(spark.range(500).toDF("key"), rows, "key")
        )
        < 1 / 7
    )


def test_timeline_matches_native_window_functions(rows):
    timeline = Timeline(rows, "key", ["time"])
    window = Window.partitionBy("key").orderBy("time")
    value = struct("time")
    assert timeline.cut_count > 20
    assert_same_rows(
        timeline.with_neighbours(rows, value, value).select(
            "time", PREVIOUS, FOLLOWING
        ),
        rows.select("time", lag(value).over(window), lead(value).over(window)),
    )
    assert_same_rows(
        timeline.with_latest(rows, "rare").select("time", "rare"),
        rows.select("time", last("rare", ignorenulls=True).over(window)),
    )
    assert_same_rows(
        timeline.with_number(rows, "number").select("time", "number"),
        rows.select("time", row_number().over(window)),
    )


def test_timeline_skips_segments_emptied_by_filter(rows):
    filtered_df = rows.filter("rare IS NOT NULL")
    value = struct("time")
    assert_same_rows(
        Timeline(rows, "key", ["time"])
        .with_neighbours(filtered_df, previous=value)
        .select("time", PREVIOUS),
        filtered_df.select(
            "time", lag(value).over(Window.partitionBy("key").orderBy("time"))
        ),
    )


def test_timeline_distributes_hot_key_across_partitions(rows):
    assert (
        largest_partition_fraction(
            Timeline(rows, "key", ["time"])
            .with_number(rows, "number")
            .filter("number > 0")
        )
        < 1 / 7
    )
