"""Tests for MERGE on DataFrames."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from lakesync import (
    SchemaError,
    cast_like,
    merge,
    when_matched,
    when_not_matched,
    when_not_matched_by_source,
)
from tests.support import assert_same_rows, executed_plan, count_shuffles

STOCK_SCHEMA = "item int, quantity int"


def upsert():
    return [when_matched().update_all(), when_not_matched().insert_all()]


def test_applies_first_matching_clause(frame):
    stock_df = frame(STOCK_SCHEMA, (1, 10), (2, 20), (3, 30), (4, 40), (5, 0))
    deliveries_df = frame(STOCK_SCHEMA, (1, 0), (2, 5), (6, 6), (7, 0))
    clauses = [
        when_matched("source.quantity = 0").delete(),
        when_matched().update({"quantity": "target.quantity + source.quantity"}),
        when_not_matched("source.quantity > 0").insert_all(),
        when_not_matched_by_source("target.quantity = 0").delete(),
        when_not_matched_by_source("target.quantity > 35").update({"quantity": "35"}),
    ]
    assert_same_rows(
        merge(stock_df, deliveries_df, "item", clauses),
        [(2, 25), (3, 30), (4, 35), (6, 6)],
    )


def test_null_condition_is_treated_as_false(frame):
    clauses = [
        when_matched("source.quantity > 0").delete(),
        when_not_matched("source.quantity > 0").insert_all(),
    ]
    assert_same_rows(
        merge(
            frame(STOCK_SCHEMA, (1, 1)),
            frame(STOCK_SCHEMA, (1, None), (2, None)),
            "item",
            clauses,
        ),
        [(1, 1)],
    )


def test_resolves_columns_by_name_and_preserves_target_types(frame):
    target = frame(
        "item bigint, price decimal(5,1), shelf string", (1, Decimal(1), "top")
    )
    source = frame(
        "carrier string, price double, item int", ("van", 2.04, 1), ("van", 3.0, 2)
    )
    merged_df = merge(target, cast_like(source, target), "item", upsert())
    assert merged_df.dtypes == target.dtypes
    assert_same_rows(merged_df, [(1, Decimal(2), "top"), (2, Decimal(3), None)])


def test_insert_leaves_unspecified_columns_null(frame):
    target = frame(f"{STOCK_SCHEMA}, shelf string")
    source = frame(STOCK_SCHEMA, (1, 5))
    assert_same_rows(
        merge(target, source, "item", [when_not_matched().insert({"shelf": "'new'"})]),
        [(1, None, "new")],
    )


def test_supports_composite_keys_and_special_column_names(frame):
    schema = "`order.id` int, `line no` int, `select` string"
    target = frame(schema, (1, 1, "a"), (1, 2, "b"))
    source = frame(schema, (1, 2, "c"), (2, 1, "d"))
    assert_same_rows(
        merge(target, source, "order.id,line no", upsert()),
        [(1, 1, "a"), (1, 2, "c"), (2, 1, "d")],
    )


def test_deduplicates_identical_source_rows(frame):
    assert_same_rows(
        merge(
            frame(STOCK_SCHEMA),
            frame(STOCK_SCHEMA, (1, None), (1, None)),
            "item",
            upsert(),
        ),
        [(1, None)],
    )


@pytest.mark.parametrize(
    ("rows", "reason"),
    [([(1, 1), (1, None)], "conflicting_key"), ([(None, 1)], "null_key")],
)
def test_fails_on_null_or_conflicting_source_key(frame, rows, reason):
    with pytest.raises(PySparkException, match=reason):
        merge(
            frame(STOCK_SCHEMA, (1, 1)), frame(STOCK_SCHEMA, *rows), "item", upsert()
        ).count()


def test_rejects_unknown_columns(frame):
    with pytest.raises(SchemaError):
        merge(frame(STOCK_SCHEMA), frame(STOCK_SCHEMA), "absent", upsert())
    with pytest.raises(SchemaError):
        merge(
            frame(STOCK_SCHEMA),
            frame(STOCK_SCHEMA),
            "item",
            [when_matched().update({"absent": "1"})],
        )


def test_merge_uses_one_join_with_one_shuffle_per_side(spark):
    target, source = (
        spark.range(start, start + 50).selectExpr("id", "string(id) AS name")
        for start in (0, 25)
    )
    merged_df = merge(
        target, source, "id", [*upsert(), when_not_matched_by_source().delete()]
    )
    assert executed_plan(merged_df).count("Join") == 1
    assert count_shuffles(merged_df) == 2
