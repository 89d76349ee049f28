"""Check approximate aggregates and checksums against exact results computed by DuckDB."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from lakesync.jobs.claims.reports import key_range_comparison
from lakesync.jobs.extracts.archive import approx_snapshot_overlap
from lakesync.jobs.feed.statistics import (
    approx_changed_customers,
    approx_feed_lag,
    approx_hot_keys,
)
from lakesync.jobs.quality.profiles import approx_column_profile
from lakesync.operators.sketches import (
    profile_columns,
    estimate_extract_overlaps,
    hot_keys,
)
from tests.support import assert_same_rows, run_sql


def query_exact_values(data_dir, sql):
    return {key: values for key, *values in run_sql(data_dir, sql)[1]}


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_changed_customers(spark, data_dir):
    ids_by_day = query_exact_values(
        data_dir,
        "SELECT commit_time::DATE, list(customer_id) FROM customer_feed WHERE customer_id IS NOT NULL GROUP BY 1",
    )
    expected = {}
    for day, [ids] in ids_by_day.items():
        week_ids = {
            key
            for other, [keys] in ids_by_day.items()
            if 0 <= (day - other).days < 7
            for key in keys
        }
        expected[day] = (len(ids), about(len(set(ids))), about(len(week_ids)))
    assert {
        row[0]: row[1:] for row in approx_changed_customers(spark, data_dir).collect()
    } == expected


def test_feed_lag(spark, data_dir):
    lags_by_day = query_exact_values(
        data_dir,
        """SELECT commit_time::DATE, list_sort(list(floor((epoch_us(arrived_time) - epoch_us(commit_time)) / 1000)))
           FROM (SELECT DISTINCT * FROM customer_feed) GROUP BY 1""",
    )
    estimates = approx_feed_lag(spark, data_dir).collect()
    assert sorted(row.commit_date for row in estimates) == sorted(lags_by_day)
    for day, count, *quantiles, max_lag in estimates:
        [lags] = lags_by_day[day]
        assert (count, max_lag) == (len(lags), lags[-1])
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert lag in lags
            assert bisect_right(lags, lag) >= (probability - 0.005) * count
            assert bisect_left(lags, lag) <= (probability + 0.005) * count


def test_hot_keys(spark, data_dir):
    counts = query_exact_values(
        data_dir,
        "SELECT customer_id, count(*) FROM customer_feed WHERE customer_id IS NOT NULL GROUP BY 1",
    )
    total = sum(count for [count] in counts.values())
    actual = approx_hot_keys(spark, data_dir).collect()
    assert {key for key, [count] in counts.items() if count >= total / 100} <= {
        row.customer_id for row in actual
    }
    for key, estimate, total_rows in actual:
        assert counts[key][0] >= total / 200
        assert (estimate, total_rows) == (
            pytest.approx(counts[key][0], abs=total / 200),
            total,
        )


def test_snapshot_overlap(spark, data_dir):
    rows = {}
    for snapshot_time, *row in run_sql(data_dir, "SELECT * FROM customer_snapshots")[1]:
        rows.setdefault(snapshot_time, set()).update(
            [] if row[0] is None else [tuple(row)]
        )
    keys = {
        snapshot_time: {row[0] for row in snapshot_rows}
        for snapshot_time, snapshot_rows in rows.items()
    }

    def approx_jaccard(left, right):
        return (
            pytest.approx(len(left & right) / len(left | right), abs=0.05)
            if left | right
            else None
        )

    pairs = combinations(sorted(rows), 2)
    expected = {
        (a, b): (approx_jaccard(keys[a], keys[b]), approx_jaccard(rows[a], rows[b]))
        for a, b in pairs
    }
    assert {
        row[:2]: row[2:] for row in approx_snapshot_overlap(spark, data_dir).collect()
    } == expected


def test_column_profile(spark, data_dir):
    profile = approx_column_profile(spark, data_dir).collect()
    assert len({row[:2] for row in profile}) == len(profile) == 23
    for table, column, *metrics in profile:
        sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        [(row_count, null_count, distinct_count)] = run_sql(data_dir, sql)[1]
        assert metrics == [row_count, null_count, about(distinct_count)]


def test_range_checksums_flag_exactly_the_mismatched_ranges(spark, data_dir):
    columns = "claim_id, customer_id, parent_claim_id, claimant_name, claim_status, loss_date, paid_amount, notes"
    ranges = {}
    for side, table in enumerate(["claims", "claims_stage"]):
        for row in run_sql(data_dir, f"SELECT {columns}, modified_time FROM {table}")[
            1
        ]:
            ranges.setdefault(row[0] // 100, (set(), set()))[side].add(row)
    expected = [
        (range_no, len(a), len(b), not a, not b, a != b)
        for range_no, (a, b) in ranges.items()
    ]
    comparison_df = key_range_comparison(spark, data_dir).selectExpr(
        "range_no",
        "source_rows",
        "stage_rows",
        "source_checksum IS NULL",
        "stage_checksum IS NULL",
        "differs",
    )
    assert_same_rows(comparison_df, expected)


def test_sketches_stay_within_error_bounds_on_large_input(spark):
    df = spark.range(0, 600_000, 1, 12).selectExpr(
        "id",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 WHEN id < 6100 THEN -3 ELSE id END AS key",
    )
    assert {row.key for row in hot_keys(df, "key", 0.01).collect()} == {-1, -3}
    assert profile_columns(df.select("id")).first().distinct_estimate == about(600_000)

    extracts_df = df.selectExpr(
        "id div 300000 AS taken", "id - id div 300000 * 100000 AS key"
    )
    assert estimate_extract_overlaps(
        extracts_df, "key", "taken"
    ).first().key_overlap == pytest.approx(0.2, abs=0.05)
