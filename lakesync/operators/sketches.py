"""Approximate statistics for sizing and planning loads. Tasks shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    row_number,
    spark_partition_id,
    theta_sketch_agg,
    theta_union_agg,
    when,
    xxhash64,
)

from lakesync.functions.columns import (
    Key,
    column,
    get_fields,
    parse_key_columns,
    columns_except,
    quote_identifier,
    quote_identifiers,
    sql_text,
)
from lakesync.functions.comparison import row_hash
from lakesync.functions.times import millis_between
from lakesync.operators.feed import ARRIVED_TIME, CHANGE_ID, COMMIT_TIME
from lakesync.operators.keys import drop_null_keys
from lakesync.sources.inline import create_inline_dataframe

# 2^14 registers or entries: a standard error of about 0.8% for counts and 0.004 for overlaps.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Number of intermediate merge groups, so that no single task has to merge every task's sketch.
_MERGE_GROUPS = 256


def estimate_changed_keys_by_day(
    feed: DataFrame, key: Key, window_days: int
) -> DataFrame:
    """Return ``feed_rows`` and approximate distinct key counts per ``commit_date``.

    ``keys_day`` covers that date; ``keys_trailing`` covers the ``window_days`` calendar days ending on it.
    """
    key_sketch = hll_sketch_agg(
        xxhash64(*quote_identifiers(parse_key_columns(key))), SKETCH_BITS
    )
    grouped = _group_with_partition_salt(
        drop_null_keys(feed, key), expr(f"date({COMMIT_TIME}) AS day")
    )
    daily_sketches = (
        grouped.agg(count("*").alias("feed_rows"), key_sketch.alias("sketch"))
        .groupBy("day")
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    exploded_df = daily_sketches.selectExpr(
        "*", f"explode(sequence(day, date_add(day, {window_days - 1}))) AS commit_date"
    )
    estimates = exploded_df.groupBy("commit_date").agg(
        expr("max(feed_rows) FILTER (WHERE day = commit_date) AS feed_rows"),
        expr(
            "max(hll_sketch_estimate(sketch)) FILTER (WHERE day = commit_date) AS keys_day"
        ),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS keys_trailing"),
    )
    return estimates.filter("feed_rows IS NOT NULL")


def estimate_lag_by_day(feed: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Return ``change_count``, the named lag quantiles and the maximum lag per ``commit_date``.

    Lag is the time in milliseconds from commit to first delivery. Each estimate is an observed lag
    value. Redelivered rows are deduplicated, which costs one shuffle of three numbers per row.
    """
    lag = millis_between(col(COMMIT_TIME), col(ARRIVED_TIME))
    changes = feed.select(
        CHANGE_ID, expr(f"date({COMMIT_TIME}) AS commit_date"), lag.alias("lag")
    )
    daily_stats = (
        changes.distinct()
        .groupBy("commit_date")
        .agg(
            count("*").alias("change_count"),
            percentile_approx("lag", list(quantiles.values()), QUANTILE_ACCURACY).alias(
                "estimates"
            ),
            F.max("lag").alias("max_lag_ms"),
        )
    )
    quantile_exprs = [
        f"estimates[{index}] AS {quote_identifier(name)}"
        for index, name in enumerate(quantiles)
    ]
    return daily_stats.selectExpr(
        "commit_date", "change_count", *quantile_exprs, "max_lag_ms"
    )


def hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find the values of ``key`` that account for at least ``min_share`` of the rows with a non-null key.

    Returns each value with its ``estimated_rows`` and the exact ``total_rows``. There are no false
    negatives, and no value below half of ``min_share`` is returned: the sketches are sized to keep their
    combined error below ``0.25 * min_share``, and the threshold is ``0.75 * min_share``.
    """
    top_k_sql = f"approx_top_k({quote_identifier(key)}, {ceil(10 / min_share)}, {ceil(20 / min_share)})"
    grouped = _group_with_partition_salt(drop_null_keys(df, [key]))
    sketches = grouped.agg(expr(top_k_sql).alias("items"), count("*").alias("counted"))
    # The unpartitioned window is safe because there is only one row per merge group.
    items = sketches.selectExpr(
        "items", "sum(counted) OVER () AS total_rows"
    ).selectExpr("inline(items)", "total_rows")
    estimates = (
        items.groupBy("item")
        .agg(F.sum("count"), F.max("total_rows"))
        .toDF(key, "estimated_rows", "total_rows")
    )
    return estimates.filter(
        col("estimated_rows") >= 0.75 * min_share * col("total_rows")
    )


def estimate_extract_overlaps(
    extracts: DataFrame, key: Key, time_column: str
) -> DataFrame:
    """Estimate the Jaccard similarity of keys and of rows for every pair of extracts.

    Returns ``older_time``, ``newer_time``, ``key_overlap`` and ``row_overlap``. Rows with a null
    key are ignored. The data is scanned once; only the extracts' sketches are compared.
    """
    key = parse_key_columns(key)
    key_not_null = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in quote_identifiers(key))
    )
    hash_exprs = {
        "keys": when(key_not_null, row_hash(get_fields(extracts, key))),
        "rows": when(
            key_not_null,
            row_hash(get_fields(extracts, columns_except(extracts, [time_column]))),
        ),
    }
    sketches = (
        _group_with_partition_salt(extracts, column(time_column).alias("time"))
        .agg(
            *(
                theta_sketch_agg(value, SKETCH_BITS).alias(name)
                for name, value in hash_exprs.items()
            )
        )
        .groupBy("time")
        .agg(*(theta_union_agg(name, SKETCH_BITS).alias(name) for name in hash_exprs))
    )
    # The unpartitioned window is safe because there is only one row per extract.
    numbered_df = sketches.withColumn(
        "number", row_number().over(Window.orderBy("time"))
    )
    newer_df = numbered_df.filter("number > 1").withColumn(
        "number", expr("explode(sequence(1, number - 1))")
    )
    jaccard_template = """try_divide(theta_sketch_estimate(theta_intersection(older.{0}, newer.{0})),
                            theta_sketch_estimate(theta_union(older.{0}, newer.{0}, {1})))"""
    overlaps = (
        numbered_df.alias("older")
        .join(newer_df.alias("newer"), "number")
        .selectExpr(
            "older.time AS older_time",
            "newer.time AS newer_time",
            *(
                f"{jaccard_template.format(name, SKETCH_BITS)} AS {name}"
                for name in hash_exprs
            ),
        )
    )
    return overlaps.selectExpr(
        "older_time",
        "newer_time",
        "if(keys > 1, 1, keys) AS key_overlap",
        "if(rows > 1, 1, rows) AS row_overlap",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the exact ``row_count`` and ``null_count``, and a ``distinct_estimate``, per ``column_name``."""
    hash_exprs = [
        when(isnotnull(quote_identifier(field.name)), row_hash([field]))
        for field in df.schema
    ]
    aliases = [f"_{index}" for index in range(len(hash_exprs))]
    profile_exprs = [
        f"""struct({sql_text(name)} AS column_name, count(*) AS row_count, count({alias}) AS filled,
                   hll_sketch_agg({alias}, {SKETCH_BITS}) AS sketch)"""
        for name, alias in zip(df.columns, aliases)
    ]
    grouped = _group_with_partition_salt(df.select(*hash_exprs).toDF(*aliases))
    partial_profiles = grouped.agg(
        expr(f"array({', '.join(profile_exprs)}) AS profiles")
    ).select(inline("profiles"))
    merged_profiles = partial_profiles.groupBy("column_name").agg(
        expr("sum(row_count) AS row_count"),
        expr("sum(row_count - filled) AS null_count"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"),
    )
    column_names_df = create_inline_dataframe(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    return column_names_df.join(merged_profiles, "column_name", "left").fillna(0)


def _group_with_partition_salt(df: DataFrame, *columns: Column) -> GroupedData:
    """Group ``df`` by ``columns`` and a salt derived from the partition ID."""
    return df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group", *columns
    )
