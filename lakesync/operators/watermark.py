"""Incremental loading by modification time: compute watermarks, filter rows and detect missed changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from lakesync.functions.columns import (
    Key,
    column,
    get_fields,
    is_true,
    quote_identifier,
    common_columns,
)
from lakesync.functions.comparison import rows_differ
from lakesync.operators.diff import join_on_key
from lakesync.operators.joins import (
    SOURCE,
    TARGET,
    in_source,
    in_target,
    coalesce_join_key,
)


def high_water_mark(
    df: DataFrame, time_col: str, after: str | None = None
) -> str | None:
    """Return the maximum of ``time_col`` as a string that can be persisted.

    If a previous watermark is passed as ``after``, read only later rows and return it if there are none.
    """
    if after is not None:
        df = df.filter(column(time_col) > _cast_watermark(after, df, time_col))
    return df.agg(F.max(quote_identifier(time_col)).cast("string")).first()[0] or after


def filter_between_watermarks(
    df: DataFrame, time_col: str, old_watermark: str | None, new_watermark: str | None
) -> DataFrame:
    """Return rows in ``(old_watermark, new_watermark]``, including null timestamps if there is no old watermark.

    The predicate compares against literals, so it can be pushed down to the source files or database.
    """
    within_upper_bound = column(time_col) <= _cast_watermark(
        new_watermark, df, time_col
    )
    if old_watermark is None:
        return df.filter(within_upper_bound | column(time_col).isNull())
    return df.filter(
        within_upper_bound
        & (column(time_col) > _cast_watermark(old_watermark, df, time_col))
    )


def find_changes_missed_by_watermark(
    source_df: DataFrame, stage_df: DataFrame, key: Key, time_col: str
) -> DataFrame:
    """Return keys that differ between source and stage but would be skipped by a watermark load on ``time_col``.

    ``reason`` is 'deleted', 'no_time', 'late_insert', 'late_update' (the timestamp advanced, but not past
    the watermark) or 'silent_update' (it did not advance). The result includes both sides' timestamps.
    """
    watermark = high_water_mark(stage_df, time_col)
    source_time = column(time_col, SOURCE)
    stage_time = column(time_col, TARGET)
    would_load = (
        in_source()
        if watermark is None
        else is_true(source_time > _cast_watermark(watermark, stage_df, time_col))
    )
    has_changed = rows_differ(
        get_fields(stage_df, common_columns(source_df, stage_df)), SOURCE, TARGET
    )
    reason = (
        when(~in_source(), "deleted")
        .when(source_time.isNull(), "no_time")
        .when(~in_target(), "late_insert")
        .when(stage_time.isNull() | (stage_time < source_time), "late_update")
        .otherwise("silent_update")
    )
    missed_df = join_on_key(source_df, stage_df, key).filter(has_changed & ~would_load)
    timestamps = source_time.alias(f"source_{time_col}"), stage_time.alias(
        f"stage_{time_col}"
    )
    return missed_df.select(
        *coalesce_join_key(key), reason.alias("reason"), *timestamps
    )


def _cast_watermark(watermark: str | None, df: DataFrame, time_col: str) -> Column:
    return lit(watermark).cast(df.schema[time_col].dataType)
