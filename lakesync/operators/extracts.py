"""Operators that treat an archive of full extracts as successive versions of one table.

Replaying n extracts one by one would shuffle and write the target n times. These operators compute
the same result in a single pass, using a window over each key's versions. Each extract is first
deduplicated by key, so the size of a window partition is bounded by the number of extracts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from lakesync.errors import SchemaError
from lakesync.functions.columns import (
    Key,
    column,
    get_fields,
    is_true,
    parse_key_columns,
    columns_except,
    quote_identifiers,
    sql_text,
)
from lakesync.functions.comparison import rows_differ
from lakesync.functions.times import timestamp
from lakesync.operators import feed, hard_delete, soft_delete
from lakesync.operators.joins import explode_labels, union_all
from lakesync.operators.keys import latest_by_key, drop_null_keys
from lakesync.operators.skew import find_hot_keys
from lakesync.sources.scratch import ScratchDirectory

VERSION = "_version"

# Sentinel versions for stored rows: live rows directly precede the first extract; tombstones leave a gap.
_LIVE_BEFORE, _GONE_BEFORE = -1, -2


@dataclass(frozen=True)
class Extracts:
    """Full extracts in one DataFrame, identified by ``time_column`` and numbered chronologically from 0.

    Duplicate keys within an extract resolve to the greatest row by ``newest_by``, with the
    other columns as tiebreakers. Rows with a null key are ignored.
    """

    rows: DataFrame
    key: list[str]
    time_column: str
    newest_by: Sequence[str]
    times: list[datetime]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Key,
        time_column: str,
        newest_by: Sequence[str] = (),
    ) -> Extracts:
        """Identify the extracts in ``df``. This collects the distinct extract timestamps to the driver."""
        df = df.withColumn(time_column, column(time_column).cast("timestamp_ntz"))
        df = drop_null_keys(df, [time_column])
        times = sorted(
            row[0] for row in df.select(column(time_column)).distinct().collect()
        )
        return cls(df, parse_key_columns(key), time_column, newest_by, times)

    @property
    def columns(self) -> list[str]:
        """The columns of the extracted table."""
        return columns_except(self.rows, [self.time_column])

    @property
    def value_columns(self) -> list[str]:
        """The non-key columns of the extracted table."""
        return columns_except(self.rows, [self.time_column, *self.key])

    def after(self, cutoff: datetime | None) -> Extracts:
        """Return the extracts taken after ``cutoff``, renumbered from 0."""
        if cutoff is None:
            return self
        df = self.rows.filter(column(self.time_column) > timestamp(cutoff))
        later_times = [time for time in self.times if time > cutoff]
        return Extracts(df, self.key, self.time_column, self.newest_by, later_times)

    def numbered(self) -> DataFrame:
        """Return all rows, replacing the extract timestamp with its ``VERSION`` number."""
        version = array_position(self._calendar(), column(self.time_column)) - 1
        return self.rows.select(
            *quote_identifiers(self.columns), version.cast("int").alias(VERSION)
        )

    def versions(self, stored: DataFrame | None = None) -> DataFrame:
        """Return one row per key and version, including any ``stored`` rows, repartitioned once by key.

        Only hot keys, which are too large for one task, are deduplicated before that shuffle.
        """
        df = drop_null_keys(self.numbered(), self.key)
        version_key = [*self.key, VERSION]
        if hot_keys := find_hot_keys(df, self.key):
            deduplicated = latest_by_key(
                df.filter(hot_keys.is_hot()), version_key, self.newest_by
            )
            df = df.filter(~hot_keys.is_hot()).unionByName(deduplicated)
        if stored is not None:
            df = union_all([df, stored])
        return latest_by_key(
            df.repartition(*quote_identifiers(self.key)), version_key, self.newest_by
        )

    def time_of(self, version: Column) -> Column:
        """Return the extract timestamp for ``version``, or null if there is no such extract."""
        return get(self._calendar(), version)

    def _calendar(self) -> Column:
        literals = ", ".join(sql_text(time.isoformat(" ")) for time in self.times)
        return expr(f"CAST(array({literals}) AS array<timestamp_ntz>)")


def derive_change_feed(extracts: Extracts) -> DataFrame:
    """Derive the change feed across all extracts, starting from an empty table.

    ``commit_version`` and ``commit_time`` identify the extract in which the change was detected.
    An update emits a preimage and a postimage; a delete carries the last known values.
    """
    values = struct(*quote_identifiers(extracts.value_columns))
    df = _add_change_flags(extracts.versions(), extracts, extracts.value_columns)
    change_conditions = {
        feed.INSERT: col("_arrives"),
        feed.PREIMAGE: col("_changes"),
        feed.POSTIMAGE: col("_changes"),
        feed.DELETE: isnotnull("_deleted_time"),
    }
    change_type = col(feed.CHANGE_TYPE)
    version = col(VERSION) + (change_type == feed.DELETE).cast("int")
    changes = explode_labels(df, feed.CHANGE_TYPE, change_conditions).withColumn(
        "_image", when(change_type == feed.PREIMAGE, col("_before")).otherwise(values)
    )
    return changes.select(
        version.cast("bigint").alias(feed.COMMIT_VERSION),
        extracts.time_of(version).alias(feed.COMMIT_TIME),
        feed.CHANGE_TYPE,
        *(
            column(name, None if name in extracts.key else "_image")
            for name in extracts.columns
        ),
    )


def build_scd2_history(extracts: Extracts, tracked_columns: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history: one row per key and run of consecutive extracts with equal ``tracked_columns``.

    ``valid_to`` is the timestamp of the next extract, and ``end_reason`` records whether the key was
    'changed' or 'deleted' in it. Both are null for rows that are current as of the last extract.
    """
    df = _add_change_flags(extracts.versions(), extracts, tracked_columns)
    is_period_start = col("_arrives") | col("_changes")
    start_time = when(is_period_start, extracts.time_of(col(VERSION)))
    df = df.withColumns(
        {
            "valid_from": _forward_fill(start_time, extracts),
            "_ends": lead(is_period_start, default=True).over(
                _version_window(extracts)
            ),
        }
    )
    valid_to = extracts.time_of(col(VERSION) + 1)
    end_reason = when(isnotnull("_deleted_time"), "deleted").when(
        valid_to.isNotNull(), "changed"
    )
    return df.filter("_ends").select(
        *quote_identifiers([*extracts.key, *tracked_columns]),
        "valid_from",
        valid_to.alias("valid_to"),
        end_reason.alias("end_reason"),
    )


def replay_hard_syncs(extracts: Extracts, stage: DataFrame | None = None) -> DataFrame:
    """Return the stage rows and deleted rows that a hard-delete sync of each extract in order would produce.

    Deleted rows have ``is_deleted`` set to 1. ``stage`` is the state before the first extract.
    """
    inserted_col = hard_delete.INSERTED_TIME
    updated_col = hard_delete.UPDATED_TIME
    stored = None if stage is None else stage.withColumn(VERSION, lit(_LIVE_BEFORE))
    df = _add_change_flags(
        _union_with_stored(extracts, stored, hard_delete.AUDIT_COLUMNS),
        extracts,
        extracts.value_columns,
    )
    extract_time = extracts.time_of(col(VERSION))
    df = df.withColumns(
        {
            inserted_col: _forward_fill(
                coalesce(inserted_col, when(col("_arrives"), extract_time)), extracts
            ),
            updated_col: _forward_fill(
                coalesce(updated_col, when(expr("_arrives OR _changes"), extract_time)),
                extracts,
            ),
        }
    )
    return df.filter("NOT _stays").select(
        *quote_identifiers(extracts.columns),
        isnotnull("_deleted_time").cast("int").alias(hard_delete.IS_DELETED),
        inserted_col,
        coalesce("_deleted_time", updated_col).alias(updated_col),
    )


def replay_soft_syncs(extracts: Extracts, target: DataFrame | None = None) -> DataFrame:
    """Return the target that a soft-delete sync of each extract in order would produce.

    Every difference counts as a change, and a deleted key that reappears is restored. ``target`` is
    the state before the first extract.
    """
    inserted_col, updated_col, operation_col, is_deleted_col = soft_delete.AUDIT_COLUMNS
    initial_version = when(col(is_deleted_col), _GONE_BEFORE).otherwise(_LIVE_BEFORE)
    stored = None if target is None else target.withColumn(VERSION, initial_version)
    df = _union_with_stored(extracts, stored, soft_delete.AUDIT_COLUMNS)
    df = _add_change_flags(df, extracts, extracts.value_columns)

    extract_time = extracts.time_of(col(VERSION))
    is_upsert = expr("_arrives OR _changes")
    operation = when(col("_is_first"), soft_delete.INSERTED).when(
        is_upsert, soft_delete.UPDATED
    )
    df = df.withColumns(
        {
            inserted_col: _forward_fill(
                coalesce(inserted_col, when(col("_is_first"), extract_time)), extracts
            ),
            updated_col: _forward_fill(
                coalesce(updated_col, when(is_upsert, extract_time)), extracts
            ),
            operation_col: _forward_fill(coalesce(operation_col, operation), extracts),
        }
    )
    is_newly_deleted = isnotnull("_deleted_time")
    return df.filter("_is_last").select(
        *quote_identifiers(extracts.columns),
        inserted_col,
        coalesce("_deleted_time", updated_col).alias(updated_col),
        when(is_newly_deleted, soft_delete.DELETED)
        .otherwise(col(operation_col))
        .alias(operation_col),
        (is_newly_deleted | (col(VERSION) == _GONE_BEFORE)).alias(is_deleted_col),
    )


class DeleteThresholdResult(NamedTuple):
    """Delete threshold result for one extract, with key counts relative to the last accepted extract."""

    time: datetime
    target_keys: int
    would_insert: int
    would_delete: int
    accepted: bool


def check_delete_threshold(
    extracts: Extracts, max_deleted_share: float
) -> list[DeleteThresholdResult]:
    """Check the extracts in order, rejecting any that would delete more than ``max_deleted_share`` of the keys.

    The archive is scanned once to count keys grouped by the set of extracts containing them. All overlaps
    are derived from those counts: one query for consecutive extracts, and one more after a rejection.
    """
    threshold = Fraction(str(max_deleted_share))
    grouped = drop_null_keys(extracts.numbered(), extracts.key).groupBy(
        *quote_identifiers(extracts.key)
    )
    version_set_counts = (
        grouped.agg(sort_array(collect_set(VERSION)).alias("_held_by"))
        .groupBy("_held_by")
        .count()
    )
    with ScratchDirectory(extracts.rows.sparkSession) as scratch:
        exploded_counts = scratch.save(version_set_counts).rows.withColumn(
            VERSION, explode("_held_by")
        )

        def count_overlaps(baseline_expr: str) -> dict[int, tuple[int, int]]:
            overlap_count = expr(
                f"sum(if(array_contains(_held_by, {baseline_expr}), count, 0))"
            )
            return {
                row[0]: row[1:]
                for row in exploded_counts.groupBy(VERSION)
                .agg(F.sum("count"), overlap_count)
                .collect()
            }

        overlaps_with_previous, overlaps_with_accepted = (
            count_overlaps(f"{VERSION} - 1"),
            None,
        )
        results, accepted_version, target_keys = [], -1, 0
        for version, time in enumerate(extracts.times):
            if accepted_version < version - 1 and overlaps_with_accepted is None:
                overlaps_with_accepted = count_overlaps(str(accepted_version))
            source_keys, matched_keys = (
                overlaps_with_accepted or overlaps_with_previous
            ).get(version, (0, 0))
            accepted = target_keys - matched_keys <= threshold * target_keys
            results.append(
                DeleteThresholdResult(
                    time,
                    target_keys,
                    source_keys - matched_keys,
                    target_keys - matched_keys,
                    accepted,
                )
            )
            if accepted:
                accepted_version, target_keys, overlaps_with_accepted = (
                    version,
                    source_keys,
                    None,
                )
    return results


def _union_with_stored(
    extracts: Extracts, stored: DataFrame | None, audit_columns: Sequence[str]
) -> DataFrame:
    """Union any ``stored`` rows with the extract versions, whose ``audit_columns`` are set to null."""
    if stored is None:
        return extracts.versions().withColumns(
            {name: lit(None) for name in audit_columns}
        )
    data_columns = columns_except(stored, [*audit_columns, VERSION])
    if set(data_columns) != set(extracts.columns):
        raise SchemaError(
            f"the table has the columns {data_columns}, but the extracts have {extracts.columns}"
        )
    return extracts.versions(stored)


def _add_change_flags(
    df: DataFrame, extracts: Extracts, compared_columns: Sequence[str]
) -> DataFrame:
    """Add change flags by comparing each row with the same key in the previous and next extracts.

    ``_arrives``: the key is missing from the previous extract. ``_changes``: ``compared_columns`` differ
    from the previous extract, whose values are in ``_before``. ``_stays``: the key is in the next extract.
    ``_deleted_time``: the next extract's timestamp, if the key is missing from it.
    ``_is_first``, ``_is_last``: the row is the key's first or last version.
    """
    window = _version_window(extracts)
    version = col(VERSION)
    df = df.withColumn(
        "_now", struct(*quote_identifiers(compared_columns))
    ).withColumns(
        {
            "_before": lag("_now").over(window),
            "_earlier": lag(VERSION).over(window),
            "_later": lead(VERSION).over(window),
        }
    )
    in_previous = is_true(col("_earlier") == version - 1)
    in_next = is_true(col("_later") == version + 1)
    return df.withColumns(
        {
            "_arrives": ~in_previous,
            "_changes": in_previous
            & rows_differ(get_fields(df, compared_columns), "_now", "_before"),
            "_stays": in_next,
            "_deleted_time": when(~in_next, extracts.time_of(version + 1)),
            "_is_first": isnull("_earlier"),
            "_is_last": isnull("_later"),
        }
    )


def _version_window(extracts: Extracts) -> WindowSpec:
    return Window.partitionBy(*quote_identifiers(extracts.key)).orderBy(VERSION)


def _forward_fill(value: Column, extracts: Extracts) -> Column:
    running_window = _version_window(extracts).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return last(value, ignorenulls=True).over(running_window)
