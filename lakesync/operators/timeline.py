"""Skew-aware window functions over the ordered rows of each key.

A standard window sorts all rows of a key in one task. A :class:`Timeline` first samples the data to
find hot keys larger than a typical shuffle partition, then range-partitions their rows into segments.
The window runs within each segment, and one summary row per segment passes the required state across
segment boundaries. Sampling only determines the boundaries; results are exact wherever they
fall. If there are no hot keys, the plan uses a standard window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from lakesync.functions.columns import Key, parse_key_columns, quote_identifiers
from lakesync.functions.comparison import LOSSLESS_JSON_OPTIONS
from lakesync.operators.keys import distinct_rows
from lakesync.operators.skew import (
    SAMPLES_PER_SEGMENT,
    find_hot_keys,
    get_min_segment_rows,
)

PREVIOUS = "_previous"
FOLLOWING = "_following"

# Limits the sample size and the number of boundaries, regardless of input size.
MAX_SEGMENTS = 32_768

_SEGMENT = "_segment"


class Timeline:
    """A skew-aware window partitioned by a non-null ``key`` and ordered by ``order_by``.

    Only those columns are sampled from ``reference_df``. It just needs the same distribution as the
    DataFrames passed to the methods, so it can be their input before any expensive transformation.
    """

    def __init__(self, reference_df: DataFrame, key: Key, order_by: Sequence[str]):
        self._key = parse_key_columns(key)
        self._columns = [*self._key, *order_by]
        self._position = struct(*quote_identifiers(self._columns))
        self.hot_keys = find_hot_keys(reference_df, key)
        boundaries = self._choose_cuts(reference_df) if self.hot_keys else []
        self._cuts = sorted(set(boundaries))
        self._has_mass_repeats = len(self._cuts) < len(boundaries)
        self._segment_key = [*self._key, _SEGMENT] if boundaries else self._key
        self._within_segment = Window.partitionBy(
            *quote_identifiers(self._segment_key)
        ).orderBy(*quote_identifiers(order_by))
        self._across_segments = Window.partitionBy(
            *quote_identifiers(self._key)
        ).orderBy(_SEGMENT)

    @property
    def cut_count(self) -> int:
        """The number of segment boundaries across all hot keys, or 0 if standard windows are used."""
        return len(self._cuts)

    def without_mass_repeats(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` if a row has enough duplicates to cause skew that segmenting cannot resolve."""
        return distinct_rows(df) if self._has_mass_repeats else df

    def with_neighbours(
        self,
        df: DataFrame,
        previous: Column | None = None,
        following: Column | None = None,
    ) -> DataFrame:
        """Add structs computed from the previous row (``PREVIOUS``) and the next row (``FOLLOWING``)."""
        specs = {
            PREVIOUS: (previous, lag, max_by),
            FOLLOWING: (following, lead, min_by),
        }
        specs = {name: spec for name, spec in specs.items() if spec[0] is not None}
        df = self._segmented(df)
        result_df = df.withColumns(
            {
                name: offset_fn(value).over(self._within_segment)
                for name, (value, offset_fn, _) in specs.items()
            }
        )
        if not self._cuts:
            return result_df
        boundary_aggs = {
            f"{name}_edge": agg_fn(value, self._position)
            for name, (value, _, agg_fn) in specs.items()
        }
        boundary_values_df = self._summaries(df, boundary_aggs).withColumns(
            {
                f"{name}_edge": offset_fn(f"{name}_edge").over(self._across_segments)
                for name, (_, offset_fn, _) in specs.items()
            }
        )
        joined_df = result_df.join(boundary_values_df, self._segment_key, "left")
        return joined_df.withColumns(
            {name: coalesce(name, f"{name}_edge") for name in specs}
        ).drop(*boundary_aggs)

    def with_latest(self, df: DataFrame, col_name: str) -> DataFrame:
        """Forward-fill nulls in ``col_name`` within each key."""
        running_window = self._within_segment.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self._segmented(df)
        result_df = df.withColumn(
            col_name, last(col_name, ignorenulls=True).over(running_window)
        )
        if not self._cuts:
            return result_df
        last_non_null = max_by(col_name, when(isnotnull(col_name), self._position))
        fill_value = last("_carry", ignorenulls=True).over(self._earlier_segments())
        fill_values_df = self._summaries(df, {"_carry": last_non_null}).withColumn(
            "_carry", fill_value
        )
        joined_df = result_df.join(fill_values_df, self._segment_key, "left")
        return joined_df.withColumn(col_name, coalesce(col_name, "_carry")).drop(
            "_carry"
        )

    def with_number(self, df: DataFrame, col_name: str) -> DataFrame:
        """Add ``col_name`` with the 1-based row number within each key."""
        df = self._segmented(df)
        result_df = df.withColumn(
            col_name, row_number().over(self._within_segment).cast("bigint")
        )
        if not self._cuts:
            return result_df
        row_offset = F.sum("_carry").over(self._earlier_segments())
        offsets_df = self._summaries(df, {"_carry": count("*")}).withColumn(
            "_carry", row_offset
        )
        joined_df = result_df.join(offsets_df, self._segment_key, "left")
        return joined_df.withColumn(
            col_name, col(col_name) + coalesce("_carry", lit(0))
        ).drop("_carry")

    def _choose_cuts(self, reference_df: DataFrame) -> list[str]:
        """Return segment boundaries as JSON, taken from evenly spaced rows in a sample of the hot keys."""
        segment_size = max(
            get_min_segment_rows(reference_df.sparkSession),
            self.hot_keys.total_rows // MAX_SEGMENTS,
        )
        stride = min(SAMPLES_PER_SEGMENT, segment_size)
        sample_df = (
            reference_df.select(*quote_identifiers(self._columns))
            .sample(stride / segment_size, seed=0)
            .filter(self.hot_keys.is_hot())
        )
        sorted_df = sample_df.agg(sort_array(collect_list(self._position)).alias("all"))
        boundaries_df = sorted_df.select(posexplode("all")).filter(
            f"pos > 0 AND pos % {stride} = 0"
        )
        return [
            row[0]
            for row in boundaries_df.select(
                to_json("col", LOSSLESS_JSON_OPTIONS)
            ).collect()
        ]

    def _segmented(self, df: DataFrame) -> DataFrame:
        """Assign each hot-key row a segment ID (the number of boundaries at or before it) by binary search."""
        if not self._cuts or _SEGMENT in df.columns:
            return df
        boundaries_type = ArrayType(
            df.select(self._position).schema.toNullable()[0].dataType
        )
        boundaries = sort_array(
            from_json(
                lit(f"[{','.join(self._cuts)}]"), boundaries_type, LOSSLESS_JSON_OPTIONS
            )
        )
        steps = [2**power for power in reversed(range(len(self._cuts).bit_length()))]

        def advance_index(index: Column, step: Column) -> Column:
            return when(
                get(boundaries, index + step - 1) <= self._position, index + step
            ).otherwise(index)

        segment_id = F.aggregate(lit(steps), lit(0), advance_index)
        return df.withColumn(
            _SEGMENT, when(self.hot_keys.is_hot(), segment_id).otherwise(0)
        )

    def _summaries(self, df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
        segments = df.filter(self.hot_keys.is_hot()).groupBy(
            *quote_identifiers(self._segment_key)
        )
        return segments.agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )

    def _earlier_segments(self) -> WindowSpec:
        return self._across_segments.rowsBetween(Window.unboundedPreceding, -1)
