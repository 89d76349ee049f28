"""Tests for date and time expressions, including timestamps in a daylight saving gap."""

from datetime import datetime, timedelta, timezone

from pyspark.sql.functions import expr

from lakesync.functions.times import (
    hour_start,
    millis_between,
    month_label,
    to_naive_utc,
    timestamp,
)
from lakesync.session import session_settings

NEW_YORK_DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 0, 1)


def test_timestamps_are_independent_of_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        gap_time = timestamp(NEW_YORK_DST_GAP_TIME)
        assert spark.range(1).select(gap_time, hour_start(gap_time)).first() == (
            NEW_YORK_DST_GAP_TIME,
            datetime(2024, 3, 10, 2),
        )


def test_millis_between_floors_fractional_milliseconds(spark):
    start = timestamp(NEW_YORK_DST_GAP_TIME)
    end = timestamp(NEW_YORK_DST_GAP_TIME + timedelta(microseconds=1500))
    assert spark.range(1).select(
        millis_between(start, end), millis_between(end, start)
    ).first() == (1, -2)


def test_month_label_is_unknown_for_null_date(spark):
    labels = month_label(expr("DATE '2024-02-29'")), month_label(expr("date(NULL)"))
    assert spark.range(1).select(*labels).first() == ("2024-02", "unknown")


def test_converts_aware_datetime_to_naive_utc():
    assert to_naive_utc(
        datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2024, 1, 1)
