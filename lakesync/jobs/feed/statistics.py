"""Change feed statistics and models used to size and schedule merges."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lakesync.jobs.tables import CUSTOMER_KEY, RUN_TIME
from lakesync.jobs.workspace import Workspace
from lakesync.operators.models import (
    fit_logistic,
    count_updates_by_period,
    detect_volume_anomalies,
)
from lakesync.operators.sketches import (
    estimate_changed_keys_by_day,
    hot_keys,
    estimate_lag_by_day,
)
from lakesync.operators.soft_delete import get_active_rows
from lakesync.sources.inline import create_inline_dataframe
from lakesync.sources.scratch import materialize

WEEK = timedelta(days=7)


def approx_changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of changed customers per day and over the trailing week."""
    estimates = estimate_changed_keys_by_day(
        _read_feed(spark, data_dir), CUSTOMER_KEY, WEEK.days
    )
    return estimates.withColumnsRenamed(
        {"keys_day": "customers_day", "keys_trailing": "customers_week"}
    )


def approx_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 delivery lag to help size a load's lookback window."""
    return estimate_lag_by_day(
        _read_feed(spark, data_dir),
        {"p50_lag_ms": 0.5, "p95_lag_ms": 0.95, "p99_lag_ms": 0.99},
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find customer keys that are frequent enough in the feed to skew a merge."""
    return hot_keys(_read_feed(spark, data_dir), CUSTOMER_KEY, share)


def change_volume_anomalies(
    spark: SparkSession, data_dir: str, deviations: float = 4.0
) -> DataFrame:
    """Flag hours whose change volume is far above the baseline for that hour of day and weekday."""
    return detect_volume_anomalies(_read_feed(spark, data_dir), deviations)


def change_propensity_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    trained_at: datetime = datetime(2024, 5, 22),
    penalty: float = 0.005,
) -> DataFrame:
    """Predict the probability that each active customer is updated in the next week.

    The features are log(1 + updates) over the last week (``x1``) and the two weeks before it
    (``x2``). The model is trained on features as of ``trained_at``, with labels from the following week.
    Its intercept and weights are written to the ``propensity_model`` table.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    periods = {"outcome": (trained_at, trained_at + WEEK)}
    for prefix, as_of in {"then": trained_at, "now": run_time}.items():
        periods[f"{prefix}_recent"] = (as_of - WEEK, as_of)
        periods[f"{prefix}_older"] = (as_of - 3 * WEEK, as_of - WEEK)
    customers = get_active_rows(workspace.input("customers_target")).select(
        CUSTOMER_KEY
    )
    counts = materialize(
        count_updates_by_period(
            customers, workspace.input("customer_feed"), CUSTOMER_KEY, periods
        )
    )

    def build_feature_exprs(prefix: str) -> list[str]:
        return [f"log1p({prefix}_recent) AS x1", f"log1p({prefix}_older) AS x2"]

    training_df = counts.selectExpr(
        *build_feature_exprs("then"), "outcome > 0 AS changed"
    )
    model = fit_logistic(training_df, ["x1", "x2"], "changed", penalty)
    coefficients = [(model.intercept, *model.weights.values())]
    workspace.table("propensity_model").replace(
        create_inline_dataframe(
            spark, coefficients, "intercept double, x1 double, x2 double"
        )
    )
    return counts.selectExpr(CUSTOMER_KEY, *build_feature_exprs("now")).withColumn(
        "change_probability", model.probability()
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).input("customer_feed")
