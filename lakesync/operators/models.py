"""Lightweight statistical models for change feeds: volume anomaly detection and update prediction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from math import inf, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, exp, expr, lit

from lakesync.errors import LakesyncError
from lakesync.functions.columns import (
    Key,
    column,
    parse_key_columns,
    quote_identifier,
    quote_identifiers,
)
from lakesync.functions.times import at_hour, in_period
from lakesync.operators.feed import (
    CHANGE_ID,
    COMMIT_TIME,
    DELETE,
    INSERT,
    POSTIMAGE,
    filter_change_types,
)
from lakesync.sources.scratch import ScratchDirectory

_MAX_NEWTON_STEPS = 100
_NEWTON_TOLERANCE = 1e-6


def detect_volume_anomalies(feed: DataFrame, num_stddevs: float) -> DataFrame:
    """Return hourly ``change_count``, ``expected_count`` and ``is_anomaly`` for each day with changes.

    ``expected_count`` is a least-squares fit with hour-of-day and day-of-week effects. Every day
    includes all 24 hours, so the two factors are orthogonal and the fit reduces to the hour mean
    plus the weekday mean minus the overall mean. An hour is flagged if its count exceeds the fit
    by more than ``num_stddevs * RMSE + 1``.
    """
    changes = (
        filter_change_types(feed, INSERT, POSTIMAGE, DELETE)
        .select(CHANGE_ID, COMMIT_TIME)
        .distinct()
    )
    hourly_counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in range(24))
    grouped_by_day = changes.selectExpr(
        f"date({COMMIT_TIME}) AS day", f"hour({COMMIT_TIME}) AS hour"
    ).groupBy("day")
    hourly_counts = grouped_by_day.agg(
        expr(f"array({hourly_counts_sql}) AS counts")
    ).selectExpr("day", "posexplode(counts) AS (hour, change_count)")
    # Only 24 rows per calendar day remain, so unpartitioned windows are safe.
    fitted_df = hourly_counts.repartition(1).selectExpr(
        "*",
        """avg(change_count) OVER (PARTITION BY hour) + avg(change_count) OVER (PARTITION BY dayofweek(day))
           - avg(change_count) OVER () AS expected_count""",
    )
    rmse_sql = "sqrt(avg(pow(change_count - expected_count, 2)) OVER ())"
    return fitted_df.select(
        at_hour(F.col("day"), F.col("hour")).alias("hour_start"),
        "change_count",
        "expected_count",
        expr(
            f"change_count - expected_count > {num_stddevs} * {rmse_sql} + 1 AS is_anomaly"
        ),
    )


def count_updates_by_period(
    keys_df: DataFrame,
    feed: DataFrame,
    key: Key,
    periods: Mapping[str, tuple[datetime, datetime]],
) -> DataFrame:
    """Add one column per period to ``keys_df``, counting each key's distinct updates committed in that period."""
    key = parse_key_columns(key)
    commit_time = F.col(COMMIT_TIME)
    starts, ends = zip(*periods.values())
    updates = filter_change_types(feed, POSTIMAGE).filter(
        in_period(commit_time, min(starts), max(ends))
    )
    counts = (
        updates.select(*quote_identifiers(key), CHANGE_ID, COMMIT_TIME)
        .distinct()
        .groupBy(*quote_identifiers(key))
        .agg(
            *(
                count_if(in_period(commit_time, *period)).alias(name)
                for name, period in periods.items()
            )
        )
    )
    return keys_df.join(counts, key, "left").fillna(0, quote_identifiers(periods))


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model. The intercept is infinite if all training labels were the same."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the log odds computed from the feature columns."""
        return sum(
            (column(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        return 1 / (1 + exp(-self.score()))


def fit_logistic(
    training_df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> LogisticModel:
    """Fit an L2-regularised logistic regression using Newton's method.

    Minimises mean log loss plus ``penalty`` times the sum of squared weights. Features are not
    scaled, and the intercept is not penalised. Identical examples are first aggregated into weighted
    rows, which greatly reduces the data for count-based features. Each iteration is then a single
    aggregation, and a few iterations converge to machine precision.
    """
    grouped = training_df.groupBy(
        *quote_identifiers(features), expr(f"double({quote_identifier(label)}) AS _y")
    )
    with ScratchDirectory(training_df.sparkSession) as scratch:
        weighted_df, metrics = scratch.save(
            grouped.agg(count("*").alias("_n")),
            total=F.sum("_n"),
            positive=expr("sum(_n * _y)"),
        )
        total_count = metrics["total"] or 0
        positive_count = metrics["positive"] or 0
        if positive_count in (0, total_count):
            return LogisticModel(
                inf if positive_count else -inf, dict.fromkeys(features, 0.0)
            )

        def build_model(coefficients: np.ndarray) -> LogisticModel:
            return LogisticModel(
                float(coefficients[0]), dict(zip(features, coefficients[1:].tolist()))
            )

        agg_exprs = _loss_and_derivatives(features)
        ridge = np.diag([0.0] + [2 * penalty] * len(features))
        coefficients = np.array(
            [log(positive_count / (total_count - positive_count))]
            + [0.0] * len(features)
        )
        step, best_loss = np.zeros_like(coefficients), inf
        for _ in range(_MAX_NEWTON_STEPS):
            candidate = coefficients + step
            scored_df = weighted_df.withColumn(
                "_z", build_model(candidate).score()
            ).selectExpr("*", "1 / (1 + exp(-_z)) AS _p")
            loss, gradient, hessian = (
                np.array(value) / total_count
                for value in scored_df.selectExpr(*agg_exprs).first()
            )
            loss += candidate @ ridge @ candidate / 2
            if loss > best_loss:
                step /= 2
            else:
                coefficients, best_loss = candidate, loss
                step = -np.linalg.solve(
                    hessian.reshape(ridge.shape) + ridge, gradient + ridge @ candidate
                )
            if np.abs(step).max() < _NEWTON_TOLERANCE:
                return build_model(coefficients + step)
    raise LakesyncError("the logistic regression did not converge; raise the penalty")


def _loss_and_derivatives(features: Sequence[str]) -> list[str]:
    terms = ["1", *quote_identifiers(features)]
    gradient = [f"sum(_n * (_p - _y) * {term})" for term in terms]
    hessian = [
        f"sum(_n * _p * (1 - _p) * {row} * {col})" for row in terms for col in terms
    ]
    loss = "sum(_n * (greatest(_z, 0) + log1p(exp(-abs(_z))) - _y * _z))"
    return [loss, f"array({', '.join(gradient)})", f"array({', '.join(hessian)})"]
