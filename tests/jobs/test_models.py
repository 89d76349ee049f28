"""Compare fitted models with independent NumPy reference fits on the same data."""

import numpy as np
import pytest

from lakesync import Table
from lakesync.jobs.feed.statistics import (
    change_propensity_model,
    change_volume_anomalies,
)
from lakesync.operators.models import fit_logistic
from tests.support import run_sql, sample_dir

UPDATE_COUNTS_SQL = """
    SELECT customer_id,
           count(*) FILTER (commit_time >= '2024-05-15' AND commit_time < '2024-05-22'),
           count(*) FILTER (commit_time >= '2024-05-01' AND commit_time < '2024-05-15'),
           count(*) FILTER (commit_time >= '2024-05-25' AND commit_time < '2024-06-01'),
           count(*) FILTER (commit_time >= '2024-05-11' AND commit_time < '2024-05-25'),
           count(*) FILTER (commit_time >= '2024-05-22' AND commit_time < '2024-05-29')
    FROM customers_target
    LEFT JOIN (SELECT DISTINCT * FROM customer_feed WHERE change_type = 'update_postimage') USING (customer_id)
    WHERE NOT is_deleted GROUP BY customer_id ORDER BY customer_id
"""


def predict_probabilities(features, weights):
    return 1 / (1 + np.exp(-weights[0] - features @ weights[1:]))


def gradient_descent(features, labels, penalty):
    weights = np.zeros(1 + features.shape[1])
    for _ in range(20_000):
        errors = (predict_probabilities(features, weights) - labels) / max(
            len(labels), 1
        )
        weights -= (
            0.5 * np.r_[errors.sum(), errors @ features + 2 * penalty * weights[1:]]
        )
    return weights


def test_propensities_match_reference_fit(spark, data_dir, tmp_path):
    rows = run_sql(data_dir, UPDATE_COUNTS_SQL)[1]
    counts = np.array([row[1:] for row in rows]).reshape(-1, 5)
    training_features = np.log1p(counts[:, 0:2])
    scoring_features = np.log1p(counts[:, 2:4])
    weights = gradient_descent(training_features, counts[:, 4] > 0, penalty=0.005)

    result = sorted(change_propensity_model(spark, data_dir, str(tmp_path)).collect())
    assert [row.customer_id for row in result] == [row[0] for row in rows]
    actual = np.array([row[1:] for row in result]).reshape(-1, 3)
    np.testing.assert_allclose(
        actual,
        np.c_[scoring_features, predict_probabilities(scoring_features, weights)],
        atol=1e-6,
    )
    stored_weights = np.array(
        Table(spark, str(tmp_path / "propensity_model")).read().first()
    )
    np.testing.assert_allclose(
        predict_probabilities(scoring_features, stored_weights), actual[:, 2]
    )


@pytest.mark.parametrize("label", [False, True])
def test_probability_equals_label_for_single_class_data(frame, label):
    training_df = frame("x double, label boolean", (0.0, label), (1.0, label))
    model = fit_logistic(training_df, ["x"], "label", penalty=0.005)
    assert {row[0] for row in training_df.select(model.probability()).collect()} == {
        float(label)
    }


def test_expected_volumes_match_least_squares_fit(spark):
    rows = change_volume_anomalies(spark, sample_dir("sf0.01")).collect()
    design = np.array(
        [
            np.r_[np.eye(24)[row.hour_start.hour], np.eye(7)[row.hour_start.weekday()]]
            for row in rows
        ]
    )
    coefficients, *_ = np.linalg.lstsq(
        design, [row.change_count for row in rows], rcond=None
    )
    np.testing.assert_allclose(
        [row.expected_count for row in rows], design @ coefficients, atol=1e-8
    )
    assert any(row.is_anomaly for row in rows)
