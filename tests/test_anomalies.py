"""Test anomaly scores against a NumPy reference."""

import numpy as np
import pytest

from tests.helpers import read_json, read_rows
from txnrisk.operators.anomalies import flag_outliers
from txnrisk.plans.analysis import detect_card_anomalies
from txnrisk.sources.tables import create_small_dataframe


def test_scores_are_invariant_to_scale_and_constant_or_collinear_columns(spark):
    points = np.random.default_rng(2).standard_t(3, size=(200, 2))
    rows = [
        (i, x * 1e-6, 1e3 * y + 1e6, x - y, 4.0, None)
        for i, (x, y) in enumerate(points.tolist())
    ]
    df = create_small_dataframe(
        spark, rows, "no INT, a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE, e DOUBLE"
    )
    result = flag_outliers(df, list("abcde")).toArrow().sort_by("no")
    centred = points - points.mean(axis=0)
    expected = (centred @ np.linalg.inv(np.cov(points.T)) * centred).sum(axis=1)
    q1, q3 = np.quantile(expected, [0.25, 0.75])
    assert result["anomaly_score"].to_numpy() == pytest.approx(expected)
    assert (
        result["is_outlier"].to_pylist() == (expected > q3 + 1.5 * (q3 - q1)).tolist()
    )
    zero_variance_df = flag_outliers(df, list("de"))
    assert zero_variance_df.selectExpr(
        "max(anomaly_score)", "bool_or(is_outlier)"
    ).first() == (0, False)


def test_card_score_sum_matches_covariance_rank_and_outliers_are_written(
    spark, small_dir, tmp_path
):
    result = detect_card_anomalies(spark, small_dir, tmp_path).toArrow()
    outlier_count = sum(result["is_outlier"].to_pylist())
    assert result["anomaly_score"].to_numpy().sum() == pytest.approx(
        (len(result) - 1) * 29
    )
    assert len(read_rows(tmp_path, "outliers")) == outlier_count > 0
    assert (
        read_json(tmp_path, "anomaly_report")["others"]["row_count"]
        == len(result) - outlier_count
    )
