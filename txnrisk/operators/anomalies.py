"""Multivariate outlier detection using the squared Mahalanobis distance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.numeric import sample_stddev
from txnrisk.functions.sql import array_of, literal, named_columns, quote, with_columns
from txnrisk.functions.vectors import to_matrix
from txnrisk.operators.correlation import correlation_matrix
from txnrisk.operators.quantiles import QUARTILES, RankedValues, unpivot_numeric_columns
from txnrisk.session import run_concurrently
from txnrisk.sources.workspace import materialize

IQR_MULTIPLIER = 1.5
# Eigenvalues of the correlation matrix below this tolerance are treated as floating-point noise.
MIN_VARIANCE = 1e-11


def mahalanobis_score(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return each row's squared Mahalanobis distance from the mean, based on the sample covariance.

    Each column must have either no nulls or only nulls. All-null and constant columns are excluded. The correlation
    matrix is inverted instead of the covariance matrix, so column scale does not affect which directions are singular.
    """
    moments = named_columns(mean="avg(value)", deviation=sample_stddev("value"))
    column_stats, pairs = run_concurrently(
        df.sparkSession,
        unpivot_numeric_columns(df, columns)
        .groupBy("column_no")
        .agg(*moments)
        .filter("deviation > 0")
        .collect,
        correlation_matrix(df, columns).collect,
    )
    if not column_stats:
        return F.lit(0.0)
    column_indices, means, stddevs = map(np.array, zip(*sorted(column_stats)))
    features = [columns[index] for index in column_indices]
    correlations = {
        frozenset((pair.feature_a, pair.feature_b)): pair.correlation or 0.0
        for pair in pairs
    }
    eigenvalues, eigenvectors = np.linalg.eigh(
        [[correlations.get(frozenset((a, b)), 1.0) for b in features] for a in features]
    )
    has_variance = eigenvalues > MIN_VARIANCE
    whitening_matrix = (
        eigenvectors[:, has_variance]
        / np.sqrt(eigenvalues[has_variance])
        / stddevs[:, None]
    )

    @F.arrow_udf("double")
    def squared_distance(vectors: pa.Array) -> pa.Array:
        # Unlike matmul, einsum sums every row in the same order, so identical rows get identical scores.
        whitened = np.einsum(
            "ij,jk->ik", to_matrix(vectors, len(means)) - means, whitening_matrix
        )
        return pa.array((whitened**2).sum(axis=1))

    return squared_distance(
        F.expr(array_of(f"double({quote(name)})" for name in features))
    )


def flag_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `anomaly_score`, `threshold` (the upper IQR fence of all scores) and `is_outlier` (score above threshold)."""
    scored_df = materialize(
        df.withColumn("anomaly_score", mahalanobis_score(df, columns)), "anomaly_scores"
    )
    q1, _, q3 = map(
        float,
        RankedValues(scored_df, "0", "anomaly_score")
        .quantiles(QUARTILES)
        .get(0, (0, 0, 0)),
    )
    threshold = literal(q3 + IQR_MULTIPLIER * (q3 - q1))
    return with_columns(
        scored_df, threshold=threshold, is_outlier=f"anomaly_score > {threshold}"
    )
