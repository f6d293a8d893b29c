"""Single-pass linear regression for a small number of features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

# Singular values of the correlation matrix below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-12


def fit_linear(
    df: DataFrame, features: Sequence[str], label: str, penalty: float = 0.0
) -> Column | None:
    """Fit ``label`` by least squares and return the prediction column, or None if ``df`` is empty.

    ``penalty`` is a ridge term on the standardised features, divided by the row count. Constant and
    collinear features are solved exactly, whereas Spark ML falls back to an iterative solver.
    The feature and label columns must not contain nulls.
    """
    columns = [*features, label]
    upper_idx = np.triu_indices(len(columns))
    moments = df.agg(
        count("*").alias("rows"),
        array([avg(name) for name in columns]).alias("means"),
        array([F.min(name) < F.max(name) for name in features]).alias("varies"),
        array([covar_pop(columns[i], columns[j]) for i, j in zip(*upper_idx)]).alias(
            "covariances"
        ),
    ).first()
    if moments.rows == 0:
        return None

    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_idx] = covariance.T[upper_idx] = moments.covariances
    varying_idx = np.flatnonzero(moments.varies)
    stddevs = np.sqrt(covariance[varying_idx, varying_idx])
    correlation = covariance[np.ix_(varying_idx, varying_idx)] / np.outer(
        stddevs, stddevs
    )
    ridge = penalty / moments.rows * np.eye(len(varying_idx))
    weights = np.linalg.lstsq(
        correlation + ridge, covariance[varying_idx, -1] / stddevs, _RANK_TOLERANCE
    )[0]
    terms = (
        (col(features[i]) - moments.means[i]) * float(slope)
        for i, slope in zip(varying_idx, weights / stddevs)
    )
    return sum(terms, lit(moments.means[-1]))
