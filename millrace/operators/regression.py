"""Ordinary least squares regression with a time-based train/test split.

The coefficients and test error are derived from the means and covariances of the two sets, so only aggregations are
needed. This also detects when there is no unique solution, where an iterative solver would return an arbitrary one.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import is_finite

log = logging.getLogger(__name__)

# Features are considered collinear if their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-10


class _Moments(NamedTuple):
    """Summary statistics of the features and the label, with the label in the last position."""

    rows: int
    last_day: date
    means: np.ndarray
    covariances: np.ndarray


def fit_and_evaluate(
    df: DataFrame,
    features: Mapping[str, str],
    label: str,
    day: str,
    train_share: float,
    run_id: str | None = None,
) -> DataFrame:
    """Return one row with the split, the intercept, ``coef_<name>`` per feature, and the test ``mse`` and ``r2``.

    The training set ends on the first day by which the cumulative share of valid rows reaches ``train_share``. Rows
    with a missing or non-finite value are excluded. Results that cannot be determined from the data are null.
    """
    run_id = run_id or uuid.uuid4().hex
    columns = [*features.values(), label]
    valid_df = df.filter(F.isnotnull(day)).select(
        day, *(F.col(name).cast("double") for name in columns)
    )
    for name in columns:
        valid_df = valid_df.filter(is_finite(name))

    log.info(
        "run %s: splitting on %s and summarizing %s", run_id, day, ", ".join(columns)
    )
    train, test = _compute_train_test_moments(valid_df, columns, day, train_share)
    log.info("run %s: fitting %s on %d rows", run_id, label, train.rows if train else 0)
    coefficients = _solve_normal_equations(train) if train else None

    results = dict.fromkeys(
        ["intercept", *(f"coef_{name}" for name in features), "mse", "r2"]
    )
    if coefficients is not None:
        residual_weights = np.append(-coefficients, 1.0)
        results["intercept"] = residual_weights @ train.means
        results.update(
            {
                f"coef_{name}": coefficient
                for name, coefficient in zip(features, coefficients)
            }
        )
        if test:
            bias = residual_weights @ test.means - results["intercept"]
            results["mse"] = (
                max(residual_weights @ test.covariances @ residual_weights, 0.0)
                + bias**2
            )
            label_variance = test.covariances[-1, -1]
            results["r2"] = (
                1 - results["mse"] / label_variance if label_variance > 0 else None
            )
    log.info(
        "run %s: finished with mse=%s r2=%s", run_id, results["mse"], results["r2"]
    )

    return df.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(train.last_day if train else None).cast("date").alias("split_date"),
        F.lit(train.rows if train else 0).cast("bigint").alias("train_rows"),
        F.lit(test.rows if test else 0).cast("bigint").alias("test_rows"),
        *(F.lit(value).cast("double").alias(name) for name, value in results.items()),
    )


def _compute_train_test_moments(
    valid_df: DataFrame, columns: Sequence[str], day: str, train_share: float
) -> tuple[_Moments | None, _Moments | None]:
    # The exact percentile keeps one counter per distinct day, so its state is bounded by the date range.
    split_day = valid_df.selectExpr(
        f"percentile_disc({train_share}) WITHIN GROUP (ORDER BY unix_date(`{day}`))"
    ).scalar()
    stats_df = (
        valid_df.withColumn("_trains", F.unix_date(day) <= split_day)
        .groupBy("_trains")
        .agg(
            F.count("*"),
            F.max(day),
            F.array(*map(F.avg, columns)),
            F.array(*(F.array(*(F.covar_pop(a, b) for b in columns)) for a in columns)),
            F.array(*(F.max(name) > F.min(name) for name in columns)),
        )
    )
    # Zero the covariances of constant columns: merging partial aggregates can leave a variance slightly above 0.
    moments = {
        is_train: _Moments(
            count,
            last_day,
            np.array(means),
            np.array(covariances) * np.outer(has_variance, has_variance),
        )
        for is_train, count, last_day, means, covariances, has_variance in stats_df.collect()
    }
    return moments.get(True), moments.get(False)


def _solve_normal_equations(train: _Moments) -> np.ndarray | None:
    feature_cov = train.covariances[:-1, :-1]
    feature_label_cov = train.covariances[:-1, -1]
    stddevs = np.sqrt(np.diag(feature_cov))
    if not np.all(np.isfinite(train.covariances)) or not np.all(stddevs > 0):
        return None
    correlations = feature_cov / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
        return None
    return np.linalg.solve(correlations, feature_label_cov / stddevs) / stddevs
