"""Logistic regression for tall, narrow tables, using Newton's method with one scan per iteration.

MLlib builds a vector for every row twice, caches them all and runs dozens of iterations. With few
features the Hessian is cheap, so Newton's method reaches the same minimum in a few scans without
caching. The result is a standard MLlib model that can be saved and applied as usual.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from tablegate.models import logistic_tasks
from tablegate.models.logistic_tasks import SUMS_SCHEMA

cloudpickle.register_pickle_by_value(logistic_tasks)

# The cost per row is quadratic in the number of features.
MAX_INPUTS = 100

# Rows used for the warm start. It only saves iterations: the main fit always uses all rows.
_GUESS_ROWS = 20_000


def solve_logistic(
    estimator: LogisticRegression,
    train_df: DataFrame,
    feature_exprs: Sequence[str],
    total_weight: float,
) -> LogisticRegressionModel:
    """Fit on SQL feature expressions with the estimator's params and no further standardisation."""
    encoded_df = train_df.selectExpr(
        *(f"{sql} AS _input_{i}" for i, sql in enumerate(feature_exprs)),
        estimator.getLabelCol(),
        estimator.getWeightCol(),
    )

    def compute_loss_terms(coefficients: np.ndarray) -> np.ndarray:
        partial_sums_df = encoded_df.mapInArrow(
            partial(logistic_tasks.sum_rows, coefficients), SUMS_SCHEMA
        )
        return np.array(
            sorted(partial_sums_df.groupBy("place").sum("total").collect())
        )[:, 1]

    *feature_weights, intercept = _minimise(
        estimator,
        compute_loss_terms,
        total_weight,
        _estimate_initial_coefficients(estimator, encoded_df),
    )
    class_name = "org.apache.spark.ml.classification.LogisticRegressionModel"
    java_model = estimator._new_java_obj(
        class_name, estimator.uid, Vectors.dense(feature_weights), float(intercept)
    )
    return estimator._copyValues(LogisticRegressionModel(java_model))


def _estimate_initial_coefficients(
    estimator: LogisticRegression, encoded_df: DataFrame
) -> np.ndarray:
    columns = np.array(encoded_df.take(_GUESS_ROWS), float).T
    zero_coefficients = np.zeros(len(columns) - 1)
    if not np.isfinite(columns).all() or set(columns[-2]) != {0, 1}:
        return zero_coefficients
    compute_loss_terms = partial(logistic_tasks.sums, columns=columns)
    return _minimise(
        estimator, compute_loss_terms, columns[-1].sum(), zero_coefficients
    )


def _minimise(
    estimator: LogisticRegression,
    compute_loss_terms: Callable[[np.ndarray], np.ndarray],
    total_weight: float,
    initial_coefficients: np.ndarray,
) -> np.ndarray:
    """Minimise the mean loss plus L2 penalty by Newton's method, halving steps that increase it."""
    num_coefficients = len(initial_coefficients)
    tolerance = estimator.getTol()
    penalty = np.append(np.full(num_coefficients - 1, estimator.getRegParam()), 0)
    # With all coefficients at zero, every probability is 0.5 and the loss is log(2).
    best = np.zeros(num_coefficients)
    best_loss = np.log(2)
    step = initial_coefficients
    for _ in range(estimator.getMaxIter()):
        candidate = best + step
        (loss,), gradient, hessian = np.split(
            compute_loss_terms(candidate) / total_weight, [1, 1 + num_coefficients]
        )
        loss += penalty @ candidate**2 / 2
        if not loss <= best_loss * (1 + tolerance):
            step = step / 2
            continue
        best = candidate
        best_loss = loss
        gradient = gradient + penalty * candidate
        step = -np.linalg.lstsq(
            hessian.reshape(num_coefficients, num_coefficients) + np.diag(penalty),
            gradient,
        )[0]
        if -gradient @ step <= tolerance * loss:
            return best + step
    return best
