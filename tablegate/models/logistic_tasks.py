"""Executor-side logistic regression functions that aggregate the loss and its derivatives.

This module is pickled by value with each task, so it imports nothing from its package.

Input rows hold the features, the label and a weight. The last coefficient is the intercept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SUMS_SCHEMA = "place bigint, total double"


def sums(coefficients: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return a batch's weighted log loss, gradient and Hessian, concatenated in one flat array."""
    labels, weights = columns[-2:]
    if not (np.isfinite(columns).all() and np.isin(labels, (0, 1)).all()):
        raise ValueError(
            "a logistic regression needs finite inputs and labels of 0 or 1"
        )
    features = np.vstack([columns[:-2], np.ones(len(labels))])
    margins = coefficients @ features
    log_normalizers = np.logaddexp(0, margins)
    loss = weights @ (log_normalizers - labels * margins)
    gradient = features @ (weights * (np.exp(margins - log_normalizers) - labels))
    features *= np.sqrt(weights * np.exp(margins - 2 * log_normalizers))
    return np.concatenate([[loss], gradient, (features @ features.T).ravel()])


def sum_rows(
    coefficients: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate ``sums`` over a partition and yield the totals as ``SUMS_SCHEMA`` rows."""
    totals = np.zeros(1 + len(coefficients) + len(coefficients) ** 2)
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        totals += sums(coefficients, np.array(columns, float))
    yield pa.record_batch({"place": np.arange(len(totals)), "total": totals})
