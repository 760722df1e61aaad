"""Sums of products that fits and their errors can be read from, one set for each period.

Sets of neighbouring periods add up, so models over any range of periods, and their squared errors on any other range, need
a single pass over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_products(rows: DataFrame, period: Column, features: Sequence[str], target: str) -> dict[int, np.ndarray]:
    """For each value of ``period``, the products of (1, features, target) with each other, summed over complete rows.

    Entry [0, 0] is the number of rows.  The result has one small matrix for each period, however many rows there are.
    """
    terms = [F.lit(1.0), *(F.col(c).cast("double") for c in [*features, target])]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    complete = rows.dropna(subset=[*features, target])
    sums = complete.groupBy(period.alias("_period")).agg(*(F.sum(terms[i] * terms[j]) for i, j in pairs))
    found = {}
    for period_value, *values in sums.collect():
        products = np.zeros((len(terms), len(terms)))
        for (i, j), value in zip(pairs, values):
            products[i, j] = products[j, i] = value
        found[period_value] = products
    return found


def ridge(products: np.ndarray, reg: float) -> np.ndarray:
    """Intercept and coefficients that solve ``(C + (reg / sd) diag(C)) b = c``.

    C is the covariance of the features, c theirs with the target and sd the target's standard deviation.
    Features that don't vary get 0.
    """
    means = products[0] / products[0, 0]
    covariance = products / products[0, 0] - np.outer(means, means)
    c, spread = covariance[1:-1, 1:-1], np.sqrt(max(covariance[-1, -1], 0.0))
    b, varies = np.zeros(len(c)), np.diag(c) > 0
    if varies.any() and spread > 0:
        system = c[np.ix_(varies, varies)] + reg / spread * np.diag(np.diag(c)[varies])
        b[varies] = np.linalg.lstsq(system, covariance[1:-1, -1][varies], rcond=None)[0]
    return np.r_[means[-1] - means[1:-1] @ b, b]


def squared_error(products: np.ndarray, model: np.ndarray) -> float:
    """Sum of (prediction - target)^2 over the rows behind ``products``."""
    weights = np.r_[model, -1.0]
    return float(weights @ products @ weights)
