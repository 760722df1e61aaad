"""Model fits against exact solutions of their objectives."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from trendlab.operators import models as M
from trendlab.operators.aggregates import in_period
from trendlab.operators.features import labeled_points, with_features
from trendlab.operators.labels import label_by_period_mean, with_label
from trendlab.operators.windows import SLOPE_COLUMNS, with_trend_features
from trendlab.plans.common import TRAIN_PERIOD, feature_table

FEATURES = ["f0", "f1", "f2"]


def newton_exact(x: np.ndarray, y: np.ndarray, reg: float) -> tuple[float, np.ndarray]:
    """Plain NumPy minimizer of mean log-loss + reg/2 * sum(s_j^2 b_j^2), sample s_j."""
    n, d = x.shape
    s, m = x.std(axis=0, ddof=1), x.mean(axis=0)
    a = np.hstack([np.ones((n, 1)), (x - m) / s])
    b = np.zeros(d + 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-(a @ b)))
        g = a.T @ (p - y) / n
        g[1:] += reg * b[1:]
        h = (a * (p * (1 - p))[:, None]).T @ a / n
        h[1:, 1:] += reg * np.eye(d)
        step = np.linalg.solve(h, g)
        b -= step
        if np.abs(step).max() < 1e-14:
            break
    coef = b[1:] / s
    return b[0] - m @ coef, coef


def ridge_exact(x: np.ndarray, y: np.ndarray, reg: float) -> tuple[float, np.ndarray]:
    c = np.cov(x.T, bias=True)
    cxy = ((x - x.mean(0)) * (y - y.mean())[:, None]).mean(0)
    b = np.linalg.solve(c + (reg / y.std()) * np.diag(np.diag(c)), cxy)
    return y.mean() - x.mean(0) @ b, b


def made_up_groups(seed: int = 3):
    """Synthetic observations for three groups, one of them far larger than the others."""
    rnd = np.random.default_rng(seed)
    out = {}
    for key, n in (("big", 900), ("mid", 60), ("small", 12)):
        x = rnd.normal(size=(n, 3)) * [0.01, 0.02, 0.005]
        margin = 0.2 + x @ np.array([40.0, -10.0, 5.0])
        y = (rnd.random(n) < 1 / (1 + np.exp(-margin))).astype(float)
        out[key] = (x, y)
    return out


def as_frame(spark, groups):
    rows = [(k, float(y[i]), *map(float, x[i])) for k, (x, y) in groups.items() for i in range(len(y))]
    return spark.createDataFrame(rows, "g string, label double, f0 double, f1 double, f2 double")


@pytest.fixture(scope="module")
def flagship_rows(spark, tables):
    labeled = label_by_period_mean(feature_table(spark, tables), "pctlead", *TRAIN_PERIOD, float32=True)
    return labeled_points(with_features(labeled, float32=True).where(in_period("trade_date", *TRAIN_PERIOD))).cache()


def test_mllib_logistic_is_the_exact_minimizer(spark, flagship_rows):
    model = M.fit_logistic(flagship_rows)
    x = np.array([v.toArray() for v in flagship_rows.select("features").toPandas()["features"]])
    y = flagship_rows.select("label").toPandas()["label"].to_numpy()
    icpt, coef = newton_exact(x, y, 0.01)
    assert model.intercept == pytest.approx(icpt, rel=1e-4)
    assert list(model.coefficients.toArray()) == pytest.approx(list(coef), rel=1e-4)


def test_mllib_ridge_is_the_closed_form(spark, tables):
    f = feature_table(spark, tables).withColumn("label", F.col("pctlead"))
    rows = labeled_points(with_features(f, float32=True).where(in_period("trade_date", *TRAIN_PERIOD))).cache()
    model = M.fit_linear(rows)
    x = np.array([v.toArray() for v in rows.select("features").toPandas()["features"]])
    y = rows.select("label").toPandas()["label"].to_numpy()
    icpt, coef = ridge_exact(x, y, 0.01)
    assert model.intercept == pytest.approx(icpt, rel=1e-8)
    assert list(model.coefficients.toArray()) == pytest.approx(list(coef), rel=1e-8)


def test_saved_model_scores_like_the_fitted_one(spark, flagship_rows, tmp_path):
    model = M.fit_logistic(flagship_rows, max_iter=50)
    path = str(tmp_path / "model")
    M.save_model(model, path)
    loaded = M.load_logistic(path)
    assert list(loaded.coefficients) == list(model.coefficients) and loaded.intercept == model.intercept
