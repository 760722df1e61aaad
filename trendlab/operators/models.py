"""Pooled models: logistic up/down classifier and ridge regression.

All penalize standardized coefficients (L2), leave the intercept free and decide at 0.5.

The backtests' classifier is the exact minimizer, found by Newton's method: the slopes are so
alike that first-order solvers stop short of it.  It is a one-row table of coefficients,
saved as Parquet.  MLlib serves ridge regression, whose normal equations are exact, and
classifiers that are to stop after a few iterations; those are saved with MLlib's own writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from trendlab.operators.keyed_models import fit_logistic_keyed

LOGISTIC_TOL = 1e-10


def _fit_persisted(estimator, rows: DataFrame):
    """Fit on rows kept in memory (spilling to disk) for the iterations, then release them."""
    kept = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(kept)
    finally:
        kept.unpersist()


def fit_logistic(train: DataFrame, max_iter: int = 1234, reg: float = 0.01, tol: float = LOGISTIC_TOL,
                 features: str = "features", label: str = "label") -> LogisticRegressionModel:
    """Binary logistic regression of ``label`` on ``features``; incomplete rows are dropped."""
    rows = train.where(F.col(label).isNotNull() & F.col(features).isNotNull()).select(label, features)
    lr = LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg, tol=tol,
                            rawPredictionCol="raw_prediction", family="binomial")
    return _fit_persisted(lr, rows)


def score_logistic(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Append ``raw_prediction = [-m, m]``, ``probability = [1 - s(m), s(m)]`` and the class.

    Rows without features are skipped: there is nothing to score.
    """
    features = model.getFeaturesCol()
    return model.transform(df.where(F.col(features).isNotNull()))


def fit_exact_logistic(train: DataFrame, size: int = 8, max_iter: int = 1234, reg: float = 0.01,
                       features: str = "features", label: str = "label") -> DataFrame:
    """One row (intercept, coefficients, n_train): the exact minimizer of the penalized log-loss.

    ``size`` is the length of the ``features`` vector; incomplete rows are dropped.
    """
    values = train.select(label, vector_to_array(features).alias("_tl_x"))
    names = [f"x{j}" for j in range(size)]
    rows = values.select(F.col(label).alias("label"), *[F.col("_tl_x")[j].alias(c) for j, c in enumerate(names)])
    return fit_logistic_keyed(rows, [], names, reg=reg, max_iter=max_iter)


def logistic_margin(model: Row, values: Sequence[Column]) -> Column:
    """``intercept + coefficients . values`` of a loaded coefficient row."""
    margin = F.lit(model["intercept"])
    for value, weight in zip(values, model["coefficients"]):
        margin = margin + F.lit(weight) * value
    return margin


def probability(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def score_exact_logistic(model: Row, df: DataFrame, features: str = "features") -> DataFrame:
    """Append ``raw_prediction = [-m, m]``, ``probability = [1 - s(m), s(m)]`` and ``prediction``.

    Rows without features are skipped: there is nothing to score.
    """
    x = F.col("_tl_x")
    rows = df.where(F.col(features).isNotNull()).withColumn("_tl_x", vector_to_array(features))
    rows = rows.withColumn("_tl_m", logistic_margin(model, [x[j] for j in range(len(model["coefficients"]))]))
    m = F.col("_tl_m")
    return (rows.withColumn("raw_prediction", array_to_vector(F.array(-m, m)))
            .withColumn("probability", array_to_vector(F.array(probability(-m), probability(m))))
            .withColumn("prediction", (m > 0).cast("double")).drop("_tl_x", "_tl_m"))


def fit_linear(train: DataFrame, max_iter: int = 1234, reg: float = 0.01,
               features: str = "features", label: str = "label") -> LinearRegressionModel:
    """Ridge regression of ``label`` on ``features`` by the normal equations."""
    rows = train.where(F.col(label).isNotNull() & F.col(features).isNotNull()).select(label, features)
    lr = LinearRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg,
                          solver="normal", predictionCol="prediction")
    return _fit_persisted(lr, rows)


def score_linear(model: LinearRegressionModel, df: DataFrame) -> DataFrame:
    """Append the predicted value; input columns are kept."""
    features = model.getFeaturesCol()
    return model.transform(df.where(F.col(features).isNotNull()))


def save_model(model, path: str, overwrite: bool = False) -> None:
    """Save a fitted model with MLlib's writer; an existing model is replaced only on request."""
    writer = model.write()
    (writer.overwrite() if overwrite else writer).save(path)


def load_coefficients(spark, path: str) -> Row:
    """The coefficient row that a fit saved at ``path``."""
    return spark.read.parquet(path).first()


def load_logistic(path: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(path)


def load_linear(path: str) -> LinearRegressionModel:
    return LinearRegressionModel.load(path)


def coefficients_row(spark, model, n_train: int) -> DataFrame:
    """One row with ``intercept``, ``coefficients`` and ``n_train`` for a fitted model."""
    return spark.createDataFrame(
        [(float(model.intercept), [float(x) for x in model.coefficients.toArray()], int(n_train))],
        "intercept double, coefficients array<double>, n_train bigint",
    )


def probability_up(col: str = "probability"):
    """Second element of a probability vector."""
    return vector_to_array(F.col(col))[1]
