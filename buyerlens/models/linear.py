"""Logistic and linear regression over named feature columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from buyerlens.models.evaluation import ConvergenceError
from buyerlens.models.store import load_parameters, save_parameters
from buyerlens.sources.tables import create_local_df

# Enough regularization to keep weights bounded with collinear features or separable classes.
L2_REG_PARAM = 0.001

# A weak prior on both labels keeps the fit well defined for empty or single-class input.
_PRIOR = [(0.0, 1e-6), (1.0, 1e-6)]

_INTERCEPT = "(intercept)"
_IRLS_MAX_ITER = 20


@dataclass(frozen=True)
class LinearModel:
    weights: Mapping[str, float]
    intercept: float

    def estimate(self) -> Column:
        """Return the weighted sum of the feature columns plus the intercept."""
        terms = (col(name) * weight for name, weight in sorted(self.weights.items()))
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.estimate()))

    def save(self, spark: SparkSession, path: str) -> None:
        save_parameters(spark, path, {**self.weights, _INTERCEPT: self.intercept})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        weights = load_parameters(spark, path)
        intercept = weights.pop(_INTERCEPT)
        return cls(weights, intercept)


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: Column, max_passes: int = 1000
) -> LinearModel:
    """Fit a logistic regression on a boolean label.

    Iteratively reweighted least squares (IRLS) usually converges in a few passes, but can oscillate
    indefinitely on small, separable datasets. The fit then falls back to a line search solver.
    Raises ``ConvergenceError`` if not converged within ``max_passes``.
    """
    irls_passes = min(_IRLS_MAX_ITER, max_passes)
    irls = GeneralizedLinearRegression(family="binomial", tol=1e-4, maxIter=irls_passes)
    model = _fit(irls, df, features, label)
    if model.summary.numIterations >= irls_passes:
        model = _fit(LogisticRegression(maxIter=max_passes), df, features, label)
        if model.summary.totalIterations >= max_passes:
            raise ConvergenceError(max_passes)
    return _as_linear_model(model, features)


def fit_linear(df: DataFrame, features: Sequence[str], target: Column) -> LinearModel:
    """Fit a linear regression by least squares in a single pass."""
    model = _fit(LinearRegression(solver="normal"), df, features, target)
    return _as_linear_model(model, features)


def _fit(
    estimator: Estimator, df: DataFrame, features: Sequence[str], label: Column
) -> Model:
    prior = create_local_df(
        df.sparkSession, _PRIOR, "label double, weight double"
    ).coalesce(1)
    train_df = df.select(
        label.cast("double").alias("label"), lit(1.0).alias("weight"), *features
    ).union(prior.select("*", *(lit(0.0) for _ in features)))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        train_df
    )
    return estimator.setWeightCol("weight").setRegParam(L2_REG_PARAM).fit(vectors)


def _as_linear_model(model: Model, features: Sequence[str]) -> LinearModel:
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    return LinearModel(weights, model.intercept)
