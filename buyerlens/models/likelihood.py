"""Maximum likelihood estimation of a few positive parameters, using Spark for aggregation."""

import itertools
import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, ln

from buyerlens.functions.numbers import numeric_array_literal
from buyerlens.models.evaluation import ConvergenceError

# All in log-parameter space: the finite difference spacing, the step size that signals
# convergence, and the width of a weak prior that keeps estimates finite when data is scarce.
_FINITE_DIFFERENCE_STEP = 1e-3
_TOLERANCE = 2e-2
_PRIOR_WIDTH = 3.0


def log_gamma(x: Column) -> Column:
    """Approximate log-gamma for x > 0 to about seven decimals, using Stirling's series at x + 4."""
    z = x + 4
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    stirling = (z - 0.5) * ln(z) - z + math.log(2 * math.pi) / 2 + series
    return stirling - ln(x * (x + 1) * (x + 2) * (x + 3))


def log_beta(a: Column, b: Column) -> Column:
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)


def maximize_likelihood(
    bins: DataFrame,
    log_likelihood: Column,
    initial: Mapping[str, float],
    max_passes: int = 1000,
) -> dict[str, float]:
    """Return the parameters that maximize the likelihood of ``bins``, weighted by ``count``.

    ``log_likelihood`` reads the parameters from columns named after the keys of ``initial``. Uses
    Newton's method: one aggregation evaluates the likelihood at a few points around the current
    estimate, giving the gradient and Hessian by finite differences. A step that lowers the
    objective is halved. Raises ``ConvergenceError`` if not converged within ``max_passes``.
    """
    names, n_params = list(initial), len(initial)
    axes = np.eye(n_params)
    pairs = list(itertools.combinations(range(n_params), 2))
    directions = np.array([*axes, *(axes[i] + axes[j] for i, j in pairs)])
    offsets = _FINITE_DIFFERENCE_STEP * np.vstack(
        [np.zeros(n_params), directions, -directions]
    )
    log_initial = np.log(list(initial.values()))

    def evaluate(points: np.ndarray) -> np.ndarray:
        parameters = {
            name: numeric_array_literal(values, "double")[col("_trial")]
            for name, values in zip(names, np.exp(points).T, strict=True)
        }
        sums = dict(
            bins.withColumn(
                "_trial", explode(numeric_array_literal(range(len(points)), "int"))
            )
            .withColumns(parameters)
            .groupBy("_trial")
            .agg(F.sum(log_likelihood * col("count")).alias("total"))
            .collect()
        )
        log_prior = -(((points - log_initial) / _PRIOR_WIDTH) ** 2).sum(axis=1) / 2
        return log_prior + [sums.get(index, 0.0) for index in range(len(points))]

    best = log_initial
    best_value = -math.inf
    step = np.zeros(n_params)
    for _ in range(max_passes):
        value, *perturbed_values = evaluate(best + step + offsets)
        if value >= best_value:
            best, best_value = best + step, value
            forward, backward = np.split(np.array(perturbed_values), 2)
            gradient = (forward - backward)[:n_params] / (2 * _FINITE_DIFFERENCE_STEP)
            curvatures = (forward + backward - 2 * value) / _FINITE_DIFFERENCE_STEP**2
            hessian = np.diag(curvatures[:n_params])
            for (i, j), curvature in zip(pairs, curvatures[n_params:], strict=True):
                hessian[i, j] = hessian[j, i] = (
                    curvature - curvatures[i] - curvatures[j]
                ) / 2
            step = _newton_ascent_step(gradient, hessian)
        else:
            step = step / 2
        if np.abs(step).max() < _TOLERANCE:
            return dict(zip(names, np.exp(best + step).tolist(), strict=True))
    raise ConvergenceError(max_passes)


def _newton_ascent_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Return a length-capped Newton step, using absolute eigenvalues for an ascent direction."""
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    step = eigenvectors @ (
        eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-9)
    )
    return step / max(np.abs(step).max(), 1)
