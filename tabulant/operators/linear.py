"""Linear models: elastic net regression and a mean baseline."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, when

from tabulant.functions.numbers import double_sql, sum_sql
from tabulant.operators.correlation import compute_co_moments
from tabulant.operators.features import FEATURES, LABEL, PREDICTION, FeatureSet

# Maximum weight change at convergence, as a fraction of the label's standard deviation.
_CONVERGENCE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """A fitted model: ``coefficients`` in original units, ``weights`` per standard deviation."""

    intercept: float | None
    coefficients: tuple[float | None, ...]
    weights: tuple[float | None, ...]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add predictions as a SQL expression that compiles into the scan and supports streams."""
        if self.intercept is None:
            return df.withColumn(PREDICTION, lit(None).cast("double"))
        terms = [
            f"{FEATURES}[{i}] * {double_sql(c)}"
            for i, c in enumerate(self.coefficients)
            if c
        ]
        prediction = expr(sum_sql([double_sql(self.intercept), *terms]))
        return df.withColumn(PREDICTION, when(col(FEATURES).isNotNull(), prediction))


@dataclass(frozen=True)
class MeanBaseline:
    """A baseline that always predicts the mean training label."""

    def fit(self, train_df: DataFrame, features: FeatureSet) -> LinearModel:
        """Fit an intercept-only linear model."""
        zeros = (0.0,) * len(features.names)
        return LinearModel(train_df.agg(avg(LABEL)).first()[0], zeros, zeros)


@dataclass(frozen=True)
class ElasticNet:
    """Least squares with a mixed L1 and L2 penalty on the standardized coefficients.

    The objective matches MLlib's ``LinearRegression`` with ``regParam=strength`` and
    ``elasticNetParam=l1_share``. It depends on the data only through its covariances, so one pass
    is enough. MLlib needs a second pass, loses precision when a feature's mean is much larger than
    its standard deviation, and may not converge within 50 iterations on correlated features.
    """

    strength: float = 0.01
    l1_share: float = 0.8
    max_iterations: int = 50

    def fit(self, train_df: DataFrame, features: FeatureSet) -> LinearModel:
        """Fit the elastic net. Constant features get a coefficient of 0."""
        num_features = len(features.names)
        count, means, covariance = _covariance(train_df, num_features)
        if not count:
            return LinearModel(None, (None,) * num_features, (None,) * num_features)
        stddevs = np.sqrt(covariance.diagonal())
        scales = np.where(stddevs > 0, stddevs, 1.0)
        correlation = covariance / np.outer(scales, scales)
        standardized_coefs = self._minimize(correlation, self.strength / scales[-1])
        coefficients = standardized_coefs * scales[-1] / scales[:-1]
        weights = coefficients * stddevs[:-1] * np.sqrt(count / max(count - 1, 1))
        intercept = float(means[-1] - coefficients @ means[:-1])
        return LinearModel(
            intercept, tuple(coefficients.tolist()), tuple(weights.tolist())
        )

    def _minimize(self, correlation: np.ndarray, penalty: float) -> np.ndarray:
        """Alternate coordinate descent to find the active set with an exact solve on that set."""
        l1 = penalty * self.l1_share
        label_corr = correlation[:-1, -1]
        gram = correlation[:-1, :-1] + (penalty - l1) * np.eye(len(label_corr))
        weights = np.zeros(len(label_corr))
        for _ in range(self.max_iterations):
            prev_weights = weights.copy()
            for j in np.flatnonzero(correlation.diagonal()[:-1]):
                residual_corr = (
                    label_corr[j] - gram[j] @ weights + gram[j, j] * weights[j]
                )
                weights[j] = (residual_corr - np.clip(residual_corr, -l1, l1)) / gram[
                    j, j
                ]
            if np.abs(weights - prev_weights).max() <= _CONVERGENCE_TOLERANCE:
                break
            weights = _solve_active_set(
                weights, gram, label_corr - l1 * np.sign(weights)
            )
        return weights


def _solve_active_set(
    weights: np.ndarray, gram: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Minimize over the non-zero weights, dropping any that reach zero from the active set."""
    weights = weights.copy()
    while (active := np.flatnonzero(weights)).size:
        current = weights[active]
        active_gram = gram[np.ix_(active, active)]
        step = np.linalg.lstsq(active_gram, rhs[active] - active_gram @ current)[0]
        step_limits = np.divide(
            current,
            -step,
            out=np.ones_like(current),
            where=current * (current + step) < 0,
        )
        weights[active] += step_limits.min() * step
        if step_limits.min() == 1:
            break
        weights[active[step_limits.argmin()]] = 0.0
    return weights


def _covariance(
    train_df: DataFrame, num_features: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, means and population covariances, with the label after the features."""
    values = [*(f"{FEATURES}[{i}]" for i in range(num_features)), LABEL]
    count = 0
    means = np.zeros(num_features + 1)
    sums = np.zeros((num_features + 1, num_features + 1))
    for pair in compute_co_moments(train_df, values).filter("rows > 0").collect():
        x, y, count = pair.x, pair.y, int(pair.rows)
        exponents = np.array([pair.scale_x, pair.scale_y])
        means[x], means[y] = np.ldexp([pair.mean_x, pair.mean_y], exponents)
        sums[x, x], sums[y, y] = np.ldexp(
            [pair.squares_x, pair.squares_y], 2 * exponents
        )
        sums[x, y] = sums[y, x] = np.ldexp(pair.products, exponents.sum())
    return count, means, sums / max(count, 1)
