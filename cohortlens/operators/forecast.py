"""Least squares with several explanatory columns, and forecasts with their intervals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.distributions import t_quantile_values

#: Smallest eigenvalue of the correlations below which columns determine each other.
_DEPENDENT = 1e-12


@dataclass
class LinearFit:
    """``y = intercept + weights . x``, with what an interval for a new row needs."""

    features: tuple[str, ...]
    n: int
    means: np.ndarray
    weights: np.ndarray
    y_mean: float
    inverse: np.ndarray  # of the centred cross products of the features
    error: float = 0.0  # residual standard error

    def _centred(self) -> list[Column]:
        return [F.col(f) - F.lit(float(m)) for f, m in zip(self.features, self.means, strict=True)]

    def predict(self) -> Column:
        return sum((F.lit(float(w)) * x for w, x in zip(self.weights, self._centred(), strict=True)), F.lit(self.y_mean))

    def half_width(self, confidence: float = 0.95) -> Column:
        """Half the width of the interval that holds a new row's ``y`` with this probability."""
        xs = self._centred()
        leverage = sum(
            (F.lit(float(self.inverse[i, j])) * xs[i] * xs[j] for i in range(len(xs)) for j in range(len(xs))), F.lit(1.0 / self.n)
        )
        t = t_quantile_values(np.array([(1 + confidence) / 2]), np.array([self.n - len(xs) - 1.0]))[0]
        return F.lit(float(t) * self.error) * F.sqrt(1.0 + leverage)


def fit_linear(rows: DataFrame, features: Sequence[str], y: str) -> LinearFit | None:
    """Fit ``y`` on the ``features`` over the rows that have all of them.

    One pass gives the means and cross products, a second the errors of the fit, so the cost
    doesn't depend on how the rows are spread. There is no fit with fewer than two rows
    more than features, or when a feature is constant or follows from the others.
    """
    used = rows.select(*features, y).dropna()
    names = [*features, y]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    n, *found = used.agg(
        F.count("*"), *[F.avg(c) for c in names], *[F.covar_pop(names[i], names[j]) * F.count("*") for i, j in pairs]
    ).first()
    k = len(features)
    if n < k + 2:
        return None
    means, products = np.array(found[: k + 1]), np.zeros((k + 1, k + 1))
    for (i, j), value in zip(pairs, found[k + 1 :], strict=True):
        products[i, j] = products[j, i] = value
    scale = np.sqrt(np.diag(products)[:k])
    if not (scale > 0).all() or np.linalg.eigvalsh(products[:k, :k] / np.outer(scale, scale))[0] < _DEPENDENT:
        return None
    inverse = np.linalg.inv(products[:k, :k] / np.outer(scale, scale)) / np.outer(scale, scale)
    fit = LinearFit(tuple(features), n, means[:k], inverse @ products[:k, k], float(means[k]), inverse)
    squares = used.agg(F.sum((F.col(y) - fit.predict()) ** 2)).first()[0]
    fit.error = float(np.sqrt(squares / (n - k - 1)))
    return fit


def forecast(rows: DataFrame, features: Sequence[str], y: str, keep: Sequence[str] = ("student_id",), confidence: float = 0.95) -> DataFrame:
    """``forecast``, ``lower``, ``upper``, ``actual`` and whether the latter ``fell`` below, for rows with all features.

    Without a fit the forecasts are null.
    """
    fit, none = fit_linear(rows, features, y), F.lit(None).cast("double")
    value, half = (none, none) if fit is None else (fit.predict(), fit.half_width(confidence))
    known = rows.dropna(subset=list(features)).select(
        *keep, value.alias("forecast"), (value - half).alias("lower"), (value + half).alias("upper"), F.col(y).alias("actual")
    )
    return known.withColumn("fell", F.col("actual") < F.col("lower"))
