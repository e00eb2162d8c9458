"""Least-squares regression on a few features, fitted in one aggregation and applied as a Column."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. ``error`` is the root mean squared error on the training data."""

    intercept: float
    weights: dict[str, float]
    error: float

    def prediction(self) -> Column:
        """Return an expression that computes the prediction from the feature columns."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, ridge: float = 1e-3
) -> LinearModel:
    """Fit a ridge regression of ``label_col`` on ``feature_cols``. All values must be non-null.

    Spark aggregates the pairwise column products, and only that small matrix is solved on the
    driver. The ``ridge`` penalty keeps it non-singular for constant features or empty input.
    """
    terms = ["1D", *(f"`{name}`" for name in (*feature_cols, label_col))]
    upper_idx = np.triu_indices(len(terms))
    sums = df.selectExpr(
        *(f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper_idx))
    ).first()
    moments = np.zeros((len(terms), len(terms)))
    moments[upper_idx] = moments.T[upper_idx] = [total or 0.0 for total in sums]

    gram, rhs = moments[:-1, :-1], moments[:-1, -1]
    coefficients = np.linalg.solve(gram + ridge * np.eye(len(gram)), rhs)
    squared_error = (
        moments[-1, -1] - 2 * coefficients @ rhs + coefficients @ gram @ coefficients
    )
    intercept, *weights = coefficients.tolist()
    rmse = math.sqrt(max(squared_error, 0.0) / max(moments[0, 0], 1.0))
    return LinearModel(intercept, dict(zip(feature_cols, weights)), rmse)
