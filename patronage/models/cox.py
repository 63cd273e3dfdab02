"""Cox proportional-hazards regression with Breslow's handling of ties."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.sources.scratch import materialize

_MAX_PASSES = 60
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class CoxModel:
    """Fitted coefficients and the cumulative baseline hazard at each observed lifetime."""

    coefficients: dict[str, float]
    lifetimes: np.ndarray
    baseline: np.ndarray

    def risk(self) -> Column:
        """Return each row's hazard ratio relative to the baseline."""
        return _partial_hazard(self.coefficients)

    def cumulative_hazard(self, days: np.ndarray) -> np.ndarray:
        return np.append(0.0, self.baseline)[
            np.searchsorted(self.lifetimes, days, side="right")
        ]


class _LikelihoodEvaluation(NamedTuple):
    model: CoxModel
    objective: float
    newton_step: np.ndarray


def _partial_hazard(coefficients: dict[str, float]) -> Column:
    return F.exp(sum(F.col(name) * value for name, value in coefficients.items()))


class _PartialLikelihood:
    """The penalized log partial likelihood with its gradient and Hessian.

    Each evaluation runs one aggregation that returns a row per distinct lifetime in days, regardless of the
    number of customers. Risk set sums are cumulative sums over those rows.
    """

    def __init__(
        self, lifetimes: DataFrame, covariates: Sequence[str], penalty: float
    ) -> None:
        self._covariates = covariates
        self._penalty = penalty
        self._cells = materialize(
            lifetimes.groupBy("lifetime_days", *covariates).agg(
                F.count("*").alias("customers"), F.count_if("churned").alias("churned")
            )
        )
        # Prepend a constant 1 so that one symmetric matrix holds the zeroth, first and second moments.
        terms = [F.lit(1), *map(F.col, covariates)]
        self._upper = np.triu_indices(len(terms))
        self._sums = [F.sum(F.col("churned") * term) for term in terms]
        self._sums += [
            F.sum(F.col("weight") * terms[i] * terms[j])
            for i, j in np.transpose(self._upper)
        ]

    def evaluate(self, beta: np.ndarray) -> _LikelihoodEvaluation:
        coefficients = dict(zip(self._covariates, beta.tolist(), strict=True))
        days, event_sums, moments = self._sums_by_day(coefficients)
        event_counts = event_sums[:, 0]
        event_covariates = event_sums[:, 1:].sum(axis=0)
        total_risk = moments[:, 0, 0]
        mean = moments[:, 0, 1:] / total_risk[:, None]
        covariance = (
            moments[:, 1:, 1:] / total_risk[:, None, None]
            - mean[:, :, None] * mean[:, None, :]
        )

        objective = (
            event_covariates @ beta
            - event_counts @ np.log(total_risk)
            - self._penalty * beta @ beta / 2
        )
        gradient = event_covariates - event_counts @ mean - self._penalty * beta
        neg_hessian = np.tensordot(
            event_counts, covariance, axes=1
        ) + self._penalty * np.eye(len(beta))
        model = CoxModel(coefficients, days, np.cumsum(event_counts / total_risk))
        return _LikelihoodEvaluation(
            model, objective, np.linalg.solve(neg_hessian, gradient)
        )

    def _sums_by_day(
        self, coefficients: dict[str, float]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted lifetimes, with the churn event sums and risk set moments for each."""
        weighted = self._cells.withColumn(
            "weight", F.col("customers") * _partial_hazard(coefficients)
        )
        rows = sorted(weighted.groupBy("lifetime_days").agg(*self._sums).collect())
        daily_sums = np.array(rows, dtype=float).reshape(len(rows), len(self._sums) + 1)
        num_terms = len(coefficients) + 1
        risk_set_sums = np.cumsum(daily_sums[::-1, num_terms + 1 :], axis=0)[::-1]
        moments = np.empty((len(rows), num_terms, num_terms))
        row_indices, col_indices = self._upper
        moments[:, row_indices, col_indices] = moments[:, col_indices, row_indices] = (
            risk_set_sums
        )
        return daily_sums[:, 0].astype(int), daily_sums[:, 1 : num_terms + 1], moments


def fit_cox(
    lifetimes: DataFrame, covariates: Sequence[str], penalty: float = 1.0
) -> CoxModel:
    """Fit a Cox model to ``lifetime_days``, ``churned`` and numeric ``covariates`` using Newton's method.

    L2 regularization subtracts ``penalty`` times half the sum of squared coefficients, which makes the optimum
    unique and keeps the coefficient of a constant covariate at zero.
    """
    likelihood = _PartialLikelihood(lifetimes, covariates, penalty)
    beta = np.zeros(len(covariates))
    best = likelihood.evaluate(beta)
    step = best.newton_step
    for _ in range(_MAX_PASSES):
        if np.abs(step).max() < _TOLERANCE:
            return best.model
        trial = likelihood.evaluate(beta + step)
        if trial.objective >= best.objective:
            beta = beta + step
            best = trial
            step = trial.newton_step
        else:
            step = step / 2
    raise ArithmeticError(
        f"the hazard model has not converged after {_MAX_PASSES} passes"
    )
