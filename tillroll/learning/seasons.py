"""Shop-level model of trend, monthly seasonality and day-of-week effects.

The input is one total per day or month, so it stays small regardless of sales volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

# Prior standard deviations on a log scale. They prevent spurious trend or seasonality on sparse data.
_YEARLY_GROWTH_PRIOR_STD = 0.3
_SEASON_PRIOR_STD = 0.3
_LEVEL_PRIOR_STD = 100.0
_NEWTON_STEPS = 30


def predict_expected_counts(
    history: pd.Series, periods: pd.DatetimeIndex, by_weekday: bool = False
) -> np.ndarray:
    """Fit a Poisson regression to the date-indexed `history` and predict the counts for `periods`.

    The model has a constant yearly growth rate and a factor per calendar month and, optionally,
    per weekday. Outliers are downweighted so that an outage does not distort the baseline.
    """
    counts = history.to_numpy(dtype=float)
    if not counts.any():
        return np.zeros(len(periods))

    def build_design_matrix(dates: pd.DatetimeIndex) -> np.ndarray:
        years = (dates - history.index.max()).days.to_numpy() / 365.25
        dummies = [
            np.eye(12)[dates.month - 1],
            *([np.eye(7)[dates.dayofweek]] if by_weekday else []),
        ]
        return np.column_stack([np.ones(len(dates)), years, *dummies])

    x_train = build_design_matrix(history.index)
    prior_stds = np.full(x_train.shape[1], _SEASON_PRIOR_STD)
    prior_stds[:2] = _LEVEL_PRIOR_STD, _YEARLY_GROWTH_PRIOR_STD
    coefs = np.zeros(x_train.shape[1])
    coefs[0] = np.log(counts.mean())
    for step in range(_NEWTON_STEPS):
        expected = np.exp(x_train @ coefs)
        abs_residuals = np.abs(counts - expected) / np.sqrt(expected)
        scale = max(1.0, 1.4826 * np.median(abs_residuals))
        # Near convergence, switch from Huber to redescending weights so extreme outliers lose influence.
        exponent = 1 if step < _NEWTON_STEPS // 2 else 2
        weights = (
            np.minimum(1.0, 2 * scale / np.maximum(abs_residuals, 1e-9)) ** exponent
            / scale**2
        )
        gradient = x_train.T @ (weights * (counts - expected)) - coefs / prior_stds**2
        neg_hessian = (x_train.T * (weights * expected)) @ x_train + np.diag(
            1 / prior_stds**2
        )
        coefs += np.clip(np.linalg.solve(neg_hessian, gradient), -1, 1)
    return np.exp(build_design_matrix(periods) @ coefs)
