"""Modified BG/NBD model of purchase frequency and customer dropout (Batislam et al., 2007).

Each customer has an individual purchase rate and a probability of dropping out permanently after
each purchase. Across customers, the rates are gamma-distributed and the dropout probabilities are
beta-distributed. The four parameters are fitted to interpurchase times, including the final
right-censored interval, so the model supports histories of any length.
"""

from itertools import product
from math import lgamma
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column

# Mean and standard deviation of the normal prior on the log-parameters.
_PRIOR = np.log([1.0, 100.0, 1.0, 10.0])
_PRIOR_SPREAD = 1.5

_log_gamma = np.vectorize(lgamma, otypes=[float])


class BetaGeoModel(NamedTuple):
    """Model with purchase rate ~ Gamma(shape, days) and dropout probability ~ Beta(leave, stay)."""

    shape: float
    days: float
    leave: float
    stay: float

    @classmethod
    def fit(cls, histories: np.ndarray) -> Self:
        """Fit the maximum a posteriori (MAP) parameters.

        Each row of `histories` holds the repeat purchase count, days from first to last purchase,
        days since first purchase, and number of customers.
        """

        def log_posterior(log_params: np.ndarray) -> float:
            log_prior = -0.5 * (((log_params - _PRIOR) / _PRIOR_SPREAD) ** 2).sum()
            return log_prior + cls(*np.exp(log_params))._log_likelihood(*histories.T)

        # Pattern search along each parameter and along each distribution's pair of parameters.
        directions = [*np.eye(4), np.array([1, 1, 0, 0]), np.array([0, 0, 1, 1])]
        log_params, best_score, step = _PRIOR, log_posterior(_PRIOR), 1.0
        while step > 0.005:
            previous_score = best_score
            for direction, delta in product(directions, (step, -step)):
                if (
                    score := log_posterior(log_params + delta * direction)
                ) > best_score:
                    log_params, best_score = log_params + delta * direction, score
            if best_score == previous_score:
                step /= 2
        return cls(*np.exp(log_params).tolist())

    def no_visit(
        self,
        frequency: Column,
        active_days: Column,
        tenure: Column,
        horizon: Column,
        history_days: float,
    ) -> Column:
        """Return the probability of no purchase in `horizon` days, through dropout or inactivity.

        Purchase rates drift (e.g. seasonally), and a short history cannot show by how much. The
        rate's posterior is therefore discounted by `history_days / (history_days + horizon)`, which
        preserves its mean and increases its variance (West and Harrison, "Bayesian Forecasting and
        Dynamic Models").
        """
        posterior_shape = self.shape + frequency
        posterior_rate = self.days + tenure
        inactivity_likelihood = (
            (self.days + active_days) / posterior_rate
        ) ** posterior_shape
        p_alive = inactivity_likelihood / (
            inactivity_likelihood + self.leave / (self.stay + frequency)
        )
        discount = history_days / (history_days + horizon)
        p_no_purchase = (1 + horizon / (discount * posterior_rate)) ** (
            -discount * posterior_shape
        )
        return 1 - p_alive * (1 - p_no_purchase)

    def _log_likelihood(
        self,
        frequency: np.ndarray,
        active_days: np.ndarray,
        tenure: np.ndarray,
        weights: np.ndarray,
    ) -> float:
        shape, days, leave, stay = self
        gamma_term = (
            _log_gamma(shape + frequency) - lgamma(shape) + shape * np.log(days)
        )
        beta_term = _log_gamma(stay + frequency) - _log_gamma(
            leave + stay + frequency + 1
        )
        beta_term += lgamma(leave + stay) - lgamma(stay)
        alive_term = np.log(stay + frequency) - (shape + frequency) * np.log(
            days + tenure
        )
        dropout_term = np.log(leave) - (shape + frequency) * np.log(days + active_days)
        return float(
            weights @ (gamma_term + beta_term + np.logaddexp(alive_term, dropout_term))
        )
