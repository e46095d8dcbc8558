"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through each dish's table count. Given an auxiliary
weight for each restaurant and each parent dish, these counts are conditionally independent and can
be resampled in parallel across tasks: for a dish with ``c`` customers and weight ``x``, the
probability of ``t`` tables is proportional to ``S(c, t) * x ** t``, where ``S`` denotes the
generalised Stirling numbers for the discount (Teh, 2006; Buntine and Hutter, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Sampling is exact up to this customer count. Above it, an approximation matches the saddle-point mean and variance.
_EXACT_CUSTOMERS = 256


@dataclass(frozen=True)
class Restaurants:
    """Pitman-Yor prior shared by restaurants, with a ``discount`` in (0, 1) and a positive ``concentration``."""

    discount: float
    concentration: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.concentration > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the concentration above 0"
            )

    def predict(
        self,
        dish_counts: tuple,
        restaurant_counts: tuple,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return a dish's predictive probability from (customers, tables) counts and its parent probability."""
        discounted_count = dish_counts[0] - self.discount * dish_counts[1]
        backoff_mass = (
            self.concentration + self.discount * restaurant_counts[1]
        ) * parent_prob
        return (discounted_count + backoff_mass) / (
            self.concentration + restaurant_counts[0]
        )

    def draw_openness(
        self, table_counts: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray | float:
        """Sample each restaurant's auxiliary new-table weight given its current table count."""
        return self.discount * rng.gamma(
            self.concentration / self.discount + table_counts
        )

    def first_tables(self, customer_counts: np.ndarray) -> np.ndarray:
        """Return initial table counts from the power law ``customer_counts ** discount``."""
        return np.rint(customer_counts**self.discount).astype(np.int64)

    def draw_tables(
        self, customer_counts: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count given its customer count and weight."""
        table_counts = np.minimum(customer_counts, 1)
        log_stirling = self.log_stirling(_EXACT_CUSTOMERS)
        weights = np.maximum(weights, np.finfo(np.float32).tiny, dtype=np.float64)
        for max_customers in 2 ** np.arange(1, _EXACT_CUSTOMERS.bit_length()):
            selected = np.flatnonzero(
                (customer_counts > max_customers // 2)
                & (customer_counts <= max_customers)
            )
            logits = log_stirling[
                customer_counts[selected], : max_customers + 1
            ] + np.log(weights[selected, None]) * np.arange(max_customers + 1)
            table_counts[selected] = (logits + rng.gumbel(size=logits.shape)).argmax(
                axis=1
            )
        selected = customer_counts > _EXACT_CUSTOMERS
        table_counts[selected] = 1 + self._draw_further_tables(
            customer_counts[selected] - 1, weights[selected], rng
        )
        return table_counts

    def log_stirling(self, max_customers: int) -> np.ndarray:
        """Return a matrix of ``log S(c, t)`` for ``c`` up to ``max_customers``."""
        log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
        log_s[0, 0] = log_s[1, 1] = 0
        for c in range(1, max_customers):
            existing_table_term = log_s[c, 1 : c + 1] + np.log(
                c - self.discount * np.arange(1, c + 1)
            )
            log_s[c + 1, 1 : c + 2] = np.logaddexp(
                log_s[c, : c + 1], np.append(existing_table_term, -np.inf)
            )
        return log_s

    def _draw_further_tables(
        self, extra_customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the number of tables beyond the first using a saddle-point approximation.

        These tables form a Poisson process, exponentially tilted so that the expected number of
        customers beyond the first equals ``extra_customers``.
        """
        slope = 1 - self.discount
        low = np.full(len(extra_customers), -60.0)
        high = np.full(len(extra_customers), 60.0)
        for _ in range(50):
            mid = (low + high) / 2
            odds = np.exp(mid)
            extra_table_customers = weights * odds * (1 + odds) ** -self.discount
            exceeds_target = extra_table_customers + slope * odds > extra_customers
            low = np.where(exceeds_target, low, mid)
            high = np.where(exceeds_target, mid, high)
        mean = -weights / self.discount * np.expm1(-self.discount * np.log1p(odds))
        size_variance = extra_table_customers * (1 + slope * odds) + slope * odds * (
            1 + odds
        )
        trials = np.minimum(
            np.ceil((mean / extra_table_customers) ** 2 * size_variance),
            extra_customers,
        )
        return rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))
