"""A second-order factorization machine for sparse rows (Rendle, "Factorization Machines", 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from txnrisk.llm.words import segment_offsets, segment_ids, segment_positions

BATCH_SIZE = 64
MIN_STEPS = 150
LINEAR_LEARNING_RATE = 0.2
FACTOR_LEARNING_RATE = 0.02
L2_PENALTY = 1e-3
INIT_STDDEV = 0.01
# Adagrad's initial sum of squared gradients, which keeps updates small for rarely seen features.
INITIAL_ACCUMULATOR = 0.1


class SparseRows(NamedTuple):
    """Non-empty rows in CSR format: row i has the `features` and `values` from `bounds[i]` to `bounds[i + 1]`."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = np.repeat(self.bounds[row_indices], sizes) + segment_positions(
            sizes
        )
        return SparseRows(
            segment_offsets(sizes),
            self.features[entry_indices],
            self.values[entry_indices],
        )


@dataclass
class FactorizationMachine:
    """A model with a bias and one `weights` row per feature: the linear weight in column 0, then the latent factors."""

    bias: float
    weights: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.weights.take(rows.features, axis=0) * rows.values[:, None]
        sums = np.add.reduceat(terms, rows.bounds[:-1])
        sum_squares = np.add.reduceat(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.bounds[:-1]
        )
        # Compute the pairwise interactions in linear time as (squared sum - sum of squares) / 2.
        return (
            self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_squares) / 2,
            terms,
            sums,
        )

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return each row's log-odds: the sum of the bias, the linear terms and all pairwise interactions."""
        return self._forward(rows)[0].astype(float)

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        rank: int,
        epochs: int,
        seed: int,
    ) -> FactorizationMachine:
        """Fit a model by minimizing the logistic loss with Adagrad on random mini-batches."""
        rng = np.random.default_rng(seed)
        model = cls(
            0.0, rng.normal(0, INIT_STDDEV, (num_features, rank + 1)).astype(np.float32)
        )
        model.weights[:, 0] = 0
        learning_rates = np.array(
            [LINEAR_LEARNING_RATE] + [FACTOR_LEARNING_RATE] * rank, np.float32
        )
        accumulator = np.full_like(model.weights, INITIAL_ACCUMULATOR)
        bias_accumulator = INITIAL_ACCUMULATOR
        for _ in range(max(epochs * len(labels) // BATCH_SIZE, MIN_STEPS)):
            batch_indices = rng.choice(
                len(labels), min(BATCH_SIZE, len(labels)), replace=False
            )
            batch = rows.take(batch_indices)
            log_odds, terms, sums = model._forward(batch)
            errors = ((1 + np.tanh(log_odds / 2)) / 2 - labels[batch_indices]).astype(
                np.float32
            )
            row_indices = segment_ids(np.diff(batch.bounds))
            entry_grads = sums.take(row_indices, axis=0) - terms
            entry_grads[:, 0] = 1
            entry_grads *= (errors[row_indices] * batch.values)[:, None]
            active_features, inverse = np.unique(batch.features, return_inverse=True)
            gradient = np.column_stack(
                [np.bincount(inverse, column) for column in entry_grads.T]
            ).astype(np.float32)
            gradient += L2_PENALTY * model.weights[active_features]
            accumulator[active_features] += gradient**2
            model.weights[active_features] -= (
                learning_rates * gradient / np.sqrt(accumulator[active_features])
            )
            bias_accumulator += float(errors.sum()) ** 2
            model.bias -= (
                LINEAR_LEARNING_RATE * float(errors.sum()) / bias_accumulator**0.5
            )
        return model
