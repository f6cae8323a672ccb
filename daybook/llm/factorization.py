"""A second-order factorization machine for binary classification of sparse rows (Rendle, 2010).

The log-odds of a row x are  b + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j.  Each feature has a
low-dimensional latent vector v, so the model scores every pairwise interaction, including pairs
unseen in training, in time linear in the row's number of non-zero entries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
from numpy.typing import ArrayLike

_BATCH_ROWS = 128
_MIN_EPOCHS, _MIN_STEPS = 6, 600
_WEIGHT_RATE, _FACTOR_RATE = 0.5, 0.05
_WEIGHT_PENALTY, _FACTOR_PENALTY = 0.1, 10
_INIT_SCALE = 0.01
# A feature's latent vector reaches half scale when the feature occurs in this many rows.
_HALF_SCALE_ROWS = 20
# Smaller values are flushed to zero: they have no effect and would produce slow subnormal floats.
_EPSILON = 1e-12


@dataclass(frozen=True)
class SparseRows:
    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def renumbered(self) -> tuple[SparseRows, np.ndarray, np.ndarray]:
        """Return the rows with features reindexed from 0, the original ids, and their counts."""
        counts = np.bincount(self.features)
        feature_ids = np.flatnonzero(counts > 0)
        index_map = np.empty(len(counts), np.int32)
        index_map[feature_ids] = np.arange(len(feature_ids))
        rows = SparseRows(
            self.offsets, index_map[self.features].astype(np.intp), self.values
        )
        return rows, feature_ids, counts[feature_ids].astype(np.float32)

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum `entries` per row. Its last axis has one element per stored entry."""
        totals = np.zeros((*entries.shape[:-1], len(self)), entries.dtype)
        non_empty = np.flatnonzero(np.diff(self.offsets))
        totals[..., non_empty] = np.add.reduceat(
            entries, self.offsets[non_empty], axis=-1
        )
        return totals


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray
    # One column per feature.
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    @classmethod
    def fit(
        cls,
        load_rows: Callable[[np.ndarray], SparseRows],
        labels: np.ndarray,
        scales: np.ndarray,
        rank: int,
    ) -> FactorizationMachine:
        """Minimise the L2-regularised log loss with Adagrad. Training is deterministic.

        `load_rows` returns the rows for the given indices into `labels`. This method keeps only
        one mini-batch in memory at a time.

        `scales` is the expected magnitude of each feature's weight. A weight with a small scale
        is updated slowly and penalised more, which avoids fitting noise. A latent vector's scale
        grows with its feature's frequency, so rare features cannot memorise individual rows.
        """
        rng = np.random.default_rng(0)
        num_features = len(scales)
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        factors = rng.normal(0, _INIT_SCALE, (rank, num_features)).astype(np.float32)
        order = rng.permutation(len(labels))
        batches = (
            np.array_split(order, ceil(len(order) / _BATCH_ROWS)) if len(order) else []
        )
        total_counts = np.zeros(num_features, np.float32)
        for row_indices in batches:
            np.add.at(total_counts, load_rows(row_indices).features, np.float32(1))
        factor_scales = total_counts / (total_counts + _HALF_SCALE_ROWS)
        factors *= factor_scales
        model = cls(np.log([odds]), np.zeros(num_features, np.float32), factors)
        if not 0 < labels.sum() < len(labels):
            return model
        bias_optimizer = _Adagrad(model.bias, _WEIGHT_RATE)
        weight_optimizer = _Adagrad(model.weights, _WEIGHT_RATE)
        factor_optimizers = [_Adagrad(row, _FACTOR_RATE) for row in model.factors]
        for _ in range(max(_MIN_EPOCHS, ceil(_MIN_STEPS / len(batches)))):
            for batch_index in rng.permutation(len(batches)):
                # Update only the batch's features, prorating penalties by its share of occurrences.
                batch, active, counts = load_rows(batches[batch_index]).renumbered()
                batch_labels = labels[batches[batch_index]]
                share = counts / total_counts[active]
                submodel = cls(
                    model.bias,
                    model.weights[active],
                    model.factors.take(active, axis=1),
                )
                grads = submodel._slopes(batch, batch_labels)
                bias_optimizer.step([0], grads[0], 0)
                weight_optimizer.step(
                    active, grads[1], _WEIGHT_PENALTY * share, scales[active]
                )
                for optimizer, grad in zip(factor_optimizers, grads[2]):
                    optimizer.step(
                        active, grad, _FACTOR_PENALTY * share, factor_scales[active]
                    )
        return model

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.factors.take(rows.features, axis=1) * rows.values
        summed = rows.sums(scaled)
        entry_terms = (
            self.weights[rows.features] * rows.values - (scaled**2).sum(axis=0) / 2
        )
        log_odds = self.bias + rows.sums(entry_terms) + (summed**2).sum(axis=0) / 2
        return 1 / (1 + np.exp(-log_odds.clip(-500, 500))), scaled, summed

    def _slopes(self, rows: SparseRows, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the gradients of the summed loss with respect to the bias, weights and factors."""
        probabilities, scaled, summed = self._forward(rows)
        errors = probabilities - labels
        lengths = np.diff(rows.offsets)
        size = len(self.weights)
        linear_grads = errors.astype(np.float32).repeat(lengths) * rows.values
        pairwise_grads = (summed.repeat(lengths, axis=1) - scaled) * linear_grads
        factor_grads = np.array(
            [np.bincount(rows.features, row, size) for row in pairwise_grads]
        )
        return (
            errors.sum(),
            np.bincount(rows.features, linear_grads, size),
            factor_grads.reshape(-1, size),
        )


class _Adagrad:
    """Updates an array in place, with per-element step sizes that decay as gradients accumulate."""

    def __init__(self, values: np.ndarray, rate: float) -> None:
        self._values = values
        self._rate = rate
        self._squares = np.ones_like(values)

    def step(
        self,
        indices: ArrayLike,
        grad: np.ndarray,
        penalty: ArrayLike,
        scales: ArrayLike = 1,
    ) -> None:
        values = self._values[indices]
        grad = grad.astype(values.dtype) * scales + penalty * values / scales
        self._squares[indices] = sum_squares = self._squares[indices] + grad**2
        values -= self._rate * scales * grad / np.sqrt(sum_squares)
        self._values[indices] = values * (abs(values) > _EPSILON)
