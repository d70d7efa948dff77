"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

The score of a label sequence is the sum of the emission scores of the items labelled 1, plus
`coupling` for each adjacent pair with the same label. An item's emission score (`evidence`) is
linear in its own features and those of the previous and next items. All sequences are concatenated
into one array and delimited by offsets.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from ordermill.llm.tasks import prefix_scan

# Clip emission scores to this magnitude so that products of probabilities cannot underflow.
_MAX_LOG_ODDS = 40.0
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF whose `weights` have a row per feature and current, previous and next item columns."""

    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1 given its full sequence."""
        return _ForwardBackward(self, features, _has_predecessor(offsets)).marginals


def fit_crf(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Fit a CRF to per-item labels by maximizing the L2-regularized log-likelihood."""
    has_prev = _has_predecessor(offsets)
    num_agreements = np.count_nonzero(has_prev & (labels == np.roll(labels, 1)))

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            params[:-1].reshape(-1, 3),
            float(np.clip(params[-1], -_MAX_LOG_ODDS, _MAX_LOG_ODDS)),
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        posterior = _ForwardBackward(model, features, has_prev)
        loss = (
            posterior.log_partition()
            - labels @ posterior.evidence
            - model.coupling * num_agreements
        )
        error = posterior.marginals - labels
        context_errors = np.stack(
            [error, np.roll(error * has_prev, -1), np.roll(error, 1) * has_prev]
        )
        weight_gradient = (context_errors.astype(features.dtype) @ features).T
        gradient = np.append(
            weight_gradient, has_prev @ posterior.agreement() - num_agreements
        )
        return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    return build_model(
        _minimize_lbfgs(loss_and_gradient, np.zeros(3 * features.shape[1] + 1), 1e-4)
    )


class _ForwardBackward:
    """Forward and backward messages, stored as log-odds that include each item's emission score."""

    def __init__(
        self, model: LinearChainCRF, features: np.ndarray, has_prev: np.ndarray
    ):
        current_scores, prev_scores, next_scores = (
            features @ model.weights.astype(features.dtype)
        ).T
        emissions = (
            current_scores
            + np.roll(prev_scores, 1) * has_prev
            + np.roll(next_scores * has_prev, -1)
        )
        self.evidence = np.clip(emissions.astype(float), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        self._bonus = np.exp(model.coupling * has_prev)
        self._forward = _compute_messages(self.evidence, self._bonus)
        self._backward = _compute_messages(
            self.evidence[::-1], np.roll(self._bonus, -1)[::-1]
        )[::-1]
        self.marginals = _sigmoid(self._forward + self._backward - self.evidence)

    def log_partition(self) -> float:
        """Return the log partition function: the log of the total weight of all label sequences."""
        prev_prob = _sigmoid(np.roll(self._forward, 1))
        gain = self._bonus - 1
        normalizers = (
            1 + gain * (1 - prev_prob) + (1 + gain * prev_prob) * np.exp(self.evidence)
        )
        return np.log(normalizers).sum()

    def agreement(self) -> np.ndarray:
        """Return the probability that each item has the same label as its predecessor."""
        prev_prob = _sigmoid(np.roll(self._forward, 1))
        current_prob = _sigmoid(self._backward)
        same_prob = prev_prob * current_prob + (1 - prev_prob) * (1 - current_prob)
        return self._bonus * same_prob / (self._bonus * same_prob + 1 - same_prob)


def _compute_messages(
    emissions: np.ndarray, transition_weight: np.ndarray
) -> np.ndarray:
    """Compute the messages in one direction as prefix products of transfer matrices.

    The first matrix of a sequence has identical rows, so earlier sequences do not affect it.
    """

    def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        a, b, c, d = left.T
        e, f, g, h = right.T
        product = np.stack([a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h])
        return (product / (product[0] + product[1])).T

    odds = np.exp(emissions)
    transfer_matrices = np.stack(
        [transition_weight, odds, np.ones_like(odds), transition_weight * odds], axis=1
    )
    products = prefix_scan(transfer_matrices, multiply)
    return np.log(products[:, 1] / products[:, 0])


def _has_predecessor(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the items that have a predecessor in their sequence."""
    has_prev = np.ones(offsets[-1] + 1, bool)
    has_prev[offsets] = False
    return has_prev[:-1]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run L-BFGS with backtracking until the relative loss reduction is at most `tolerance`."""
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        step = -direction
        while (trial := objective(params + step))[0] > loss + 1e-4 * step @ gradient:
            step /= 2
        if loss - trial[0] <= tolerance * max(abs(loss), 1):
            return params + step
        if step @ (trial[1] - gradient) > 0:
            history = [*history, (step, trial[1] - gradient)][-_LBFGS_HISTORY_SIZE:]
        params, (loss, gradient) = params + step, trial
