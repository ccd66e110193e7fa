"""A binary linear-chain conditional random field (CRF), vectorised over a batch of sequences.

An item's score for label 1 is linear in its own features and in those of the previous and next items. Sequences are
concatenated into flat arrays, and `lengths` gives the number of items in each.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from blotter.llm.batches import positions_in_runs

# Keeps the products in the forward pass within float64 range.
_MAX_SCORE = 100.0


@dataclass(frozen=True)
class LinearChainCrf:
    """CRF parameters: `weights[feature]` for the previous, current and next item; `transitions[label, next label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's emission score for label 1, which excludes transition scores."""
        prev_scores, emissions, next_scores = (features @ self.weights).T
        has_prev = positions_in_runs(lengths)[1:] > 0
        emissions[1:] += prev_scores[:-1] * has_prev
        emissions[:-1] += next_scores[1:] * has_prev
        return np.clip(emissions, -_MAX_SCORE, _MAX_SCORE)

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1 over all labellings of its sequence."""
        scores = self.scores(features, lengths)
        forward, backward = _forward_backward(scores, self.transitions, lengths)
        return _label_probabilities(forward + backward - scores)[1]


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    l2_penalty: float = 0.05,
    max_iter: int = 80,
) -> LinearChainCrf:
    """Fit a CRF by maximising the conditional log-likelihood of `labels` with L2 regularisation.

    The regularisation term is `l2_penalty` times half the sum of squared parameters. With empty input all parameters
    are zero, so the model predicts a probability of 0.5 for every item.
    """
    # Optimise in whitened feature space, where convergence takes far fewer iterations.
    eigenvalues, eigenvectors = np.linalg.eigh(
        features.T @ features / max(len(features), 1)
    )
    whitening = eigenvectors / np.sqrt(eigenvalues + 1e-3)

    def unpack(params: np.ndarray) -> LinearChainCrf:
        return LinearChainCrf(
            whitening @ params[:-4].reshape(-1, 3), params[-4:].reshape(2, 2)
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack(params)
        loss, grad = negative_log_likelihood(model, features, labels, lengths)
        loss += (
            l2_penalty * ((model.weights**2).sum() + (model.transitions**2).sum()) / 2
        )
        weight_grad = whitening.T @ (grad.weights + l2_penalty * model.weights)
        return loss, np.append(
            weight_grad, grad.transitions + l2_penalty * model.transitions
        )

    return unpack(
        _minimize_lbfgs(objective, np.zeros(3 * features.shape[1] + 4), max_iter)
    )


def negative_log_likelihood(
    model: LinearChainCrf, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> tuple[float, LinearChainCrf]:
    """Return the loss of `model` on labelled sequences, and its gradient packed as a `LinearChainCrf`."""
    scores = model.scores(features, lengths)
    forward, backward = _forward_backward(scores, model.transitions, lengths)
    non_first = np.flatnonzero(positions_in_runs(lengths))
    messages = (
        np.exp(model.transitions)[:, :, None]
        * _label_probabilities(forward[non_first - 1])[:, None, :]
    )

    # The partition function is the product of the per-item normalisers of the forward messages.
    log_incoming = np.zeros((2, len(scores)))
    log_incoming[:, non_first] = np.log(messages.sum(axis=0))
    observed = np.bincount(
        2 * labels[non_first - 1] + labels[non_first], minlength=4
    ).reshape(2, 2)
    log_partition = np.logaddexp(log_incoming[0], log_incoming[1] + scores).sum()
    loss = log_partition - scores @ labels - (observed * model.transitions).sum()

    pairwise = messages * _label_probabilities(backward[non_first])[None, :, :]
    errors = np.zeros((3, len(scores)))
    errors[1] = _label_probabilities(forward + backward - scores)[1] - labels
    errors[0, non_first - 1], errors[2, non_first] = (
        errors[1, non_first],
        errors[1, non_first - 1],
    )
    return loss, LinearChainCrf(
        (errors @ features).T,
        (pairwise / pairwise.sum(axis=(0, 1))).sum(axis=2) - observed,
    )


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each item's forward and backward log-odds. Both include the item's own score."""
    return (
        _forward(scores, transitions, lengths),
        _forward(scores[::-1], transitions.T, lengths[::-1])[::-1],
    )


def _forward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute forward log-odds by a prefix scan of the 2x2 step matrices, in log(n) passes for n items."""
    positions = positions_in_runs(lengths)
    products = np.where(
        positions > 0, np.exp(transitions)[:, :, None], 1.0
    ) * _label_probabilities(scores)
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, indices] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return np.log(products[0, 1] / products[0, 0])


def _label_probabilities(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to the probabilities of labels 0 and 1."""
    odds = np.exp(log_odds)
    return np.stack((1 / (1 + odds), odds / (1 + odds)))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise `objective` using limited-memory BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    for _ in range(max_iter):
        if np.linalg.norm(grad) < 1e-4:
            break
        step = -_apply_inverse_hessian(grad, history)
        # Cap the step size so that trial points stay in the range where the objective can be computed.
        step /= max(1.0, np.abs(step).max() / 10)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * grad @ step:
            step /= 2
        if step @ (trial[1] - grad) > 1e-12:
            history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params


def _apply_inverse_hessian(
    grad: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return grad / np.linalg.norm(grad)
    direction, alphas = grad.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
