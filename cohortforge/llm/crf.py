"""A binary linear-chain conditional random field, vectorized over sequences (Lafferty et al., 2001).

Sequences are concatenated into one array. An ``emission`` is the score of tag 1 at one token, and
``transitions[i, j]`` is the score of moving from tag ``i`` to tag ``j``. Each sequence starts with
a transition from tag 0.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Clip emissions to avoid overflow. The tag probability is already saturated at this score.
MAX_EMISSION = 40.0
LBFGS_HISTORY_SIZE = 10

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class Posterior(NamedTuple):
    """Per-token marginal probability of tag 1, and the forward odds of tag 1 at the previous and current token."""

    marginals: np.ndarray
    odds_before: np.ndarray
    odds: np.ndarray


def forward_backward(
    emissions: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute exact marginals for all tokens. ``is_first`` marks the first token of each sequence."""
    (t00, t01), (t10, t11) = np.exp(transitions)
    emission_odds = np.exp(np.clip(emissions, -MAX_EMISSION, MAX_EMISSION))
    has_prev = ~is_first
    forward = _scan_recurrence(
        emission_odds * t11 * has_prev,
        emission_odds * t01,
        t10 * has_prev,
        np.full(len(emission_odds), t00),
    )
    # In the backward pass, each token's message comes from its successor. A sequence's last token has odds of 1.
    next_odds = np.roll(emission_odds * has_prev, -1)[::-1]
    has_next = np.roll(has_prev, -1)[::-1]
    backward = _scan_recurrence(
        next_odds * t11,
        np.where(has_next, t10, t00),
        next_odds * t01,
        np.full(len(emission_odds), t00),
    )
    odds = forward * backward[::-1]
    return Posterior(odds / (1 + odds), np.roll(forward, 1) * has_prev, forward)


def crf_loss_and_gradients(
    emissions: np.ndarray,
    is_first: np.ndarray,
    transitions: np.ndarray,
    tags: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of the gold ``tags`` and its gradients w.r.t. emissions and transitions."""
    marginals, prev_odds, odds = forward_backward(emissions, is_first, transitions)
    (t00, t01), (t10, t11) = np.exp(transitions)
    log_partition = (
        np.log(t00 + t10 * prev_odds).sum()
        + np.log1p(odds[np.roll(is_first, -1)]).sum()
    )
    expected_10 = ((1 - marginals) * t10 * prev_odds / (t00 + t10 * prev_odds)).sum()
    expected_11 = (marginals * t11 * prev_odds / (t01 + t11 * prev_odds)).sum()
    expected_ones = marginals.sum()
    expected = np.array(
        [
            [len(tags) - expected_ones - expected_10, expected_ones - expected_11],
            [expected_10, expected_11],
        ]
    )
    observed = np.bincount(
        2 * (np.roll(tags, 1) & ~is_first) + tags, minlength=4
    ).reshape(2, 2)
    gold_score = (
        np.clip(emissions[tags], -MAX_EMISSION, MAX_EMISSION).sum()
        + (observed * transitions).sum()
    )
    return log_partition - gold_score, marginals - tags, expected - observed


def minimize(
    objective: Objective,
    initial_weights: np.ndarray,
    preconditioner: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. ``preconditioner`` approximates the inverse Hessian diagonal."""
    weights, (loss, gradient) = initial_weights, objective(initial_weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = direction * preconditioner
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff * preconditioner @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        # Cap the step size: weights are log-odds and should not move by more than a few units per step.
        direction /= max(np.abs(direction).max(initial=0) / 4, 1)
        while True:
            if -(gradient @ direction) < 1e-6 * (1 + loss):
                return weights
            new_loss, new_gradient = objective(weights + direction)
            if new_loss <= loss + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        weights = weights + direction
        loss = new_loss
        gradient = new_gradient
    return weights


def _scan_recurrence(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return all values of the recurrence ``x = (a * x + b) / (c * x + d)``, starting from 0.

    With two tags a message is a single ratio, and each token applies a Möbius transformation to it.
    These are closed under composition, so a recursive prefix scan replaces a loop over the tokens.
    """
    if len(a) < 2:
        return b / d
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + d[odd] * d[even] + a[odd] * a[even])
    values = np.empty(len(a))
    values[0] = b[0] / d[0]
    values[odd] = _scan_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd] * d[even]) * scale,
        (c[odd] * a[even] + d[odd] * c[even]) * scale,
        (c[odd] * b[even] + d[odd] * d[even]) * scale,
    )
    prev_values = values[1:-1:2]
    values[2::2] = (a[2::2] * prev_values + b[2::2]) / (c[2::2] * prev_values + d[2::2])
    return values
