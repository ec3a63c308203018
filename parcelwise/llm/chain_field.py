"""Linear-chain conditional random fields over long tables of sequences, in NumPy.

All sequences of a block are laid end to end and cut into rows of equal length. The forward and
backward recursions then advance one column at a time for all rows at once; what enters each
row follows from the products of the rows before it, so the result is exact.
"""

from __future__ import annotations

from typing import Protocol

import numpy as np


class Design(Protocol):
    """Features of each position: their weighted sums, and the way back for gradients."""

    def scores(self, weights: np.ndarray) -> np.ndarray: ...

    def gradient(self, change: np.ndarray) -> np.ndarray: ...


def _sweep(emit: np.ndarray, reset: np.ndarray, step: np.ndarray, first: np.ndarray) -> np.ndarray:
    """State before each position, for a recursion state -> (state * emit) @ step.

    ``emit`` is (n, k); where ``reset`` is set the state before the position is ``first``.
    States are scaled to sum to one.
    """
    n, k = emit.shape
    width = max(1, min(int(n ** 0.5), 512))
    pad = -n % width
    emit = np.concatenate([emit, np.ones((pad, k))]).reshape(-1, width, k)
    reset = np.concatenate([reset, np.zeros(pad, bool)]).reshape(-1, width)
    rows = len(emit)

    def advance(state: np.ndarray, column: int, out: np.ndarray | None = None) -> np.ndarray:
        state = np.where(reset[:, column].reshape(-1, *[1] * (state.ndim - 1)), first, state)
        if out is not None:
            out[:, column] = state
        state = (state * (emit[:, column] if state.ndim == 2 else emit[:, None, column])) @ step
        return state

    product = np.broadcast_to(np.eye(k), (rows, k, k))
    for column in range(width):
        product = advance(product, column)
        product = product / product.sum(axis=(1, 2), keepdims=True)
    entering = np.empty((rows, k))
    state = first
    for row in range(rows):
        entering[row] = state
        state = state @ product[row]
        state = state / state.sum()
    out = np.empty((rows, width, k))
    state = entering
    for column in range(width):
        state = advance(state, column, out)
        state = state / state.sum(axis=1, keepdims=True)
    return out.reshape(-1, k)[:n]


def marginals(scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each position by forward-backward, and expected label pairs.

    ``scores`` and ``transitions`` are log potentials; ``starts`` marks the first position of each sequence.
    A reset matters only through its ratios: a product that spans one has equal rows.
    """
    k = scores.shape[1]
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    step, even = np.exp(transitions), np.full(k, 1 / k)
    ahead = _sweep(emit, starts, step, even)
    ends = np.append(starts[1:], True)
    behind = _sweep(emit[::-1], ends[::-1], step.T, even)[::-1]
    both = ahead * emit * behind
    both /= both.sum(axis=1, keepdims=True)
    inner = np.flatnonzero(~starts[1:]) + 1
    before, after = _filtered(ahead, emit)[inner - 1], (emit * behind)[inner]
    norm = np.einsum("ni,ij,nj->n", before, step, after)
    pairs = np.einsum("ni,nj->ij", before / norm[:, None], after) * step
    return both, pairs


def _filtered(ahead: np.ndarray, emit: np.ndarray) -> np.ndarray:
    state = ahead * emit
    return state / state.sum(axis=1, keepdims=True)


def fit(design: Design, features: int, labels: np.ndarray, starts: np.ndarray, k: int,
        rounds: int = 60, rate: float = 0.1, decay: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Weights (features, k) and transitions (k, k) that maximise the likelihood of ``labels``."""
    parts = [np.zeros((features, k)), np.zeros((k, k))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    truth = np.eye(k)[labels]
    inner = ~starts[1:]
    seen = np.zeros((k, k))
    np.add.at(seen, (labels[:-1][inner], labels[1:][inner]), 1)
    for t in range(1, rounds + 1):
        found, pairs = marginals(design.scores(parts[0]), starts, parts[1])
        slopes = [design.gradient(truth - found) / len(labels) - decay * parts[0], (seen - pairs) / len(labels)]
        for part, (mean, square), slope in zip(parts, moments, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            part += rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return parts[0], parts[1]
