"""Batched forward-backward inference for a linear-chain conditional random field."""

from dataclasses import dataclass

import numpy as np

_LANE_STEPS = 128
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Posterior:
    """``labels[l, t]`` is the probability of label ``l`` at step ``t``; ``moves`` holds expected transition counts."""

    labels: np.ndarray
    moves: np.ndarray


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> Posterior:
    """Compute the posterior for concatenated sequences, each beginning where ``is_start`` is true.

    ``emissions[label, step]`` and ``transitions[from, to]`` are positive potentials, not log-potentials.
    """
    alpha = _forward_messages(emissions, transitions.T, is_start)
    beta = _forward_messages(
        emissions[:, ::-1], transitions, np.roll(is_start, -1)[::-1]
    )[:, ::-1]
    alpha *= emissions
    marginals = alpha * beta
    marginals /= marginals.sum(axis=0)
    left = alpha[:, :-1]
    right = beta[:, 1:] * emissions[:, 1:]
    right *= ~is_start[1:] / (transitions.T @ left * right).sum(axis=0)
    return Posterior(marginals, transitions * (left @ right.T))


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position.

    The chain is split into fixed-size chunks that are processed in parallel, regardless of sequence lengths. Each
    chunk starts from the preceding chunk's final message in the previous iteration. The result is exact after one
    iteration per chunk, but the initial message's influence decays along the chain, so it usually converges in two.
    """
    num_labels, length = emissions.shape
    num_chunks = -(-length // _LANE_STEPS)
    padding = num_chunks * _LANE_STEPS - length
    chunked = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1).reshape(
        num_labels, num_chunks, _LANE_STEPS
    )
    chunked = np.ascontiguousarray(chunked.transpose(2, 0, 1))
    resets = [
        np.flatnonzero(row)
        for row in np.pad(is_start, (0, padding)).reshape(num_chunks, _LANE_STEPS).T
    ]
    incoming = np.empty_like(chunked)
    initial = np.ones((num_labels, num_chunks), emissions.dtype)
    for _ in range(num_chunks):
        message = initial
        for step_incoming, step_emissions, step_resets in zip(
            incoming, chunked, resets
        ):
            np.matmul(transitions, message, out=step_incoming)
            step_incoming[:, step_resets] = 1
            message = step_incoming * step_emissions
            message /= message.sum(axis=0)
        initial, prev_initial = np.roll(message, 1, axis=1), initial
        if np.abs(initial - prev_initial).max() < _CONVERGENCE_TOLERANCE:
            break
    return incoming.transpose(1, 2, 0).reshape(num_labels, num_chunks * _LANE_STEPS)[
        :, :length
    ]
