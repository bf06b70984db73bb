"""Batched forward-backward for linear-chain CRFs. Arrays have one row per position and one column per label."""

from typing import NamedTuple

import numpy as np

_LANE = 128


class Beliefs(NamedTuple):
    """Forward messages, local potentials and backward messages for each position and label."""

    forward: np.ndarray
    local: np.ndarray
    backward: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self.forward * self.local * self.backward
        return joint / (joint @ np.ones((joint.shape[1], 1), joint.dtype))

    def expected_transitions(
        self, transitions: np.ndarray, is_start: np.ndarray
    ) -> np.ndarray:
        """Return the expected transition count for each pair of labels, summed over all sequences."""
        source = (self.forward * self.local)[:-1][~is_start[1:]]
        target = (self.local * self.backward)[1:][~is_start[1:]]
        pairwise = np.exp(transitions)
        return pairwise * (
            (source / ((source @ pairwise) * target).sum(axis=1, keepdims=True)).T
            @ target
        )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> Beliefs:
    """Compute beliefs from log potentials. Sequences are concatenated, and ``is_start`` marks where each begins."""
    local = np.exp(scores - np.ascontiguousarray(scores.T).max(axis=0)[:, None])
    pairwise = np.exp(transitions - transitions.max()).astype(local.dtype)
    is_end = np.roll(is_start, -1)
    return Beliefs(
        _propagate_messages(local, pairwise, is_start),
        local,
        _propagate_messages(local[::-1], pairwise.T, is_end[::-1])[::-1],
    )


def _propagate_messages(
    local: np.ndarray, pairwise: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position, up to a scale factor.

    Positions are split into fixed-length, vectorized lanes, so one long text costs no more than many short ones.
    Each lane starts from the previous lane's last message, and the sweep repeats until those messages converge.
    The influence of the initial message decays quickly, so two sweeps are almost always enough.
    """
    num_positions, num_labels = local.shape
    padding = -num_positions % _LANE
    num_lanes = (num_positions + padding) // _LANE
    local = np.pad(local, [(0, padding), (0, 0)], constant_values=1)
    local = np.ascontiguousarray(
        local.reshape(num_lanes, _LANE, num_labels).transpose(1, 2, 0)
    )
    is_start = np.ascontiguousarray(
        np.pad(is_start, (0, padding)).reshape(num_lanes, _LANE).T
    )
    messages = np.empty_like(local)
    incoming = np.ones((num_labels, num_lanes), local.dtype)
    for _ in range(num_lanes):
        message = incoming
        for position in range(_LANE):
            messages[position] = np.where(is_start[position], 1, message)
            message = pairwise.T @ (messages[position] * local[position])
            message /= message.sum(axis=0)
        incoming, previous_incoming = np.roll(message, 1, axis=1), incoming
        if np.allclose(incoming, previous_incoming, rtol=1e-5, atol=0):
            break
    return messages.transpose(2, 0, 1).reshape(-1, num_labels)[:num_positions]
