"""Loopy belief propagation on a graph whose nodes share a small label set."""

from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 20
TOLERANCE = 1e-3


class Edges(NamedTuple):
    """Edges from ``left`` to ``right`` nodes. All edges of a ``family`` share one table of potentials."""

    left: np.ndarray
    right: np.ndarray
    family: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)


def propagate_beliefs(
    unary: np.ndarray, pairwise: np.ndarray, edges: Edges
) -> tuple[np.ndarray, np.ndarray]:
    """Return sum-product marginals and the expected count of each label pair per edge family.

    ``unary`` holds log potentials indexed by (label, node), and ``pairwise`` by (family, left label, right label).
    The result is exact on acyclic graphs. Each iteration only updates messages from nodes whose belief has changed.
    """
    num_edges = len(edges.left)
    senders = np.append(edges.left, edges.right)
    receivers = np.append(edges.right, edges.left)
    potentials = np.exp(
        np.concatenate([pairwise.transpose(0, 2, 1), pairwise]), dtype=unary.dtype
    )
    potential_ids = np.append(edges.family, edges.family + len(pairwise))
    reverse_ids = np.roll(np.arange(2 * num_edges), num_edges)

    beliefs = unary.copy()
    messages = np.zeros((len(unary), 2 * num_edges), unary.dtype)

    def compute_cavities(edge_ids: np.ndarray) -> np.ndarray:
        """Return each sender's cavity distribution: its belief excluding the message from the receiver."""
        return _softmax(
            beliefs.take(senders[edge_ids], axis=1)
            - messages.take(reverse_ids[edge_ids], axis=1)
        )

    needs_update = np.ones(2 * num_edges, bool)
    for _ in range(MAX_ITERATIONS):
        for potential_id, potential in enumerate(potentials):
            edge_ids = np.flatnonzero(needs_update & (potential_ids == potential_id))
            new_messages = np.log(potential @ compute_cavities(edge_ids))
            deltas = new_messages - new_messages[0] - messages.take(edge_ids, axis=1)
            for belief, message, delta in zip(beliefs, messages, deltas):
                message[edge_ids] += delta
                np.add.at(belief, receivers[edge_ids], delta)
            belief_changed = np.zeros(unary.shape[1], bool)
            belief_changed[
                receivers[edge_ids[np.abs(deltas).max(axis=0) > TOLERANCE]]
            ] = True
            needs_update[edge_ids] = False
            needs_update |= belief_changed[senders]
        if not needs_update.any():
            break

    expected_counts = np.zeros(pairwise.shape)
    for family, potential in enumerate(potentials[len(pairwise) :]):
        edge_ids = np.flatnonzero(edges.family == family)
        left = compute_cavities(edge_ids)
        right = compute_cavities(edge_ids + num_edges)
        expected_counts[family] = potential * (
            (left / np.sum(left * (potential @ right), axis=0)) @ right.T
        )
    return _softmax(beliefs), expected_counts
