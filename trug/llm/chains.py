"""Exact linear-chain inference over batches of texts: Viterbi decoding and marginals."""

from collections.abc import Callable

import numpy as np

# The words of a batch are split into contiguous lanes of this length, and each step is vectorised across lanes.
LANE = 128


def first_word_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the first word of each text, given the word ``counts`` per text."""
    is_first = np.zeros(counts.sum(), bool)
    is_first[(np.cumsum(counts) - counts)[counts > 0]] = True
    return is_first


def find_label_runs(
    labels: np.ndarray, reset_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of equal labels. ``reset_mask`` forces the start of a new run."""
    is_run_start = reset_mask.copy()
    is_run_start[1:] |= labels[1:] != labels[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.append(run_starts, len(labels))[1:] - 1


def solve_recurrence(
    step: Callable, inputs: np.ndarray, counts: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Compute the columns ``state[t] = step(state[t - 1], inputs[t])``, resetting to ``initial`` for each text.

    All lanes first run speculatively from ``initial``. A lane is recomputed whenever the previous lane's final
    state changes, stopping once it matches its stored states. States converge quickly regardless of their starting
    value, so very long texts cost no more per word than short ones. The result equals that of a sequential loop.
    """
    length = inputs.shape[1]
    initial = initial[:, None]
    num_lanes = -(-length // LANE)

    def split_into_lanes(values: np.ndarray) -> np.ndarray:
        padded = np.pad(values, [(0, 0), (0, num_lanes * LANE - length)])
        return np.ascontiguousarray(
            padded.reshape(len(values), num_lanes, LANE).transpose(2, 0, 1)
        )

    inputs = split_into_lanes(inputs)
    reset_mask = split_into_lanes(first_word_mask(counts)[None])
    states = np.empty((LANE, len(initial), num_lanes), initial.dtype)
    state = start_states = np.repeat(initial, num_lanes, axis=1)
    for t in range(LANE):
        state = states[t] = step(np.where(reset_mask[t], initial, state), inputs[t])
    while len(
        stale_lanes := 1
        + np.flatnonzero((states[-1, :, :-1] != start_states[:, 1:]).any(axis=0))
    ):
        state = start_states[:, stale_lanes] = states[-1][:, stale_lanes - 1]
        for t in range(LANE):
            state = step(
                np.where(reset_mask[t][:, stale_lanes], initial, state),
                inputs[t][:, stale_lanes],
            )
            if np.array_equal(state, states[t][:, stale_lanes]):
                break
            states[t][:, stale_lanes] = state
    return states.transpose(1, 2, 0).reshape(len(initial), -1)[:, :length]


def viterbi(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Return each word's label on the highest-scoring path through its text.

    ``scores`` has one row of finite values per label, and each label change costs ``penalty``. Ties are broken by
    keeping the current label, then by choosing the lowest label.
    """

    def forward_step(
        path_scores: np.ndarray, emission_scores: np.ndarray
    ) -> np.ndarray:
        path_scores = np.maximum(path_scores, -penalty) + emission_scores
        return path_scores - path_scores.max(axis=0)

    def backtrack_step(next_label: np.ndarray, path_scores: np.ndarray) -> np.ndarray:
        keep_label = (next_label >= 0) & (
            np.take_along_axis(path_scores, next_label, axis=0) >= -penalty
        )
        return np.where(keep_label, next_label, path_scores.argmax(axis=0))

    relative_scores = solve_recurrence(
        forward_step, scores, counts, np.zeros(len(scores), scores.dtype)
    )
    return solve_recurrence(
        backtrack_step, relative_scores[:, ::-1], counts[::-1], np.array([-1])
    )[0, ::-1]


def forward_backward(
    scores: np.ndarray, counts: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals of a binary chain: P(word is tagged) and P(word and next word are both tagged).

    A label sequence's log weight is the sum of its tagged words' ``scores`` plus ``coupling`` per adjacent tagged pair.
    """
    odds = np.exp(np.clip(scores, -50, 50), dtype=np.float64)
    pair_potential = np.exp(coupling)

    def update_odds(previous_odds: np.ndarray, word_odds: np.ndarray) -> np.ndarray:
        return word_odds * (1 + pair_potential * previous_odds) / (1 + previous_odds)

    forward = solve_recurrence(update_odds, odds[None], counts, np.zeros(1))[0]
    backward = solve_recurrence(
        update_odds, odds[None, ::-1], counts[::-1], np.zeros(1)
    )[0, ::-1]
    next_backward = np.roll(np.where(first_word_mask(counts), 0, backward), -1)
    marginal_odds = forward * backward / odds
    pair_weight = pair_potential * forward * next_backward
    return marginal_odds / (1 + marginal_odds), pair_weight / (
        1 + forward + next_backward + pair_weight
    )
