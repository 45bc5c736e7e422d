"""A linear-chain CRF over batches of equal-length windows.

Emission scores have shape (position, tag, window), tags (position, window), and transitions (from, to).
"""

from itertools import pairwise

import numpy as np

OUTSIDE_TAG = 0


def compute_nll_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of the tags and its gradients with respect to scores and transitions."""
    scores = scores.astype(np.float64) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty(tags.shape)
    for t in range(len(scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_scores /= scales[:, None]
    for t in range(len(scores) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])

    one_hot_tags = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
        np.float64
    )
    observed_transitions = _pair_counts(one_hot_tags[:-1], one_hot_tags[1:])
    expected_transitions = exp_transitions * _pair_counts(
        forward[:-1], (exp_scores * backward)[1:]
    )
    loss = (
        np.log(scales).sum()
        - (one_hot_tags * scores).sum()
        - (observed_transitions * transitions).sum()
    )
    return (
        float(loss),
        forward * backward - one_hot_tags,
        expected_transitions - observed_transitions,
    )


def decode_tags(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each window's most likely tags, running Viterbi only on windows that may contain an entity."""
    tags = np.full((len(scores), scores.shape[2]), OUTSIDE_TAG, np.uint8)
    if (is_candidate := _may_contain_entity(scores, transitions)).any():
        tags[:, is_candidate] = viterbi(scores[:, :, is_candidate], transitions)
    return tags


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each window's most likely tags using exact Viterbi decoding."""
    path_scores = scores.copy()
    for t in range(1, len(scores)):
        path_scores[t] += (path_scores[t - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty((len(scores), scores.shape[2]), np.uint8)
    tags[-1] = path_scores[-1].argmax(axis=0)
    for t in range(len(scores) - 2, -1, -1):
        tags[t] = (path_scores[t] + transitions[:, tags[t + 1]]).argmax(axis=0)
    return tags


def _may_contain_entity(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Flag windows where an entity span could outscore the all-outside path. Most windows have no such span.

    A span's gain is bounded above using the best entity tag's margin at each position and the highest
    transition scores. A span at a window boundary has no transition on that side.
    """
    relative = transitions - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    max_entry = relative[OUTSIDE_TAG, 1:].max()
    max_inside = relative[1:, 1:].max()
    max_exit = relative[1:, OUTSIDE_TAG].max()
    gains = scores[:, 1:].max(axis=1) - scores[:, OUTSIDE_TAG]
    for prev_gain, gain in pairwise(gains):
        gain += np.maximum(prev_gain + max_inside, max_entry)
    gains[:-1] += max_exit
    return gains.max(axis=0) >= 0


def _pair_counts(from_weights: np.ndarray, to_weights: np.ndarray) -> np.ndarray:
    return (from_weights @ to_weights.transpose(0, 2, 1)).sum(axis=0)
