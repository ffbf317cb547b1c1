"""Batched inference for a linear-chain conditional random field (Lafferty et al., 2001).

`scores` has one row per word of the concatenated sequences and one column per label. `transitions` has an extra
row and column for the start/end boundary state. Sequences are ordered by descending length and processed together
one position at a time, which avoids padding and truncation.
"""

from __future__ import annotations

import numpy as np


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each word's label on the highest-scoring path through its sequence."""
    boundary = scores.shape[1]
    steps = _word_indices_by_position(lengths)
    viterbi_scores = []
    for word_indices in steps:
        if viterbi_scores:
            step_scores = (
                viterbi_scores[-1][:, None, : len(word_indices)]
                + transitions[:boundary, :boundary, None]
            ).max(axis=0)
        else:
            step_scores = transitions[boundary, :boundary, None].repeat(
                len(word_indices), axis=1
            )
        step_scores += scores.take(word_indices, axis=0).T
        viterbi_scores.append(step_scores - step_scores.max(axis=0))

    labels = np.empty(len(scores), np.intp)
    next_labels = np.full(len(lengths), boundary)
    for word_indices, path_scores in zip(reversed(steps), reversed(viterbi_scores)):
        path_scores += transitions[:boundary].take(
            next_labels[: len(word_indices)], axis=1
        )
        labels[word_indices] = next_labels[: len(word_indices)] = path_scores.argmax(
            axis=0
        )
    return labels


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts with the forward-backward algorithm."""
    boundary = scores.shape[1]
    steps = _word_indices_by_position(lengths)
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    alphas = []
    for word_indices in steps:
        incoming = (
            alphas[-1][: len(word_indices)] @ exp_transitions[:boundary, :boundary]
            if alphas
            else exp_transitions[boundary, :boundary]
        )
        alpha = incoming * exp_scores[word_indices]
        alphas.append(alpha / alpha.sum(axis=1, keepdims=True))

    marginals = np.empty_like(exp_scores)
    expected_counts = np.zeros_like(exp_transitions)
    backward_messages = np.eye(boundary + 1)[np.full(len(lengths), boundary)]
    for word_indices, alpha in zip(reversed(steps), reversed(alphas)):
        next_messages = backward_messages[: len(word_indices)]
        beta = next_messages @ exp_transitions[:boundary].T
        normalizer = (alpha * beta).sum(axis=1, keepdims=True)
        marginals[word_indices] = alpha * beta / normalizer
        expected_counts[:boundary] += (
            (alpha / normalizer).T @ next_messages * exp_transitions[:boundary]
        )
        next_messages[:, :boundary], next_messages[:, boundary] = (
            exp_scores[word_indices] * beta / normalizer,
            0,
        )
    expected_counts[boundary, :boundary] = marginals[steps[0]].sum(axis=0)
    return marginals, expected_counts


def count_transitions(
    labels: np.ndarray, lengths: np.ndarray, boundary: int
) -> np.ndarray:
    """Count the occurrences of each transition in labelled sequences."""
    path = np.insert(labels, np.append(0, lengths.cumsum()), boundary)
    counts = np.zeros((boundary + 1, boundary + 1))
    np.add.at(counts, (path[:-1], path[1:]), 1)
    return counts


def _word_indices_by_position(lengths: np.ndarray) -> list[np.ndarray]:
    """Return, for each position, the index of the word at that position in every sequence long enough to have one."""
    order = np.argsort(-lengths, kind="stable")
    starts = (lengths.cumsum() - lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:count] + position for position, count in enumerate(active_counts)]
