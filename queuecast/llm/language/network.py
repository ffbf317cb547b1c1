"""A bidirectional GRU (Cho et al., 2014) that predicts class probabilities for every byte of a segment.

Segments are batched as the columns of a token matrix, so each time step is vectorized across the batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from queuecast.llm.descent import descend

PADDING = 256
UPDATE, RESET, CANDIDATE = range(3)
# Saturates the update gate at zero, so padding leaves the hidden state unchanged.
CLOSED_GATE_LOGIT = -60.0
DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """GRU weights or their gradients. The first axis of every array except `bias` is the direction."""

    inputs: np.ndarray  # direction, gate, token, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    readout: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class, 1


class StepCache(NamedTuple):
    """Activations from one time step, cached for the backward pass."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


def init_network(
    num_classes: int, hidden_size: int, rng: np.random.Generator
) -> Network:
    inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, hidden_size))
    inputs[:, UPDATE] -= 1
    inputs[:, UPDATE, PADDING] = CLOSED_GATE_LOGIT
    recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
    readout = rng.normal(0, 0.1, (2, num_classes, hidden_size))
    return Network(
        *(
            param.astype(np.float32)
            for param in (inputs, recurrent, readout, np.zeros((num_classes, 1)))
        )
    )


def predict_probabilities(network: Network, tokens: np.ndarray) -> np.ndarray:
    """Return (class, position, segment) probabilities for (position, segment) tokens, with zeros for padding."""
    states = [
        _forward_pass(network, direction, tokens[order])[order]
        for direction, order in enumerate(DIRECTIONS)
    ]
    return _compute_logits(network, states) * (tokens != PADDING)


def compute_gradients(
    network: Network, tokens: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean cross-entropy loss, using each segment's label at all of its positions."""
    caches: list[list[StepCache]] = [[], []]
    states = [
        _forward_pass(network, i, tokens[order], caches[i])[order]
        for i, order in enumerate(DIRECTIONS)
    ]
    grad_logits = _compute_logits(network, states)
    grad_logits[labels, :, np.arange(len(labels))] -= 1
    grad_logits *= (tokens != PADDING) / np.count_nonzero(tokens != PADDING)

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = grad_logits.sum(axis=(1, 2))
    for direction, order in enumerate(DIRECTIONS):
        grads.readout[direction] = np.tensordot(grad_logits, states[direction], 2)
        grad_states = np.tensordot(grad_logits, network.readout[direction], (0, 0))
        grads.inputs[direction], grads.recurrent[direction] = _backprop_through_time(
            network.recurrent[direction],
            tokens[order],
            caches[direction],
            grad_states[order],
        )
    return grads


def fit(
    segments: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    seed: int,
    batch_size: int = 96,
) -> Network:
    """Train on the columns of `segments` using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = init_network(len(class_counts), hidden_size, rng)
    batches = iter(
        rng.choice(
            len(labels),
            (steps, batch_size),
            p=1 / class_counts[labels] / len(class_counts),
        )
    )

    def compute_batch_gradients() -> Network:
        indices = next(batches)
        return compute_gradients(network, segments[:, indices], labels[indices])

    descend(network, compute_batch_gradients, steps, rate=0.08)
    return network


def _forward_pass(
    network: Network,
    direction: int,
    tokens: np.ndarray,
    cache: list[StepCache] | None = None,
) -> np.ndarray:
    """Return the hidden state after each position. Uses in-place operations because it runs on every corpus byte."""
    inputs = network.inputs[direction]
    recurrent = network.recurrent[direction]
    states = np.zeros(
        (len(tokens) + 1, tokens.shape[1], inputs.shape[-1]), inputs.dtype
    )
    for prev_state, next_state, step_tokens in zip(states, states[1:], tokens):
        gates = inputs.take(step_tokens, axis=1)
        hidden_proj = prev_state @ recurrent
        sigmoid_gates = gates[:CANDIDATE]
        candidate = gates[CANDIDATE]
        sigmoid_gates += hidden_proj[:CANDIDATE]
        _sigmoid_in_place(sigmoid_gates)
        candidate += gates[RESET] * hidden_proj[CANDIDATE]
        np.tanh(candidate, out=candidate)
        np.subtract(candidate, prev_state, out=next_state)
        next_state *= gates[UPDATE]
        next_state += prev_state
        if cache is not None:
            cache.append(StepCache(prev_state, gates, hidden_proj[CANDIDATE]))
    return states[1:]


def _backprop_through_time(
    recurrent: np.ndarray,
    tokens: np.ndarray,
    cache: list[StepCache],
    grad_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one direction's input and recurrent weight gradients from its hidden state gradients."""
    grad_inputs = np.empty((3, *grad_states.shape), grad_states.dtype)
    grad_recurrent = np.zeros_like(recurrent)
    grad_hidden = np.zeros_like(grad_states[0])
    recurrent_t = recurrent.transpose(0, 2, 1).copy()
    for position in reversed(range(len(cache))):
        prev_state, (update, reset, candidate), hidden_proj = cache[position]
        grad_hidden = grad_hidden + grad_states[position]
        grad_candidate = grad_hidden * update * (1 - candidate**2)
        grad_update = grad_hidden * (candidate - prev_state) * update * (1 - update)
        grad_gates = np.array(
            [
                grad_update,
                grad_candidate * hidden_proj * reset * (1 - reset),
                grad_candidate,
            ]
        )
        grad_inputs[:, position] = grad_gates
        grad_gates[CANDIDATE] *= reset
        grad_recurrent += prev_state.T @ grad_gates
        grad_hidden = grad_hidden * (1 - update) + (grad_gates @ recurrent_t).sum(
            axis=0
        )
    flat_tokens = tokens.ravel().astype(np.intp)
    grad_by_unit = grad_inputs.reshape(3, len(flat_tokens), -1).transpose(0, 2, 1)
    grad_by_token = np.array(
        [
            [np.bincount(flat_tokens, unit, PADDING + 1) for unit in gate]
            for gate in grad_by_unit
        ]
    )
    return grad_by_token.transpose(0, 2, 1), grad_recurrent


def _compute_logits(network: Network, states: list[np.ndarray]) -> np.ndarray:
    scores = sum(
        readout @ state.transpose(0, 2, 1)
        for readout, state in zip(network.readout, states)
    )
    scores += network.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores.transpose(1, 0, 2)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
