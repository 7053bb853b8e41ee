"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling.

Segments of equal length are batched as a matrix with one row per position and one column per
segment. The forward and backward directions are computed together, along an axis of length two.
"""

from collections.abc import Iterator

import numpy as np

from floodmark.llm.learning import Weights, embedding_gradient, random_matrix

PADDING = 256


def init_weights(
    rng: np.random.Generator, n_labels: int, state_size: int, embedding_size: int
) -> Weights:
    """Initialize the weights. Each step takes the hidden state, byte embedding and a bias term."""
    n_inputs = state_size + embedding_size + 1
    gates = random_matrix(rng, (2, 2 * state_size, n_inputs), 4 * n_inputs)
    # Bias the update gates low so the hidden state carries context across words from the start.
    gates[:, state_size:, -1] = np.linspace(-1.5, 0.5, state_size)
    return {
        "embedding": random_matrix(rng, (embedding_size, PADDING + 1), 4),
        "gates": gates,
        "proposal": random_matrix(rng, (2, state_size, n_inputs), n_inputs),
        "output": random_matrix(rng, (2, n_labels, state_size), 2 * state_size),
        "bias": np.zeros((n_labels, 1), np.float32),
    }


def label_probabilities(weights: Weights, segments: np.ndarray) -> np.ndarray:
    """Return the predicted probabilities, indexed by position, label and segment."""
    steps = _steps(weights, _embed(weights, segments))
    return _bidirectional_softmax(
        weights, np.stack([weights["output"] @ state for _, _, state in steps])
    )


def loss_gradients(
    weights: Weights, segments: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean per-byte cross-entropy by backpropagation through time."""
    embedded = _embed(weights, segments)
    gates, candidates, states = map(np.stack, zip(*_steps(weights, embedded)))
    state_size = states.shape[2]
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    reset_gates = gates[:, :, :state_size]
    update_gates = gates[:, :, state_size:]

    loss_mask = segments != PADDING
    d_logits = _bidirectional_softmax(weights, weights["output"] @ states)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= loss_mask[:, None] / loss_mask.sum()
    d_direction_logits = _stack_bidirectional(d_logits)
    d_states = weights["output"].mT @ d_direction_logits

    # Start with the local derivatives; each step multiplies in its upstream gradient.
    d_candidates = update_gates * (1 - candidates * candidates)
    d_gates = (
        2
        * gates
        * (1 - gates)
        * np.concatenate([prev_states, candidates - prev_states], axis=2)
    )
    d_state = np.zeros_like(states[0])
    for step in reversed(range(len(segments))):
        d_state += d_states[step]
        d_candidates[step] *= d_state
        d_reset_state = weights["proposal"][:, :, :state_size].mT @ d_candidates[step]
        d_gates[step, :, :state_size] *= d_reset_state
        d_gates[step, :, state_size:] *= d_state
        d_state += d_reset_state * reset_gates[step] - d_state * update_gates[step]
        d_state += weights["gates"][:, :, :state_size].mT @ d_gates[step]

    d_inputs = weights["gates"][:, :, state_size:-1].mT @ d_gates
    d_inputs += weights["proposal"][:, :, state_size:-1].mT @ d_candidates
    d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
    shared_inputs = [_stack_bidirectional(embedded), np.ones_like(states[:, :, :1])]
    return {
        "embedding": embedding_gradient(segments, d_embedded, PADDING + 1),
        "gates": (
            d_gates @ np.concatenate([prev_states, *shared_inputs], axis=2).mT
        ).sum(0),
        "proposal": (
            d_candidates
            @ np.concatenate([reset_gates * prev_states, *shared_inputs], axis=2).mT
        ).sum(0),
        "output": (d_direction_logits @ states.mT).sum(0),
        "bias": d_logits.sum((0, 2))[:, None],
    }


def _embed(weights: Weights, segments: np.ndarray) -> np.ndarray:
    return weights["embedding"].T.take(segments, axis=0).mT


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _bidirectional_softmax(
    weights: Weights, direction_logits: np.ndarray
) -> np.ndarray:
    """Sum the forward and backward logits at each position, add the bias and apply softmax."""
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + weights["bias"]
    logits -= logits.max(1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs *= 1 / probs.sum(1, keepdims=True)
    return probs


def _steps(weights: Weights, embedded: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the gate activations, candidate state and new hidden state at each time step."""
    _, state_size, n_inputs = weights["proposal"].shape
    inputs = np.ones((2, n_inputs, embedded.shape[2]), embedded.dtype)
    state = np.zeros_like(inputs[:, :state_size])
    embedded = np.ascontiguousarray(embedded)
    for forward, backward in zip(embedded, embedded[::-1]):
        inputs[:, :state_size], inputs[0, state_size:-1], inputs[1, state_size:-1] = (
            state,
            forward,
            backward,
        )
        # (1 + tanh x) / 2 equals sigmoid(2x) and cannot overflow.
        gates = weights["gates"] @ inputs
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        inputs[:, :state_size] *= gates[:, :state_size]
        candidate = weights["proposal"] @ inputs
        np.tanh(candidate, out=candidate)
        delta = candidate - state
        delta *= gates[:, state_size:]
        state = np.add(state, delta, out=delta)
        yield gates, candidate, state
