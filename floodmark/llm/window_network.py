"""A feed-forward network that predicts a masked word from its left and right context.

`contexts` is a matrix of token IDs with one row per context position and one column per masked
word. Each layer's last input is the constant 1, which folds its bias into the matrix product.

`paths` describes a hierarchical softmax, with one row per internal node between a word's class and
the word. It holds the relative frequency of the branch taken, negated for a left branch. The network
adds an offset to each branch's log odds. Without `paths`, only the class is predicted.
"""

from collections.abc import Iterator

import numpy as np

from floodmark.llm.learning import Weights, embedding_gradient, random_matrix

# Matrix products with this many columns fit in the CPU cache, which halves the time per column.
_COLUMNS_PER_BATCH = 256
_SAFE_EXPONENT = 80


def initial_weights(
    rng: np.random.Generator,
    vocab_size: int,
    context_size: int,
    class_counts: np.ndarray,
    embedding_size: int,
    hidden_size: int,
    n_forks: int = 0,
) -> Weights:
    """Initialise the weights so that the untrained network predicts the class priors."""
    input_size = context_size * embedding_size
    output = np.zeros((len(class_counts), hidden_size + 1), np.float32)
    output[:, -1] = np.log(class_counts / class_counts.sum())
    return {
        "embedding": random_matrix(rng, (embedding_size, vocab_size), embedding_size),
        "hidden": np.pad(
            random_matrix(rng, (hidden_size, input_size), input_size), ((0, 0), (0, 1))
        ),
        "output": output,
        "forks": np.zeros((n_forks, hidden_size + 1), np.float32),
    }


def log_probabilities(
    weights: Weights,
    contexts: np.ndarray,
    classes: np.ndarray,
    paths: np.ndarray | None = None,
) -> np.ndarray:
    """Return each true class's log probability, plus the path's log gain over its prior."""
    class_probs, path_gains = np.zeros((2, len(classes)), weights["output"].dtype)
    for batch, _, hidden, exp_logits, exp_sums in _forward(weights, contexts):
        class_probs[batch] = (
            exp_logits[classes[batch], np.arange(len(exp_sums))] / exp_sums
        )
        if paths is not None:
            path_gains[batch] = -np.log(
                np.add(*_branch_odds(weights, hidden, paths[:, batch]))
            ).sum(0)
    return (
        np.log(np.maximum(class_probs, np.finfo(class_probs.dtype).tiny)) + path_gains
    )


def loss_gradients(
    weights: Weights,
    contexts: np.ndarray,
    classes: np.ndarray,
    paths: np.ndarray | None = None,
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss."""
    embedding_size, vocab_size = weights["embedding"].shape
    d_embedded = np.empty((embedding_size * len(contexts), len(classes)))
    grads = {"hidden": 0, "output": 0}
    w_hidden_t, w_output_t = (weights[name][:, :-1].T.copy() for name in grads)
    grads["forks"], w_forks_t = (
        np.zeros_like(weights["forks"]),
        weights["forks"][:, :-1].T.copy(),
    )
    for batch, inputs, hidden, d_logits, exp_sums in _forward(weights, contexts):
        d_logits *= 1 / exp_sums
        d_logits[classes[batch], np.arange(len(exp_sums))] -= 1
        d_hidden = w_output_t @ d_logits
        hidden_t = hidden.T.copy()
        if paths is not None:
            taken_odds, other_odds = _branch_odds(weights, hidden, paths[:, batch])
            d_offsets = (
                paths[:, batch] / -taken_odds * other_odds / (taken_odds + other_odds)
            )
            d_hidden += w_forks_t @ d_offsets
            grads["forks"] += d_offsets @ hidden_t
        d_hidden *= 1 - np.square(hidden[:-1])
        grads["output"] += d_logits @ hidden_t
        grads["hidden"] += d_hidden @ inputs.T.copy()
        d_embedded[:, batch] = w_hidden_t @ d_hidden
    grads_by_dimension = d_embedded.reshape(embedding_size, -1)
    grads["embedding"] = embedding_gradient(contexts, grads_by_dimension, vocab_size)
    return {name: grad / len(classes) for name, grad in grads.items()}


def _branch_odds(
    weights: Weights, hidden: np.ndarray, paths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the unnormalised probabilities of the branch taken and its sibling at each node."""
    priors = abs(paths)
    other_offsets = weights["forks"] @ hidden * (paths / -priors)
    return priors, (1 - priors) * np.exp(np.minimum(other_offsets, _SAFE_EXPONENT))


def _forward(weights: Weights, contexts: np.ndarray) -> Iterator[tuple]:
    """Yield each batch's slice, both layers' inputs, and the softmax numerators and denominators."""
    embedding = weights["embedding"]
    output = weights["output"]
    # Hidden activations lie in [-1, 1], so the weights alone determine whether exp can overflow.
    may_overflow = abs(output).sum(1).max() > _SAFE_EXPONENT
    ones = np.ones(len(output), output.dtype)
    inputs = np.empty((0, 0))
    for start in range(0, contexts.shape[1], _COLUMNS_PER_BATCH):
        batch = slice(start, start + _COLUMNS_PER_BATCH)
        token_ids = contexts[:, batch].astype(np.intp)
        if inputs.shape[1] != token_ids.shape[1]:
            inputs = np.ones(
                (weights["hidden"].shape[1], token_ids.shape[1]), output.dtype
            )
            hidden = np.ones((output.shape[1], token_ids.shape[1]), output.dtype)
        embedding.take(
            token_ids,
            axis=1,
            mode="wrap",
            out=inputs[:-1].reshape(-1, *token_ids.shape),
        )
        np.tanh(weights["hidden"] @ inputs, out=hidden[:-1])
        scores = output @ hidden
        if may_overflow:
            scores -= scores.max(0)
        np.exp(scores, out=scores)
        yield batch, inputs, hidden, scores, ones @ scores
