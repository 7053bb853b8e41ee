"""Weight initialization, embedding gradients and the optimizer shared by both neural networks."""

import numpy as np

Weights = dict[str, np.ndarray]


def random_matrix(
    rng: np.random.Generator, shape: tuple[int, ...], fan_in: int
) -> np.ndarray:
    """Initialize layer weights from a normal distribution with variance `1 / fan_in`."""
    return (rng.standard_normal(shape) / np.sqrt(fan_in)).astype(np.float32)


def embedding_gradient(
    token_ids: np.ndarray, gradients: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Sum the gradients by token id. The first axis is the embedding dimension."""
    token_ids = token_ids.ravel().astype(np.intp)
    sums = [np.bincount(token_ids, row.ravel(), vocab_size) for row in gradients]
    return np.array(sums, np.float32)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates `weights` in place."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99
    # Keeps the moments of unused embeddings from decaying into slow subnormal numbers.
    FLOOR = 1e-12

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        """Apply one Adam update from `gradients` with learning rate `lr`."""
        self._steps += 1
        lr *= (1 - self.SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self.MEAN_DECAY**self._steps
        )
        for name, gradient in gradients.items():
            gradient = gradient + self.FLOOR
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - self.MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - self.SQUARE_DECAY) * (
                gradient * gradient - second_moment
            )
            self._weights[name] -= lr * first_moment / (np.sqrt(second_moment) + 1e-7)
