"""Check the analytic gradients of the GRU and window network against finite differences."""

import numpy as np
import pytest

from floodmark.llm import gru, window_network


def assert_gradients(weights, loss_fn, gradient_fn):
    rng = np.random.default_rng(1)
    weights = {
        name: value + rng.normal(0, 0.3, value.shape) for name, value in weights.items()
    }
    gradients = gradient_fn(weights)
    assert gradients.keys() == weights.keys()
    for name, value in weights.items():
        delta = 1e-6 * rng.standard_normal(value.shape)
        loss_diff = loss_fn(weights | {name: value + delta}) - loss_fn(
            weights | {name: value - delta}
        )
        assert (gradients[name] * delta).sum() == pytest.approx(
            loss_diff / 2, rel=1e-4, abs=0
        ), name


def test_backpropagation_through_time():
    rng = np.random.default_rng(0)
    segments = rng.integers(0, 256, (9, 5))
    labels = rng.integers(0, 3, 5)
    segments[6:, 2] = gru.PADDING

    def compute_loss(weights):
        target_probs = gru.label_probabilities(weights, segments)[
            :, labels, np.arange(5)
        ]
        return -np.log(target_probs[segments != gru.PADDING]).mean()

    initial_weights = gru.init_weights(rng, n_labels=3, state_size=4, embedding_size=3)
    assert_gradients(
        initial_weights,
        compute_loss,
        lambda weights: gru.loss_gradients(weights, segments, labels),
    )


def test_gru_uses_bidirectional_context():
    weights = gru.init_weights(np.random.default_rng(0), 3, 4, 3)
    segments = np.array([list(b"abcde"), list(b"Xbcde"), list(b"abcdX")]).T
    baseline, left_changed, right_changed = gru.label_probabilities(weights, segments)[
        2
    ].T
    assert (
        abs(baseline - left_changed).max() > 1e-4 < abs(baseline - right_changed).max()
    )


@pytest.mark.parametrize("output_bias", [0, 1000])
def test_backpropagation_in_window_network(output_bias):
    rng = np.random.default_rng(0)
    contexts = rng.integers(0, 7, (4, 600))
    classes = rng.integers(0, 5, 600)
    initial_weights = window_network.initial_weights(rng, 7, 4, np.ones(5), 3, 6)
    initial_weights["output"][:, -1] += output_bias
    assert_gradients(
        initial_weights,
        lambda weights: -window_network.log_probabilities(
            weights, contexts, classes
        ).mean(),
        lambda weights: window_network.loss_gradients(weights, contexts, classes),
    )


def test_backpropagation_through_within_class_hierarchical_softmax():
    rng = np.random.default_rng(0)
    paths = rng.uniform(0.05, 1, (3, 600)) * rng.choice([-1, 1], (3, 600))
    batch = rng.integers(0, 7, (4, 600)), rng.integers(0, 5, 600), paths
    assert_gradients(
        window_network.initial_weights(rng, 7, 4, np.ones(5), 3, 6, n_forks=3),
        lambda weights: -window_network.log_probabilities(weights, *batch).mean(),
        lambda weights: window_network.loss_gradients(weights, *batch),
    )
