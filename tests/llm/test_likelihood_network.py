"""The scoring network against plain loops."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetlake.llm.likelihood import REACH, Network, squeeze, surroundings, unsqueeze

CLASSES = 700


@pytest.fixture(scope="module")
def network():
    draw = np.random.default_rng(1)
    made = Network(draw.integers(1, 100, CLASSES).astype(float))
    made.weights = (draw.standard_normal(made.weights.shape) * 0.4).astype(np.float32)
    return made


def log_chance(network, weights, around, middle):
    """Walk down the tree of classes from the root, one turn at a time."""
    hidden = [
        math.tanh(sum(weights[k * (network.outside + 1) + c][h] for k, c in enumerate(around))) for h in range(weights.shape[1])
    ]
    node, total = 1, 0.0
    for bit in range(network.depth - 1, -1, -1):
        right = (middle >> bit) & 1
        score = network.usual[node] + sum(a * b for a, b in zip(weights[network.nodes_from + node], hidden))
        total -= math.log1p(math.exp(-score if right else score))
        node = 2 * node + right
    return total


def test_probabilities_equal_a_walk_down_the_tree(network):
    draw = np.random.default_rng(2)
    around, middle = draw.integers(0, CLASSES + 1, (len(REACH), 50)), draw.integers(0, CLASSES, 50)
    plain = [log_chance(network, network.weights.astype(float), a, m) for a, m in zip(around.T, middle)]
    assert network.log_probability(around, middle) == pytest.approx(plain, rel=1e-4)


def test_probabilities_of_all_classes_sum_to_one(network):
    around = np.repeat([[3], [CLASSES], [7], [650]], CLASSES, axis=1)
    assert np.exp(network.log_probability(around, np.arange(CLASSES))).sum() == pytest.approx(1, abs=1e-4)


def test_slopes_equal_small_changes_of_the_loss(network):
    around, middle = np.array([[5, 5, 9], [1, 5, 2], [0, 8, 8], [CLASSES, 4, 4]]), np.array([6, 600, 6])
    slopes, uses = network.slopes(around, middle)
    loss = lambda weights: -sum(log_chance(network, weights, a, m) for a, m in zip(around.T, middle))
    assert uses.sum() == 3 * (len(REACH) + network.depth)
    for row in np.flatnonzero(uses)[::5]:
        up, down = network.weights.astype(float), network.weights.astype(float)
        up[row, 2] += 1e-4
        down[row, 2] -= 1e-4
        assert slopes[row, 2] == pytest.approx((loss(up) - loss(down)) / 2e-4, rel=1e-2, abs=1e-4)
    assert not slopes[uses == 0].any()


def test_surroundings_stop_at_the_ends_of_texts():
    found = surroundings(np.array([1, 2, 3, 4]), np.array([0, 0, 0, 1]), 9)
    assert found.T.tolist() == [[9, 9, 2, 3], [9, 1, 3, 9], [1, 2, 9, 9], [9, 9, 9, 9]]


def test_squeezed_numbers_come_back():
    numbers = np.array([0, 1, 255, 256, 70_000, 2**24 - 1])
    assert unsqueeze(squeeze(numbers), len(numbers)).tolist() == numbers.tolist()
    assert unsqueeze(squeeze(numbers[:0]), 0).tolist() == []
