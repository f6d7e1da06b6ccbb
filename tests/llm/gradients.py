"""Helpers for checking neural network gradients against finite differences."""

from collections.abc import Callable

import numpy as np
import pytest

from cartilha.llm.training import Weights


def randomise_weights(weights: Weights) -> Weights:
    """Return random, non-zero float64 weights with the same shapes as `weights`."""
    rng = np.random.default_rng(1)
    return {name: rng.normal(0, 0.3, array.shape) for name, array in weights.items()}


def assert_gradients(
    loss_fn: Callable[[Weights], float], weights: Weights, gradients: Weights
) -> None:
    """Assert that each gradient matches a central finite difference along a random direction."""
    rng, eps = np.random.default_rng(2), 1e-6
    assert gradients.keys() == weights.keys()
    for name, array in weights.items():
        direction = rng.normal(size=array.shape)
        loss_plus, loss_minus = (
            loss_fn(weights | {name: array + sign * eps * direction})
            for sign in (1, -1)
        )
        derivative = (gradients[name] * direction).sum()
        assert derivative == pytest.approx(
            (loss_plus - loss_minus) / (2 * eps), rel=1e-4, abs=1e-8
        ), name
