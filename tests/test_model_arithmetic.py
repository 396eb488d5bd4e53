"""Check task-level NumPy routines against brute-force search and numerical gradients."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tailback.models.layers import Layer, gradient, initial_weights
from tailback.models.network import ARCHITECTURES
from tailback.models.trees import BINS, LABEL_STEPS


def _make_examples(seed: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate features with a constant column and many ties, and targets based on two features."""
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, [1, 2, 5, BINS], (count, 4))
    targets = (bins[:, 1] + bins[:, 3] / BINS + rng.random(count)) / 3
    return (bins + 0.5) / BINS, np.round(targets * LABEL_STEPS) / LABEL_STEPS


def _split_squared_error(targets: np.ndarray, left_mask: np.ndarray) -> float:
    return sum(
        side.var() * len(side) for side in (targets[left_mask], targets[~left_mask])
    )


@pytest.mark.parametrize("dropout", [0.0, 0.3])
@pytest.mark.parametrize("name", ARCHITECTURES)
def test_gradients_match_finite_differences(name, dropout):
    layer_types = (*ARCHITECTURES[name], "relu", "linear")
    widths = (2, 4, 3, 3, 1)
    layers = [Layer(*spec) for spec in zip(layer_types, widths, widths[1:])]
    rng = np.random.default_rng(4)
    weights = initial_weights(layers, seed=4)
    weights += rng.normal(0, 0.2, len(weights))
    inputs = rng.random((5, 6 * 2))
    targets = rng.random(5)

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        return gradient(
            layers, params, inputs, targets, dropout, np.random.default_rng(0)
        )

    perturbations = 1e-6 * np.eye(len(weights))
    loss_diffs = np.array(
        [
            loss_and_grad(weights + delta)[0] - loss_and_grad(weights - delta)[0]
            for delta in perturbations
        ]
    )
    assert np.count_nonzero(loss_diffs) > len(weights) / 2
    assert loss_and_grad(weights)[1] == pytest.approx(
        loss_diffs / 2e-6 / len(targets), abs=1e-7
    )
