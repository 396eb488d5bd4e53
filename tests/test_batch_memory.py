"""Test that peak memory per batch stays low, since working array size drives training speed."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from tailback.models.layers import gradient, initial_weights
from tailback.models.network import ARCHITECTURES, recurrent_layers


@pytest.mark.parametrize("name", ARCHITECTURES)
def test_backward_pass_reuses_forward_pass_buffers(name):
    layers = recurrent_layers(name, 21)
    rng = np.random.default_rng(0)
    weights = initial_weights(layers, seed=0).astype(np.float32)
    inputs = rng.random((128, 126), np.float32)
    targets = rng.random(128, np.float32)
    tracemalloc.start()
    try:
        gradient(layers, weights, inputs, targets, 0.2, rng)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4_500_000
