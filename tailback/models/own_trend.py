"""Example custom model: fit a linear trend to the recent index values and extrapolate one step."""

import numpy as np

INDEX_FEATURE = 1


def predict(inputs: np.ndarray) -> np.ndarray:
    """Predict the next scaled index from a (roads, steps, features) array, oldest step first."""
    index_values = inputs[:, :, INDEX_FEATURE]
    times = np.arange(index_values.shape[1]) - (index_values.shape[1] - 1) / 2
    slopes = index_values @ times / (times @ times)
    return index_values.mean(axis=1) + slopes * (times[-1] + 1)
