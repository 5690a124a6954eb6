"""Gradient-based optimization for small models."""

from collections.abc import Callable, Sequence
from itertools import cycle, islice
from typing import TypeVar

import numpy as np

Batch = TypeVar("Batch")

# Suppresses updates to weights whose gradients stay far below this value, so rare features do not overfit.
_DAMPING = 1e-2


def run_adagrad(
    gradient_fn: Callable[[np.ndarray, Batch], np.ndarray],
    initial_weights: np.ndarray,
    batches: Sequence[Batch],
    steps: int,
    rate: float,
) -> np.ndarray:
    """Fit weights with AdaGrad (Duchi et al., 2011), cycling through the batches in order for deterministic results."""
    weights = initial_weights.copy()
    squared_gradient_sum = np.zeros_like(initial_weights)
    for batch in islice(cycle(batches), steps):
        gradient = gradient_fn(weights, batch)
        squared_gradient_sum += gradient**2
        weights -= rate * gradient / (np.sqrt(squared_gradient_sum) + _DAMPING)
    return weights
