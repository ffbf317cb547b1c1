"""Gradient descent for small models trained on bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def descend(
    weights: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
    momentum: float = 0.9,
    smoothing: float = 0.99,
) -> None:
    """Update `weights` in place using Adam (Kingma and Ba, 2015), with linear learning rate decay to zero."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / steps)
            * (1 - smoothing**step) ** 0.5
            / (1 - momentum**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            weights, compute_gradients(), moments
        ):
            first_moment += (1 - momentum) * (gradient - first_moment)
            second_moment += (1 - smoothing) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
