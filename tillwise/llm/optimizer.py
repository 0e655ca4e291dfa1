"""Gradient descent utilities shared by both classifiers."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer that tracks the gradient moments of one parameter array (Kingma and Ba, 2015)."""

    def __init__(
        self, shape: tuple[int, ...], betas: tuple[float, float] = (0.9, 0.99)
    ):
        self._mean = np.zeros(shape)
        self._square = np.zeros(shape)
        self._memory = betas
        self._steps = 0

    def direction(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates and return the step to subtract, with entries of magnitude up to about 1."""
        self._steps += 1
        self._mean += (1 - self._memory[0]) * (gradient - self._mean)
        self._square += (1 - self._memory[1]) * (np.square(gradient) - self._square)
        bias_correction1, bias_correction2 = (
            1 - beta**self._steps for beta in self._memory
        )
        return (
            self._mean
            / bias_correction1
            / (np.sqrt(self._square / bias_correction2) + 1e-8)
        )
