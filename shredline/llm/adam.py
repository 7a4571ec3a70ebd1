"""Adam optimiser (Kingma and Ba, 2015) for the small models trained in this package."""

import numpy as np

_MOMENTUM, _MEMORY = 0.9, 0.99


class Adam:
    """An array of trainable parameters and its Adam optimiser state.

    Attributes:
        value: The parameters. If ``axis`` is given, each vector along it shares one step size.
    """

    def __init__(self, start: np.ndarray, axis: int | tuple[()] = ()) -> None:
        self.value = np.array(start, float)
        self._axis = axis
        self._steps = 0
        self._mean = 0.0
        self._square = 0.0

    def descend(self, gradient: np.ndarray, learning_rate: float) -> np.ndarray:
        """Apply one update and return the adaptive step sizes used to scale the gradient."""
        self._steps += 1
        self._mean = _MOMENTUM * self._mean + (1 - _MOMENTUM) * gradient
        self._square = _MEMORY * self._square + (1 - _MEMORY) * np.sum(
            gradient**2, self._axis, keepdims=True
        )
        step_size = learning_rate / (
            np.sqrt(self._square / (1 - _MEMORY**self._steps)) + 1e-8
        )
        self.value -= step_size * self._mean / (1 - _MOMENTUM**self._steps)
        return step_size
