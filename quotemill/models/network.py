"""A small feed-forward network that predicts a Laplace distribution, for use inside Spark tasks.

The weights are stored as a flat vector so that Spark can serialize and average them as an array.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Clip the predicted log scale to this magnitude to keep samples finite.
_LOG_SCALE_LIMIT = 4.0


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with ReLU hidden units. ``widths`` lists layer sizes, input first."""

    widths: Sequence[int]
    weights: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_sizes: Sequence[int], seed: int
    ) -> "Network":
        """Randomly initialize a network. The output layer is zero, so it predicts no change."""
        widths = (input_size, *hidden_sizes, 2)
        network = cls(widths, np.zeros(sum((n + 1) * m for n, m in pairwise(widths))))
        rng = np.random.default_rng(seed)
        for layer in network._layers()[:-1]:
            layer[:-1] = rng.normal(size=layer[:-1].shape) / np.sqrt(len(layer))
        return network

    def predict(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the location and scale of the predicted distribution for each input row."""
        return _distribution(self._activations(inputs)[-1])

    def gradient(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood with respect to the weights."""
        *activations, outputs = self._activations(inputs)
        loc, scale = _distribution(outputs)
        scaled_error = (loc - targets) / scale
        is_unclipped = np.abs(outputs[:, 1]) < _LOG_SCALE_LIMIT
        delta = np.column_stack(
            [np.sign(scaled_error) / scale, (1 - np.abs(scaled_error)) * is_unclipped]
        )
        layer_gradients = []
        for layer, layer_input in zip(
            reversed(self._layers()), reversed(activations), strict=True
        ):
            layer_gradients.append(
                np.vstack([layer_input.T @ delta, delta.sum(axis=0)]).ravel()
            )
            delta = delta @ layer[:-1].T * (layer_input > 0)
        return np.concatenate(layer_gradients[::-1]) / len(targets)

    def trained(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ) -> "Network":
        """Return a copy after one Adam step (Kingma and Ba, 2015) per (inputs, targets) batch."""
        weights = self.weights.copy()
        network = Network(self.widths, weights)
        first_moment, second_moment = np.zeros((2, len(weights)))
        for step, (inputs, targets) in enumerate(batches, start=1):
            gradient = network.gradient(inputs, targets)
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            weights -= learning_rate * first_moment / (1 - 0.9**step) / denominator
        return network

    def _layers(self) -> list[np.ndarray]:
        """Return views of the weights, one matrix per layer with the biases in its last row."""
        shapes = [(n + 1, m) for n, m in pairwise(self.widths)]
        parts = np.split(self.weights, np.cumsum([n * m for n, m in shapes])[:-1])
        return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]

    def _activations(self, inputs: np.ndarray) -> list[np.ndarray]:
        *hidden_layers, output_layer = self._layers()
        activations = [inputs]
        for layer in hidden_layers:
            activations.append(np.maximum(activations[-1] @ layer[:-1] + layer[-1], 0))
        return [*activations, activations[-1] @ output_layer[:-1] + output_layer[-1]]


def _distribution(outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return outputs[:, 0], np.exp(
        outputs[:, 1].clip(-_LOG_SCALE_LIMIT, _LOG_SCALE_LIMIT)
    )
