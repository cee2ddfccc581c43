"""The small perceptron and optimiser that the trained synthesizers run inside their tasks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

LEAK = 0.2

_ROWS_AT_ONCE = 256


class ForwardCache(NamedTuple):
    """Every layer's input, and the slopes of the activations between the layers."""

    inputs: list[np.ndarray]
    slopes: list[np.ndarray]


class Network:
    """Leaky-ReLU layers plus a linear shortcut from input to output, over one flat ``weights`` vector.

    The shortcut lets a network start as a fitted linear model and learn only what that misses.
    """

    def __init__(self, sizes: Sequence[int], weights: np.ndarray | None = None) -> None:
        self.sizes = sizes
        shapes = [
            *pairwise(sizes),
            (sizes[0], sizes[-1]),
            *((1, size) for size in sizes[1:]),
        ]
        ends = [0, *accumulate(n_in * n_out for n_in, n_out in shapes)]
        self.weights = np.zeros(ends[-1], np.float32) if weights is None else weights
        views = [
            self.weights[start:stop].reshape(shape)
            for (start, stop), shape in zip(pairwise(ends), shapes)
        ]
        depth = len(sizes) - 1
        self.matrices = views[:depth]
        self.shortcut = views[depth]
        self.biases = views[depth + 1 :]

    @classmethod
    def random(cls, sizes: Sequence[int], rng: np.random.Generator) -> Network:
        """Random hidden layers; the output is 0 until the shortcut is set or training begins."""
        network = cls(sizes)
        for matrix in network.matrices[:-1]:
            matrix[:] = rng.standard_normal(matrix.shape) / np.sqrt(max(len(matrix), 1))
        return network

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Only the output. Rows pass a few at a time, so that the hidden layers stay in the processor's cache."""
        out = x @ self.shortcut
        for start in range(0, len(x), _ROWS_AT_ONCE):
            hidden = x[start : start + _ROWS_AT_ONCE]
            for matrix, bias in zip(self.matrices[:-1], self.biases):
                hidden = hidden @ matrix
                hidden += bias
                np.maximum(hidden, LEAK * hidden, out=hidden)
            out[start : start + _ROWS_AT_ONCE] += (
                hidden @ self.matrices[-1] + self.biases[-1]
            )
        return out

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, ForwardCache]:
        """The output, and what :meth:`backward` needs."""
        trace = self._trace(x)
        out = trace.inputs[-1] @ self.matrices[-1]
        out += self.biases[-1]
        out += x @ self.shortcut
        return out, trace

    def backward(
        self, trace: ForwardCache, grad: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Gradients for the weights and for the input, given the output's."""
        pulls = self._pulls(trace, grad)
        return self._weight_gradient(trace.inputs, pulls), self._input_gradient(pulls)

    def to_weights(self, trace: ForwardCache, grad: np.ndarray) -> np.ndarray:
        """Only the first result of :meth:`backward`."""
        return self._weight_gradient(trace.inputs, self._pulls(trace, grad))

    def to_input(self, trace: ForwardCache, grad: np.ndarray) -> np.ndarray:
        """Only the second result of :meth:`backward`."""
        return self._input_gradient(self._pulls(trace, grad))

    def slope_penalty(self, x: np.ndarray, n_free: int) -> tuple[float, np.ndarray]:
        """The mean squared excess over 1 of the slope along the first ``n_free`` inputs, and its gradient."""
        trace = self._trace(x)
        pulls = self._pulls(
            trace, np.ones((len(x), self.sizes[-1]), np.result_type(x, self.weights))
        )
        slope = self._input_gradient(pulls)
        slope[:, n_free:] = 0
        size = np.maximum(np.sqrt((slope * slope).sum(axis=1, keepdims=True)), 1)
        excess = size - 1
        if not (total := (excess * excess).sum()):
            return 0.0, np.zeros_like(self.weights)
        tangents = [2 * excess / len(x) * slope / size]
        for matrix, slopes in zip(self.matrices, trace.slopes):
            tangents.append(tangents[-1] @ matrix)
            tangents[-1] *= slopes
        return float(total / len(x)), self._weight_gradient(tangents, pulls, False)

    def _trace(self, x: np.ndarray) -> ForwardCache:
        inputs, slopes = [x], []
        for matrix, bias in zip(self.matrices[:-1], self.biases):
            hidden = inputs[-1] @ matrix
            hidden += bias
            slopes.append(_slopes(hidden))
            hidden *= slopes[-1]
            inputs.append(hidden)
        return ForwardCache(inputs, slopes)

    def _pulls(self, trace: ForwardCache, grad: np.ndarray) -> list[np.ndarray]:
        """The gradient for each layer's output before its activation."""
        pulls = [grad]
        for matrix, slopes in zip(
            self.matrices[:0:-1], trace.slopes[::-1], strict=True
        ):
            pulls.append(pulls[-1].dot(matrix.T))
            pulls[-1] *= slopes
        return pulls[::-1]

    def _weight_gradient(
        self, sources: list[np.ndarray], pulls: list[np.ndarray], has_bias: bool = True
    ) -> np.ndarray:
        parts = [
            source.T @ pull
            for source, pull in zip(
                [*sources, sources[0]], [*pulls, pulls[-1]], strict=True
            )
        ]
        parts += [
            column_sums(pull) if has_bias else np.zeros(pull.shape[1], pull.dtype)
            for pull in pulls
        ]
        return np.concatenate(
            [part.ravel() for part in parts], dtype=self.weights.dtype
        )

    def _input_gradient(self, pulls: list[np.ndarray]) -> np.ndarray:
        return pulls[0].dot(self.matrices[0].T) + pulls[-1].dot(self.shortcut.T)


def adam_step(
    state: dict[str, np.ndarray],
    name: str,
    grad: np.ndarray,
    rate: float,
    betas: tuple[float, float],
    decay: float = 0.0,
) -> None:
    """Move ``state[name]`` in place by one AdamW step; the optimiser's memory is kept beside it."""
    if f"{name}_steps" not in state:
        state |= {
            f"{name}_moments": np.zeros((2, len(grad)), grad.dtype),
            f"{name}_steps": np.zeros(1, grad.dtype),
        }
    moments = state[f"{name}_moments"]
    steps = state[f"{name}_steps"]
    mean, square = moments[0], moments[1]
    steps += 1
    mean += (1 - betas[0]) * (grad - mean) if betas[0] else grad - mean
    spread = grad * grad
    spread -= square
    spread *= 1 - betas[1]
    square += spread
    np.sqrt(np.divide(square, 1 - (betas[1] ** steps)[0], out=spread), out=spread)
    spread += 1e-8
    move = np.divide(
        mean / (1 - (betas[0] ** steps)[0]) if betas[0] else mean, spread, out=spread
    )
    if decay:
        move += decay * state[name]
    move *= rate
    state[name] -= move


def column_sums(matrix: np.ndarray) -> np.ndarray:
    """``matrix.sum(axis=0)``, which NumPy is slow at where rows are short."""
    return np.einsum("ij->j", matrix) if matrix.shape[1] > 1 else matrix.sum(axis=0)


def _slopes(hidden: np.ndarray) -> np.ndarray:
    slopes = (hidden > 0).astype(hidden.dtype)
    slopes *= 1 - LEAK
    slopes += LEAK
    return slopes
