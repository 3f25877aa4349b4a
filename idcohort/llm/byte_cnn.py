"""A NumPy convolutional classifier for fixed-length byte windows.

Filters of several widths are convolved over one-hot bytes, followed by global max pooling and a
softmax layer (Kim, "Convolutional neural networks for sentence classification", 2014). Convolution
over one-hot input is a sum of table lookups, so no per-position matrix multiplication is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from idcohort.llm.support.tasks import concat_ranges

WINDOW_BYTES = 64

# This byte never occurs in UTF-8, so it can pad windows that extend past the end of a text.
_PAD_BYTE = 0xFF
_WINDOWS_PER_BATCH = 512

# Adam learning rate and moment decay rates (beta1, beta2).
_LEARNING_RATE = 0.02
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_TRAINING_BATCH_SIZE = 128


@dataclass(frozen=True)
class WindowBatch:
    """Byte windows as rows of ``content``, with source row indices and non-overlapping sizes."""

    content: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray


def iter_window_batches(
    data: np.ndarray, bounds: np.ndarray, reach: int
) -> Iterator[WindowBatch]:
    """Yield batches of ASCII-lowercased windows covering the texts delimited by ``bounds``.

    Windows overlap so that a filter ``reach`` bytes wide is applied once at every text position.
    """
    width = WINDOW_BYTES + reach - 1
    window_counts = -(-np.diff(bounds) // WINDOW_BYTES)
    rows = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = bounds[rows] + WINDOW_BYTES * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    remaining_bytes = bounds[rows + 1] - starts
    lowercased = np.frombuffer(data.tobytes().lower() + bytes(width), np.uint8)
    for batch_start in range(0, len(rows), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        content = sliding_window_view(lowercased, width)[starts[batch]]
        content[np.arange(width) >= remaining_bytes[batch, None]] = _PAD_BYTE
        yield WindowBatch(
            content, rows[batch], np.minimum(remaining_bytes[batch], WINDOW_BYTES)
        )


@dataclass
class ByteCnn:
    """Byte CNN. ``kernels`` has axes (offset, byte, filter); narrow filters have trailing zeros."""

    kernels: np.ndarray
    filter_bias: np.ndarray
    class_weights: np.ndarray
    class_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        rng: np.random.Generator,
    ) -> ByteCnn:
        """Create a randomly initialised network with ``filters_per_width`` filters per width."""
        reach = max(widths) + max(widths) % 2
        num_filters = len(widths) * filters_per_width
        width_mask = np.arange(reach)[:, None, None] < np.repeat(
            widths, filters_per_width
        )
        kernels = rng.normal(0, 0.1, (reach, 256, num_filters)) * width_mask
        params = (
            kernels,
            np.zeros(num_filters),
            rng.normal(0, 0.1, (num_filters, num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(param.astype(np.float32) for param in params))

    @property
    def reach(self) -> int:
        """Receptive field of the widest filter in bytes, rounded up to an even number."""
        return len(self.kernels)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        columns = np.ascontiguousarray(windows.T).astype(np.intp)
        byte_pairs = columns[:-1] << 8 | columns[1:]
        shape = (3, len(windows), len(self.filter_bias))
        pooled, activation, lookup_buffer = np.full(shape, -np.inf, np.float32)
        for position in range(WINDOW_BYTES):
            self._pair_tables[0].take(byte_pairs[position], 0, activation, "clip")
            for step, table in enumerate(self._pair_tables[1:], start=1):
                activation += table.take(
                    byte_pairs[position + 2 * step], 0, lookup_buffer, "clip"
                )
            np.maximum(pooled, activation, out=pooled)
        return self._classify(pooled)[1]

    def trained(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> ByteCnn:
        """Return a copy trained for ``steps`` Adam steps on the cross-entropy of random batches."""
        initial_params = (
            self.kernels,
            self.filter_bias,
            self.class_weights,
            self.class_bias,
        )
        params = [param.copy() for param in initial_params]
        network = ByteCnn(*params)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(len(windows), size=_TRAINING_BATCH_SIZE)
            gradients = network.gradients(windows[batch], labels[batch])
            bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
            step_size = _LEARNING_RATE * bias_correction * (1 - step / (steps + 1))
            for param, gradient, m, v in zip(
                params, gradients, first_moments, second_moments
            ):
                m += (1 - _MEAN_DECAY) * (gradient - m)
                v += (1 - _SQUARE_DECAY) * (gradient**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)
        return network

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each parameter, in field order."""
        activations = sum(
            kernel[windows[:, offset : offset + WINDOW_BYTES]]
            for offset, kernel in enumerate(self.kernels)
        )
        max_positions = activations.argmax(axis=1)
        features, grad_logits = self._classify(activations.max(axis=1))
        grad_logits[np.arange(len(windows)), labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.class_weights.T * (features > 0)
        grad_kernels = np.zeros_like(self.kernels)
        filter_indices = np.arange(grad_pooled.shape[1])
        for offset, kernel in enumerate(grad_kernels):
            np.add.at(
                kernel,
                (
                    np.take_along_axis(windows, max_positions + offset, 1),
                    filter_indices,
                ),
                grad_pooled,
            )
        grad_kernels *= self.kernels.any(axis=1, keepdims=True)
        return [
            grad_kernels,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.class_weights + self.class_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    @cached_property
    def _pair_tables(self) -> list[np.ndarray]:
        """Summed kernels of two adjacent offsets, indexed by byte pair to halve the lookups."""
        kernel_pairs = zip(self.kernels[::2], self.kernels[1::2])
        return [
            (even[:, None] + odd[None, :]).reshape(1 << 16, -1)
            for even, odd in kernel_pairs
        ]
