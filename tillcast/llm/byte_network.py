"""A small CNN for classifying byte windows: embedding, multi-width convolutions, max pooling and softmax."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Adam decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. ``filters`` holds one array per kernel width, with shape (filters, width, embedding size)."""

    embedding: np.ndarray
    filters: tuple[np.ndarray, ...]
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls,
        num_classes: int,
        widths: Sequence[int],
        num_filters: int,
        embedding_size: int,
        rng: np.random.Generator,
    ) -> ByteNetwork:
        def init_weights(fan_in: int, *shape: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

        hidden_size = num_filters * len(widths)
        kernels = tuple(
            init_weights(width * embedding_size, num_filters, width, embedding_size)
            for width in widths
        )
        filter_bias = np.zeros(hidden_size, np.float32)
        output_bias = np.zeros(num_classes, np.float32)
        embedding = init_weights(embedding_size, 256, embedding_size)
        return cls(
            embedding,
            kernels,
            filter_bias,
            init_weights(hidden_size, hidden_size, num_classes),
            output_bias,
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            *self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per byte window."""
        return self._classify(self._pool(self._convolve(windows)))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of :attr:`parameters`."""
        feature_maps = self._convolve(windows)
        rows = np.arange(len(windows))
        hidden = self._pool(feature_maps)
        grad_logits = self._classify(hidden)
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_hidden = grad_logits @ self.output.T * (hidden > 0)
        grad_embedding = np.zeros_like(self.embedding)
        grad_filters = []
        for kernel, feature_map, grad_pooled in zip(
            self.filters,
            feature_maps,
            np.split(grad_hidden.T, len(feature_maps)),
            strict=True,
        ):
            # Max pooling propagates the gradient only to the bytes that produced each filter's maximum activation.
            argmax_bytes = windows[
                rows[:, None],
                feature_map.argmax(axis=0)[:, :, None] + np.arange(kernel.shape[1]),
            ]
            taps = np.arange(kernel.shape[0] * kernel.shape[1]).reshape(
                kernel.shape[0], 1, -1
            )
            grad_expanded = np.broadcast_to(grad_pooled[:, :, None], argmax_bytes.shape)
            grad_taps = np.bincount(
                (taps * 256 + argmax_bytes).ravel(),
                grad_expanded.ravel(),
                taps.size * 256,
            ).reshape(-1, 256)
            grad_filters.append((grad_taps @ self.embedding).reshape(kernel.shape))
            grad_embedding += grad_taps.T @ kernel.reshape(taps.size, -1)
        return [
            grad_embedding,
            *grad_filters,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def train(
        self, batches: Sequence[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ) -> None:
        """Run one Adam step per ``(windows, labels)`` batch, decaying the learning rate linearly to zero."""
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.parameters] for _ in range(2)
        )
        for step, batch in enumerate(batches, start=1):
            bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
            step_size = (
                learning_rate * bias_correction * (1 - (step - 1) / len(batches))
            )
            states = zip(
                self.parameters,
                self.gradients(*batch),
                first_moments,
                second_moments,
                strict=True,
            )
            for param, grad, first_moment, second_moment in states:
                first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
                second_moment += (1 - _SQUARE_DECAY) * (grad**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per kernel width, with shape (positions, filters, windows).

        Keeping the windows on the last axis makes each filter's input a contiguous range of rows, which avoids a copy.
        """
        embedding_size = self.embedding.shape[1]
        embedded = (
            self.embedding.take(windows.T, axis=0)
            .transpose(0, 2, 1)
            .reshape(-1, len(windows))
        )
        return [
            kernel.reshape(len(kernel), -1)
            @ sliding_window_view(embedded, kernel[0].size, axis=0)[
                ::embedding_size
            ].transpose(0, 2, 1)
            for kernel in self.filters
        ]

    def _pool(self, feature_maps: list[np.ndarray]) -> np.ndarray:
        return np.maximum(
            np.concatenate([feature_map.max(axis=0) for feature_map in feature_maps]).T
            + self.filter_bias,
            0,
        )

    def _classify(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
