"""A small character-level CNN in NumPy that classifies a string using its context.

An input window has three segments: left context, a chunk of the value, and right context. It passes
through embedding, convolution and ReLU layers, per-segment max and mean pooling, and a linear layer
that outputs one logit. A long value spans several windows and is scored by their maximum logit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from inkprint.llm.logistic import sigmoid

CHARS_BEFORE, VALUE_CHARS, CHARS_AFTER = 24, 48, 8

ValueWithContext = tuple[str, str, str]
"""A ``(left context, value, right context)`` tuple."""

_WINDOW_CHARS = CHARS_BEFORE + VALUE_CHARS + CHARS_AFTER
_SYMBOLS = 128
_EMBEDDING = 16
_KERNEL = 5
_FILTERS = 32
_ZONE_EDGES = [CHARS_BEFORE - _KERNEL // 2, CHARS_BEFORE + VALUE_CHARS - _KERNEL // 2]
_WINDOWS_PER_BLOCK = 64


@dataclass(frozen=True)
class CharCnn:
    """A character-level CNN and its trainable parameters."""

    embedding: np.ndarray
    kernels: np.ndarray
    kernel_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[ValueWithContext],
        labels: Sequence[bool],
        epochs: int = 6,
        learning_rate: float = 0.01,
        seed: int = 42,
    ) -> CharCnn:
        """Minimise the log loss using Adam with linear learning rate decay."""
        rng, (windows, example_ids) = np.random.default_rng(seed), encode_windows(
            examples
        )
        targets = np.asarray(labels, dtype=np.float32)[example_ids]
        model = cls(
            rng.standard_normal((_SYMBOLS, _EMBEDDING), np.float32) / 4,
            rng.standard_normal((_KERNEL * _EMBEDDING, _FILTERS), np.float32) / 8,
            np.zeros(_FILTERS, np.float32),
            rng.standard_normal((3, 2, _FILTERS), np.float32) / 16,
            np.zeros(1, np.float32),
        )
        order = np.concatenate([rng.permutation(len(windows)) for _ in range(epochs)])
        batches = np.array_split(order, len(order) // _WINDOWS_PER_BLOCK + 1)
        moments = {
            name: np.zeros((2, *param.shape)) for name, param in vars(model).items()
        }
        for step, batch in enumerate(batches, 1):
            lr = learning_rate * (1 - (step - 1) / len(batches))
            for name, gradient in model.gradients(
                windows[batch], targets[batch]
            ).items():
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
                getattr(model, name)[...] -= (
                    lr * first_moment / (1 - 0.9**step) / denominator
                )
        return model

    def logits(self, examples: Sequence[ValueWithContext]) -> np.ndarray:
        """Return each example's maximum logit across all of its windows."""
        (windows, example_ids), logits = encode_windows(examples), np.full(
            len(examples), -np.inf
        )
        for start in range(0, len(windows), _WINDOWS_PER_BLOCK):
            batch = slice(start, start + _WINDOWS_PER_BLOCK)
            np.maximum.at(logits, example_ids[batch], self._forward(windows[batch])[-1])
        return logits

    def gradients(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each parameter."""
        patches, segments, pooled, logits = self._forward(windows)
        d_logits = (sigmoid(logits) - targets) / len(windows)
        d_segments = []
        for i, (segment, (w_max, w_mean)) in enumerate(
            zip(segments, self.weights, strict=True)
        ):
            is_max = segment == pooled[:, i, :1]
            max_pool_grad = is_max / is_max.sum(
                axis=1, keepdims=True, dtype=segment.dtype
            )
            d_segments.append(
                (max_pool_grad * w_max + w_mean / segment.shape[1]) * (segment > 0)
            )
        d_conv = np.concatenate(d_segments, axis=1) * d_logits[:, None, None]

        d_patches = (d_conv @ self.kernels.T).reshape(
            len(windows), -1, _KERNEL, _EMBEDDING
        )
        d_embedded = np.zeros((*windows.shape, _EMBEDDING), d_conv.dtype)
        for offset in range(_KERNEL):
            d_embedded[:, offset : offset + d_patches.shape[1]] += d_patches[
                :, :, offset
            ]
        one_hot = np.eye(_SYMBOLS, dtype=d_conv.dtype)[windows]
        return {
            "embedding": (one_hot.mT @ d_embedded).sum(axis=0),
            "kernels": (patches.mT @ d_conv).sum(axis=0),
            "kernel_bias": d_conv.sum(axis=(0, 1)),
            "weights": np.einsum("w,w...->...", d_logits, pooled),
            "bias": d_logits.sum(keepdims=True),
        }

    def _forward(self, windows: np.ndarray) -> tuple:
        """Run the forward pass.

        Matrix products are computed per window, which keeps them too small for BLAS to spawn threads.
        """
        embedded = self.embedding[windows].reshape(len(windows), -1)
        patches = sliding_window_view(embedded, _KERNEL * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        patches = np.ascontiguousarray(patches)
        feature_maps = np.maximum(patches @ self.kernels + self.kernel_bias, 0)
        segments = np.split(feature_maps, _ZONE_EDGES, axis=1)
        pooled = np.array(
            [[s.max(axis=1), s.mean(axis=1)] for s in segments]
        ).transpose(2, 0, 1, 3)
        return (
            patches,
            segments,
            pooled,
            (pooled * self.weights).sum(axis=(1, 2, 3)) + self.bias,
        )


def encode_windows(
    examples: Sequence[ValueWithContext],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's character ids and example index. Non-ASCII characters share one id."""
    windows, example_ids = [], []
    for example_id, (before, value, after) in enumerate(examples):
        left = before[-CHARS_BEFORE:].rjust(CHARS_BEFORE, "\0")
        right = after[:CHARS_AFTER].ljust(CHARS_AFTER, "\0")
        last_start = max(len(value) - VALUE_CHARS, 0)
        for pos in [*range(0, last_start, VALUE_CHARS), last_start]:
            windows.append(
                left + value[pos : pos + VALUE_CHARS].ljust(VALUE_CHARS, "\0") + right
            )
            example_ids.append(example_id)
    code_points = np.frombuffer("".join(windows).encode("utf-32-le"), dtype="<u4")
    char_ids = np.minimum(code_points, _SYMBOLS - 1).astype(np.uint8)
    return char_ids.reshape(-1, _WINDOW_CHARS), np.array(example_ids, dtype=np.int64)
