"""A small character-level CNN that classifies a value using its surrounding context.

Each window holds the left context, a chunk of the value and the right context. It passes through
an embedding, a convolution and a ReLU. Each filter is then max-pooled and mean-pooled over each of
the three segments, and the results feed a single logistic unit.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CONTEXT_CHARS = 28
VALUE_CHARS = 40

_WINDOW_SLICES = (
    slice(0, CONTEXT_CHARS),
    slice(CONTEXT_CHARS, CONTEXT_CHARS + VALUE_CHARS),
    slice(CONTEXT_CHARS + VALUE_CHARS, 2 * CONTEXT_CHARS + VALUE_CHARS),
)
_SYMBOLS = 128
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 32
_BATCH_SIZE = 64


def encode_windows(
    examples: Iterable[tuple[str, str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode (before, value, after) examples and return the windows and their example indices.

    Long values span as many windows as needed. All non-ASCII characters map to the same symbol,
    and code 0 is used for padding.
    """
    windows, example_indices = [], []
    for example_index, (before, value, after) in enumerate(examples):
        before = before[-CONTEXT_CHARS:].rjust(CONTEXT_CHARS, "\0")
        after = after[:CONTEXT_CHARS].ljust(CONTEXT_CHARS, "\0")
        last_start = max(len(value) - VALUE_CHARS, 0)
        for start in [*range(0, last_start, VALUE_CHARS), last_start]:
            chunk = value[start : start + VALUE_CHARS].ljust(VALUE_CHARS, "\0")
            windows.append(before + chunk + after)
            example_indices.append(example_index)
    symbols = np.frombuffer(
        "".join(windows).encode("ascii", errors="replace"), np.uint8
    )
    return symbols.reshape(-1, _WINDOW_SLICES[-1].stop), np.array(
        example_indices, np.int64
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class CharCnn:
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "CharCnn":
        def sample_normal(stddev: float, *shape: int) -> np.ndarray:
            return rng.normal(0, stddev, shape).astype(np.float32)

        fan_in = _EMBEDDING * _KERNEL
        return cls(
            embedding=sample_normal(0.5, _SYMBOLS, _EMBEDDING),
            filters=sample_normal((2 / fan_in) ** 0.5, fan_in, _FILTERS),
            filter_bias=np.zeros(_FILTERS, np.float32),
            output=sample_normal(0.05, len(_WINDOW_SLICES), 2, _FILTERS),
            output_bias=np.zeros(1, np.float32),
        )

    @classmethod
    def fit(
        cls, windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
    ) -> "CharCnn":
        """Minimize the cross-entropy loss using Adam, with a learning rate that decays to zero."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        moments = {name: (0, 0) for name in vars(model)}
        for step in range(1, steps + 1):
            batch = rng.integers(len(windows), size=_BATCH_SIZE)
            step_size = (
                0.02
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in vars(
                model.gradients(windows[batch], labels[batch])
            ).items():
                first_moment = 0.9 * moments[name][0] + 0.1 * gradient
                second_moment = 0.99 * moments[name][1] + 0.01 * gradient**2
                moments[name] = first_moment, second_moment
                getattr(model, name)[...] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
                )
        return model

    def logits(self, windows: np.ndarray) -> np.ndarray:
        batches = np.array_split(windows, len(windows) // _BATCH_SIZE + 1)
        return np.concatenate([self._forward(batch)[-1] for batch in batches])

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "CharCnn":
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        patches, activations, pooled, logits = self._forward(windows)
        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(
            activations.dtype
        )
        grad_activations = np.empty_like(activations)
        for index, segment in enumerate(_WINDOW_SLICES):
            grad_max, grad_mean = (
                grad_logits[:, None, None] * self.output[index][:, None, None, :]
            )
            is_max = activations[:, segment] == pooled[:, index, None, 0]
            grad_activations[:, segment] = is_max * (
                grad_max / is_max.sum(1, activations.dtype, keepdims=True)
            )
            grad_activations[:, segment] += grad_mean / is_max.shape[1]
        grad_conv = grad_activations * (activations > 0)
        grad_patches = (grad_conv @ self.filters.T).reshape(
            *windows.shape, _KERNEL, _EMBEDDING
        )
        padded = _padded(windows)
        grad_embedded = np.zeros((*padded.shape, _EMBEDDING), activations.dtype)
        for offset in range(_KERNEL):
            grad_embedded[:, offset : offset + windows.shape[1]] += grad_patches[
                :, :, offset
            ]
        grad_columns = grad_embedded.reshape(-1, _EMBEDDING).T
        return CharCnn(
            embedding=np.stack(
                [np.bincount(padded.ravel(), c, _SYMBOLS) for c in grad_columns], axis=1
            ),
            filters=(patches.mT @ grad_conv).sum(axis=0),
            filter_bias=grad_conv.sum(axis=(0, 1)),
            output=np.tensordot(grad_logits, pooled, 1),
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        patch_symbols = sliding_window_view(_padded(windows), _KERNEL, axis=1)
        # One small matrix multiplication per window keeps BLAS from spawning threads.
        patches = self.embedding.take(patch_symbols, axis=0).reshape(
            *windows.shape, _KERNEL * _EMBEDDING
        )
        activations = np.maximum(patches @ self.filters + self.filter_bias, 0)
        segments = [activations[:, segment] for segment in _WINDOW_SLICES]
        pooled = np.array(
            [[segment.max(1), segment.mean(1)] for segment in segments]
        ).transpose(2, 0, 1, 3)
        return (
            patches,
            activations,
            pooled,
            np.tensordot(pooled, self.output, 3) + self.output_bias,
        )


def _padded(windows: np.ndarray) -> np.ndarray:
    return np.pad(windows, [(0, 0), (_KERNEL // 2, _KERNEL // 2)])
