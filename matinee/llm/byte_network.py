"""A small byte-level convolutional text classifier implemented in NumPy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D
convolution, max pooling and a dense layer to produce its features. The features are then mean- and
max-pooled across chunks and mapped to a single probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_CHUNK, _STRIDE = 200, 184
_EMBEDDING = 8
_WIDTH = 5
_FILTERS = 32
_FEATURES = 32

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING = b"\xff"

# Chunks per convolution batch, small enough to fit in the CPU cache.
_BATCH_SIZE = 48


@dataclass
class ByteNetwork:
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, seed: int = 0, prior: float = 0.5) -> Self:
        """Initialize random hidden layers and an output layer that always predicts ``prior``."""
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(size=(256, _EMBEDDING)),
            "filters": rng.normal(size=(_WIDTH * _EMBEDDING, _FILTERS))
            / (_WIDTH * _EMBEDDING),
            "filter_bias": np.zeros(_FILTERS),
            "dense": rng.normal(size=(_FILTERS, _FEATURES)) / np.sqrt(_FILTERS),
            "dense_bias": np.zeros(_FEATURES),
            "output": np.zeros(2 * _FEATURES),
            "output_bias": np.log([prior / (1 - prior)]),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text, processing chunks in batches."""
        data, starts, text_ids = _chunk_texts(texts)
        sums = np.zeros((len(texts), _FEATURES))
        maxima = np.full((len(texts), _FEATURES), -1.0)
        for i in range(0, len(starts), _BATCH_SIZE):
            pooled = self._responses(data[starts[i : i + _BATCH_SIZE]]).max(axis=0)
            features = self._features(pooled).astype(np.float64)
            rows, offsets = np.unique(text_ids[i : i + _BATCH_SIZE], return_index=True)
            sums[rows] += np.add.reduceat(features, offsets)
            maxima[rows] = np.maximum(
                maxima[rows], np.maximum.reduceat(features, offsets)
            )
        return self._probability(
            np.hstack([sums / np.bincount(text_ids)[:, None], maxima])
        )

    def gradients(
        self, texts: Sequence[bytes], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss over a mini-batch."""
        w = self.weights
        data, starts, text_ids = _chunk_texts(texts)
        chunks = data[starts]
        counts = np.bincount(text_ids)
        batches = (
            chunks[i : i + _BATCH_SIZE] for i in range(0, len(chunks), _BATCH_SIZE)
        )
        argmax = np.concatenate(
            [_argmax_positions(self._responses(batch)) for batch in batches]
        )
        # Max pooling only propagates gradients to the bytes in each filter's argmax window.
        byte_ids = chunks[
            np.arange(len(chunks))[:, None], argmax.T[:, :, None] + np.arange(_WIDTH)
        ]
        windows = w["embedding"][byte_ids].reshape(_FILTERS, len(chunks), -1)
        pooled = np.einsum("fcx,xf->cf", windows, w["filters"])
        features = self._features(pooled)
        offsets = np.cumsum(counts) - counts
        maxima = np.maximum.reduceat(features, offsets)
        text_features = np.hstack(
            [np.add.reduceat(features, offsets) / counts[:, None], maxima]
        )

        d_logit = (self._probability(text_features) - labels) / len(texts)
        d_mean, d_max = np.hsplit(np.outer(d_logit, w["output"]), 2)
        max_mask = (features == maxima[text_ids]).astype(float)
        d_features = (d_mean / counts[:, None])[text_ids]
        d_features += max_mask * (d_max / np.add.reduceat(max_mask, offsets))[text_ids]
        d_dense = (d_features * (1 - features**2)).astype(features.dtype)
        d_pooled = d_dense @ w["dense"].T
        d_windows = (d_pooled.T[:, :, None] * w["filters"].T[:, None]).reshape(
            -1, _EMBEDDING
        )
        return {
            "embedding": np.stack(
                [np.bincount(byte_ids.ravel(), d, 256) for d in d_windows.T], axis=1
            ),
            "filters": np.einsum("fcx,cf->xf", windows, d_pooled),
            "filter_bias": d_pooled.sum(axis=0),
            "dense": (pooled + w["filter_bias"]).T @ d_dense,
            "dense_bias": d_dense.sum(axis=0),
            "output": d_logit @ text_features,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution outputs with shape ``(positions, chunks, filters)``."""
        embedded = (
            self.weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
        )
        windows = sliding_window_view(embedded, _WIDTH * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        return windows.transpose(1, 0, 2) @ self.weights["filters"]

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        w = self.weights
        return np.tanh((pooled + w["filter_bias"]) @ w["dense"] + w["dense_bias"])

    def _probability(self, text_features: np.ndarray) -> np.ndarray:
        logit = text_features @ self.weights["output"] + self.weights["output_bias"]
        return (1 + np.tanh(logit / 2)) / 2


def train_network(
    texts: Sequence[bytes],
    labels: Sequence[int],
    *,
    steps: int = 400,
    batch_size: int = 24,
    learning_rate: float = 0.01,
    weight_decay: float = 0.1,
    seed: int = 0,
) -> ByteNetwork:
    """Train all layers with AdamW. If either class is missing, predict the smoothed label mean."""
    labels, rng = np.array(labels, float), np.random.default_rng(seed)
    network = ByteNetwork.untrained(seed, (labels.sum() + 1) / (len(labels) + 2))
    if labels.sum() in (0, len(labels)):
        return network
    epochs = -(-steps * batch_size // len(labels))
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
    exp_avg = dict.fromkeys(network.weights, 0.0)
    exp_avg_sq = dict.fromkeys(network.weights, 0.0)
    for step, batch in enumerate(
        order[: steps * batch_size].reshape(steps, batch_size), 1
    ):
        lr = learning_rate * (1 - (step - 1) / steps)
        for name, gradient in network.gradients(
            [texts[i] for i in batch], labels[batch]
        ).items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
            exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8
            decay = 0 if name.endswith("bias") else weight_decay * network.weights[name]
            network.weights[name] -= lr * (
                exp_avg[name] / (1 - 0.9**step) / denom + decay
            )
    return network


def _argmax_positions(responses: np.ndarray) -> np.ndarray:
    """Return each filter's argmax. Mutates ``responses``; allows up to 256 positions per chunk."""
    # Packing the position into the low byte and taking the max is several times faster than argmax.
    bits = responses.view(f"i{responses.itemsize}")
    bits &= ~0xFF
    bits |= np.arange(len(bits), dtype=bits.dtype)[:, None, None]
    return responses.max(axis=0).view(bits.dtype) & 0xFF


def _chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sliding-window view of the concatenated texts, chunk offsets and their text indices.

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk are padded.
    """
    texts = [text.ljust(_CHUNK, _PADDING) for text in texts]
    sizes = np.fromiter(map(len, texts), np.int64)
    counts = -(-(sizes - _CHUNK) // _STRIDE) + 1
    text_ids = np.repeat(np.arange(len(texts)), counts)
    chunk_idx = np.arange(len(text_ids)) - (np.cumsum(counts) - counts)[text_ids]
    starts = np.cumsum(sizes)[text_ids] - np.maximum(
        sizes[text_ids] - chunk_idx * _STRIDE, _CHUNK
    )
    return (
        sliding_window_view(np.frombuffer(b"".join(texts), np.uint8), _CHUNK),
        starts,
        text_ids,
    )
