"""A byte-level convolutional network in NumPy.

Each text is split into overlapping chunks that cover every byte. Bytes are embedded, convolved with
learned filters and max-pooled within each chunk. The mean and maximum of the pooled activations
across all chunks feed a small hidden layer and a single sigmoid output.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.arrays import lengths_to_offsets

CHUNK_BYTES = 256
FILTER_BYTES = 6

# Chunks overlap by more than the filter width, so every window fits entirely within some chunk.
_STRIDE = CHUNK_BYTES - 16
# Padding ID for texts shorter than a chunk: the first ID after the 256 byte values.
_PADDING = 256
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 16

# Number of chunks convolved at once, sized to keep their activations in the CPU cache.
_CHUNKS_PER_BATCH = 32
_BATCH_TEXTS = 32
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.02


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split a text into one or more overlapping chunks, the last aligned to the end of the text."""
    symbols = np.full(max(len(text), CHUNK_BYTES), _PADDING, np.uint16)
    symbols[: len(text)] = np.frombuffer(text, np.uint8)
    last_start = len(symbols) - CHUNK_BYTES
    return sliding_window_view(symbols, CHUNK_BYTES)[
        [*range(0, last_start, _STRIDE), last_start]
    ]


@dataclass(frozen=True)
class ByteConvNet:
    """Binary text classifier with about 20 KB of weights, regardless of training set size."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: list[np.ndarray], labels: np.ndarray, steps: int, seed: int = 0
    ) -> "ByteConvNet":
        """Train all weights with Adam on chunked ``texts`` and their 0/1 ``labels``.

        If either class is missing, training is skipped and the model predicts the smoothed prior
        of label 1 for every text.
        """
        rng = np.random.default_rng(seed)
        net = cls._initial(rng, (labels.sum() + 1) / (len(labels) + 2))
        if len(np.unique(labels)) < 2:
            return net
        net.filter_bias[:] = -net._pool(np.stack([chunks[0] for chunks in texts])).mean(
            axis=0
        )
        moments = {
            name: np.zeros((2, *w.shape), np.float32) for name, w in vars(net).items()
        }
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(texts), size=_BATCH_TEXTS)
            batch_texts = [texts[i] for i in batch_indices]
            lr = _LEARNING_RATE * min(step / 20, 1.05 - step / steps)
            for name, gradient in net.gradients(
                batch_texts, labels[batch_indices]
            ).items():
                weights, (exp_avg, exp_avg_sq) = getattr(net, name), moments[name]
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                denom = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6
                weights -= lr * (
                    exp_avg / (1 - 0.9**step) / denom + _WEIGHT_DECAY * weights
                )
        return net

    @classmethod
    def _initial(cls, rng: np.random.Generator, prior: float) -> "ByteConvNet":
        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.standard_normal((fan_in, fan_out), np.float32) / fan_in**0.5

        return cls(
            embedding=0.5 * rng.standard_normal((_PADDING + 1, _EMBEDDING), np.float32),
            filters=init_weights(FILTER_BYTES * _EMBEDDING, _FILTERS),
            filter_bias=np.zeros(_FILTERS, np.float32),
            hidden=init_weights(2 * _FILTERS, _HIDDEN),
            hidden_bias=np.zeros(_HIDDEN, np.float32),
            output=np.zeros(_HIDDEN, np.float32),
            output_bias=np.array([np.log(prior / (1 - prior))], np.float32),
        )

    def probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each chunked text in a non-empty list."""
        counts = np.array([len(chunks) for chunks in texts])
        return self._head(self._pool(np.concatenate(texts)), counts)[-1]

    def gradients(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each weight array."""
        chunks = np.concatenate(texts)
        counts = np.array([len(text) for text in texts])
        batches = np.split(
            chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH)
        )
        max_indices, pooled = map(
            np.concatenate, zip(*map(self._peaks, batches), strict=True)
        )
        features, hidden, probability = self._head(pooled, counts)

        d_logit = (probability - labels) / len(labels)
        d_hidden = np.outer(d_logit, self.output) * (1 - hidden**2)
        d_mean, d_max = np.hsplit(
            np.repeat(d_hidden @ self.hidden.T, counts, axis=0), 2
        )
        is_max = pooled == np.repeat(features[:, _FILTERS:], counts, axis=0)
        ties = np.repeat(
            np.add.reduceat(is_max, lengths_to_offsets(counts)[:-1]), counts, axis=0
        )
        d_pooled = d_mean / np.repeat(counts, counts)[:, None] + d_max * is_max / ties

        # Only a filter's argmax window receives a gradient. Accumulate it by tap, byte and filter.
        taps = np.arange(FILTER_BYTES)[:, None, None]
        window_bytes = chunks[np.arange(len(chunks))[:, None], max_indices + taps]
        flat_indices = (
            taps * len(self.embedding) + window_bytes
        ) * _FILTERS + np.arange(_FILTERS)
        shape = (FILTER_BYTES, len(self.embedding), _FILTERS)
        d_windows = np.broadcast_to(d_pooled, flat_indices.shape).ravel()
        grad_by_byte = np.bincount(
            flat_indices.ravel(), d_windows, np.prod(shape)
        ).reshape(shape)
        filters_by_tap = self.filters.reshape(FILTER_BYTES, _EMBEDDING, _FILTERS)
        return {
            "embedding": (grad_by_byte @ filters_by_tap.transpose(0, 2, 1)).sum(axis=0),
            "filters": (self.embedding.T @ grad_by_byte).reshape(self.filters.shape),
            "filter_bias": d_pooled.sum(axis=0),
            "hidden": features.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return activations shaped ``[position, chunk, filter]``, using zero-copy windows."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING
        ]
        return windows.transpose(1, 0, 2) @ self.filters

    def _peaks(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the argmax position and max-pooled activation for each chunk and filter."""
        activations = self._convolve(chunks)
        pooled = activations.max(axis=0)
        return (activations == pooled).argmax(axis=0), pooled + self.filter_bias

    def _pool(self, chunks: np.ndarray) -> np.ndarray:
        # A fixed matmul shape keeps rounding consistent, so a score doesn't depend on its batch.
        num_batches = -(-len(chunks) // _CHUNKS_PER_BATCH)
        padded = np.resize(chunks, (num_batches, _CHUNKS_PER_BATCH, CHUNK_BYTES))
        pooled = np.concatenate([self._convolve(batch).max(axis=0) for batch in padded])
        return pooled[: len(chunks)] + self.filter_bias

    def _head(self, pooled: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        pooled = pooled.astype(np.float64)
        offsets = lengths_to_offsets(counts)[:-1]
        means = np.add.reduceat(pooled, offsets) / counts[:, None]
        features = np.hstack([means, np.maximum.reduceat(pooled, offsets)])
        hidden = np.tanh(features @ self.hidden + self.hidden_bias)
        return (
            features,
            hidden,
            0.5 + 0.5 * np.tanh((hidden @ self.output + self.output_bias) / 2),
        )
