"""Weighted MinHash using improved consistent weighted sampling (ICWS), based on Ioffe (2010).

For each sample, element ``k`` with weight ``w`` draws ``r, c ~ Gamma(2, 1)`` and ``b ~ U(0, 1)``,
which depend only on ``k``. With ``t = floor(ln w / r + b)``, the sample is the pair ``(k, t)``
that minimizes ``ln c - r (t - b + 1)``. The collision probability of two sets equals their
weighted Jaccard similarity.
"""

import numpy as np

from tickloom.llm.arrays import sequence_hash

# Five bit fields of an element's hash each index a row of random values, one value per sample.
_FIELD_BITS = 12
_ELEMENTS_PER_BATCH = 384


class WeightedSampler:
    """Computes weighted MinHash signatures that are deterministic across processes."""

    def __init__(self, num_samples: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        shape = (2**_FIELD_BITS, num_samples)
        # A Gamma(2, 1) variate is the sum of two exponential variates.
        self._exponential = rng.standard_exponential(shape).astype(np.float32)
        self._uniform = rng.random(shape, np.float32)

    def sample(
        self, elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return one row of hashed samples for each non-empty set delimited by ``offsets``."""
        shape = (len(offsets) - 1, self._uniform.shape[1])
        min_ranks = np.full(shape, np.inf, np.float32)
        min_indices = np.zeros(shape, np.int64)
        levels = np.zeros(shape, np.int64)
        shifts = np.arange(5, dtype=np.uint64)[:, None] * _FIELD_BITS
        fields = (elements >> shifts).astype(np.uint16) % 2**_FIELD_BITS
        log_weights = np.log(weights).astype(np.float32)[:, None]
        for row, (set_start, set_end) in enumerate(
            zip(offsets[:-1], offsets[1:], strict=True)
        ):
            for start in range(set_start, set_end, _ELEMENTS_PER_BATCH):
                batch = slice(start, min(start + _ELEMENTS_PER_BATCH, set_end))
                level, rank = self._draw(fields[:, batch], log_weights[batch])
                np.minimum(min_ranks[row], rank.min(axis=0), out=min_ranks[row])
                element, sample = np.divmod(
                    np.flatnonzero(rank == min_ranks[row]), shape[1]
                )
                min_indices[row, sample] = start + element
                levels[row, sample] = level[element, sample]
        return sequence_hash([elements[min_indices], levels.view(np.uint64)])

    def _draw(
        self, fields: np.ndarray, log_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        r, level, c, c_addend = self._exponential.take(fields[:4], axis=0)
        b = self._uniform.take(fields[4], axis=0)
        r += level
        c += c_addend
        np.divide(log_weights, r, out=level)
        level += b
        np.floor(level, out=level)
        b -= level
        b -= 1
        b *= r
        b += np.log(c, out=c)
        return level, b


def weighted_jaccard(
    x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return ``sum(min) / sum(max)`` for two non-empty ``(sorted elements, weights)`` pairs."""
    indices = np.minimum(np.searchsorted(y[0], x[0]), len(y[0]) - 1)
    intersection = np.minimum(x[1], y[1][indices])[y[0][indices] == x[0]].sum()
    return intersection / (x[1].sum() + y[1].sum() - intersection)
