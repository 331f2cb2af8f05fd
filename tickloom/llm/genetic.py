"""A single island of an island-model grouping genetic algorithm for bin packing.

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996). Each gene is a
whole bin. A packing is an array holding each item's bin ID, with IDs numbered contiguously.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 12
_MAX_REMOVED_BINS = 8


@dataclass
class Island:
    """Evolves packings of items with the given ``sizes``, none larger than ``capacity``."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def found(self, population_size: int) -> list[np.ndarray]:
        """Initialise a population with best-fit decreasing, then randomised best-fit packings."""
        empty = np.full(len(self.sizes), _UNPLACED, np.int32)
        population = [self.best_fit(empty, disorder=0.0)]
        while len(population) < population_size and not self.is_optimal(population[-1]):
            population.append(
                self.best_fit(empty, disorder=self.random.uniform(0.02, 0.3))
            )
        return population

    def evolve(
        self, population: list[np.ndarray], size: int, iterations: int
    ) -> list[np.ndarray]:
        """Evolve for up to ``iterations``; return the ``size`` fittest packings, best first."""
        by_fitness = {self.fitness(packing): packing for packing in population}
        for _ in range(iterations):
            ranking = sorted(by_fitness, reverse=True)[:size]
            by_fitness = {fitness: by_fitness[fitness] for fitness in ranking}
            if self.is_optimal(by_fitness[ranking[0]]):
                break
            # Select the receiver by binary tournament and the donor uniformly at random.
            first, second, donor = self.random.integers(len(ranking), size=3)
            child = self.cross(
                by_fitness[ranking[min(first, second)]], by_fitness[ranking[donor]]
            )
            for offspring in (
                child,
                self.mutate(child),
                self.mutate(by_fitness[ranking[0]]),
            ):
                by_fitness[self.fitness(offspring)] = offspring
        return [
            by_fitness[fitness] for fitness in sorted(by_fitness, reverse=True)[:size]
        ]

    def fitness(self, packing: np.ndarray) -> tuple[int, float]:
        """Score a packing, preferring fewer bins, then uneven loads, which help to empty a bin."""
        loads = self._fills(packing)
        return -len(loads), float(np.square(loads).sum())

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Check if the bin count meets the lower bound from total size or items over half a bin."""
        size_bound = -(-self.sizes.sum() // self.capacity)
        return packing.max() < max(
            1, size_bound, np.count_nonzero(2 * self.sizes > self.capacity)
        )

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting well-filled ``donor`` bins into ``receiver``.

        Any receiver bin that shares an item with an injected bin is removed, and its remaining
        items are reinserted using best fit.
        """
        loads = self._fills(donor)
        candidate_bins = np.flatnonzero(loads >= loads.mean())
        count = self.random.integers(1, _MAX_INJECTED_BINS + 1)
        injected = _bin_membership_mask(
            donor, self.random.choice(candidate_bins, count)
        )
        child = np.where(
            _bin_membership_mask(receiver, receiver[injected]), _UNPLACED, receiver
        )
        child[injected] = donor[injected] + receiver.max() + 1
        return self.best_fit(child, disorder=0.0)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, favouring emptier ones, and repack their items by best fit."""
        free_space = self.capacity - self._fills(packing)
        priority = (free_space + 0.5) / self.random.exponential(size=len(free_space))
        removed_bins = np.argsort(priority)[
            -self.random.integers(2, _MAX_REMOVED_BINS + 1) :
        ]
        return self.best_fit(
            np.where(_bin_membership_mask(packing, removed_bins), _UNPLACED, packing),
            0.3,
        )

    def best_fit(self, packing: np.ndarray, disorder: float) -> np.ndarray:
        """Assign each unplaced item to the fullest bin it fits in, roughly largest first."""
        packing, unplaced = packing.copy(), np.flatnonzero(packing == _UNPLACED)
        priority = self.sizes[unplaced] * np.exp(
            disorder * self.random.standard_normal(len(unplaced))
        )
        unplaced = unplaced[np.argsort(-priority, kind="stable")]
        free_space = (self.capacity - self._fills(packing)).astype(np.int64)
        min_size = self.sizes[unplaced].min(initial=self.capacity)
        usable = np.flatnonzero((free_space >= min_size) & (free_space < self.capacity))
        open_bins = sorted(
            zip(free_space[usable].tolist(), usable.tolist(), strict=True)
        )
        num_bins = len(free_space)
        for item, size in zip(
            unplaced.tolist(), self.sizes[unplaced].tolist(), strict=True
        ):
            best_index = bisect_left(open_bins, (size, 0))
            if best_index < len(open_bins):
                remaining, bin_id = open_bins.pop(best_index)
            else:
                remaining = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            packing[item] = bin_id
            if remaining - size >= min_size:
                insort(open_bins, (remaining - size, bin_id))
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNPLACED, self.sizes)[1:]


def _bin_membership_mask(packing: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
    is_selected = np.zeros(len(packing), bool)
    is_selected[bin_ids] = True
    return is_selected[packing]
