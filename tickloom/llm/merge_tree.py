"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` holds ``rank * width + i`` for the pair that starts at symbol ``i``, and each internal
node holds the minimum of its children. The root is therefore the lowest-ranked pair, with ties
going to the leftmost. A merge changes three leaves, each updated in ``log2(width)`` steps, so a
word of ``n`` symbols takes ``O(n log n)`` however repetitive it is.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tickloom.llm.arrays import lengths_to_offsets, positions_in_runs

# Sentinel for a position without a symbol. It is never part of a merge.
_GAP = 2**31 - 1

# Smaller batches of same-width words are merged one at a time, as vectorizing would not pay off.
_MIN_FOREST_SIZE = 16


class MergeTable:
    """A vocabulary's merge rules ``(left, right, merged)``, ordered by rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._never = len(merges)
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs = pd.Index(list(self._rank_of), np.int64)
        self._ranks = np.array([*self._rank_of.values(), self._never])

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to consecutive words of the given ``lengths``; return token ids and offsets."""
        symbols = symbols.astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        # Each tree has at least one padding leaf, which marks the end of its word.
        widths = 2 ** np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            word_indices = np.flatnonzero(widths == width)
            if len(word_indices) < _MIN_FOREST_SIZE:
                for start, end in zip(
                    offsets[word_indices], offsets[word_indices + 1], strict=True
                ):
                    symbols[start:end] = self._merge_word(
                        symbols[start:end].tolist(), width
                    )
                continue
            rows = np.repeat(np.arange(len(word_indices)), lengths[word_indices])
            positions = positions_in_runs(lengths[word_indices])
            symbol_indices = offsets[word_indices][rows] + positions
            cells = rows * width + positions
            grid = np.full(len(word_indices) * width, _GAP)
            grid[cells] = symbols[symbol_indices]
            self._merge_forest(grid, width)
            symbols[symbol_indices] = grid[cells]
        is_token = symbols != _GAP
        return symbols[is_token].astype(np.int32), lengths_to_offsets(is_token)[offsets]

    def _merge_word(self, word: list[int], width: int) -> list[int]:
        """Apply merges to one word, leaving a gap in place of each merged pair's right symbol."""
        symbols = [*word, _GAP]
        no_merge_key = self._never * width
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(word)))
        tree = [no_merge_key] * (2 * width)

        def update_leaf(pos: int) -> None:
            pair = symbols[pos] << 32 | symbols[next_pos[pos]]
            node = width + pos
            min_key = self._rank_of.get(pair, self._never) * width + pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        for pos in range(len(word)):
            update_leaf(pos)
        while tree[1] < no_merge_key:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _GAP
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            for pos in (right, left, max(prev_pos[left], 0)):
                update_leaf(pos)
        return symbols[:-1]

    def _merge_forest(self, grid: np.ndarray, width: int) -> None:
        """Apply merges to ``grid`` in place; each step merges the root pair of every word's tree."""
        cells = np.arange(len(grid))
        next_pos = np.minimum(cells + 1, len(grid) - 1)
        prev_pos = cells - (cells % width > 0)

        def compute_leaf_keys(indices: np.ndarray) -> np.ndarray:
            ranks = self._ranks[
                self._pairs.get_indexer(grid[indices] << 32 | grid[next_pos[indices]])
            ]
            return ranks * width + (indices & width - 1)

        trees = np.zeros((len(grid) // width, 2 * width), np.int64)
        trees[:, width:] = compute_leaf_keys(cells).reshape(-1, width)
        for level in (width >> shift for shift in range(1, width.bit_length())):
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        nodes, word_starts = trees.ravel(), cells[::width]
        while len(
            word_starts := word_starts[nodes[2 * word_starts + 1] < self._never * width]
        ):
            ranks, positions = np.divmod(nodes[2 * word_starts + 1], width)
            left = word_starts + positions
            right = next_pos[left]
            grid[left], grid[right] = self._merged[ranks], _GAP
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            changed_cells = np.stack([prev_pos[left], left, right], axis=1).ravel()
            tree_offsets = np.repeat(2 * word_starts, 3)
            node = width + (changed_cells & width - 1)
            min_keys = compute_leaf_keys(changed_cells)
            for _ in range(width.bit_length()):
                nodes[tree_offsets + node] = min_keys
                min_keys = np.minimum(min_keys, nodes[tree_offsets + (node ^ 1)])
                node >>= 1
