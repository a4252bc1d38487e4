"""Suffix array over one shard of word ids, with vectorized binary search for multiple patterns."""

from __future__ import annotations

import numpy as np

from kennelworks.llm.arrays import run_start_mask


class SuffixArray:
    """All suffixes of ``symbols`` in ascending order. Symbols are positive, and 0 terminates each text."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Narrow each range of suffixes sharing ``depth`` leading symbols to those whose next symbol is the target."""
        bounds = self._first_not_below(
            np.tile(low, 2),
            np.tile(high, 2),
            depth,
            np.concatenate([targets, targets + 1]),
        )
        return bounds[: len(low)], bounds[len(low) :]

    def _first_not_below(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    # Give each text a unique sentinel so that comparisons never cross into the next text.
    sentinel_positions = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(sentinel_positions)
    rank[sentinel_positions] = np.arange(len(sentinel_positions))

    bits = max(int(rank.max(initial=0)).bit_length(), 1)
    depth = min(63 // bits, size)
    keys = np.zeros(size, np.int64)
    for step in range(depth):
        keys <<= bits
        keys[: size - step] |= rank[step:]

    order, tied = np.arange(size), np.arange(size)
    while len(tied):
        sort_indices = np.argsort(keys)
        order[tied] = order[tied][sort_indices]
        is_group_start = run_start_mask(keys[sort_indices])
        rank[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = rank[order[tied]] * size + rank[order[tied] + depth]
        depth *= 2
    return order
