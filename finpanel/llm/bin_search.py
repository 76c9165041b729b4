"""Bin packing for a single shard: best-fit decreasing followed by a swap-based local search.

The search applies a move, a 1-for-1 swap or a 2-for-1 swap between two partially filled bins
whenever it increases the sum of squared bin loads. This shifts load from lighter bins to fuller
ones until the lighter bins are empty. The objective is bounded and strictly increases with every
swap, so the search terminates.
"""

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np

_NO_ITEM = -1


def pack_bins(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bin id assigned to each item."""
    return improve_packing(sizes, best_fit_decreasing(sizes, capacity), capacity)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, largest first, to the bin where it leaves the least remaining capacity."""
    bins = np.zeros(len(sizes), np.int64)
    open_bins = []
    bin_count = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        index = bisect_left(open_bins, (size, 0))
        if index == len(open_bins):
            open_bins.append((capacity, bin_count))
            bin_count += 1
        remaining, bin_id = open_bins.pop(index)
        bins[item] = bin_id
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
    return bins


def improve_packing(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Run local search until no improving swap remains or the bin count hits its lower bound."""
    lower_bound = max(
        -(-sizes.sum() // capacity), np.count_nonzero(2 * sizes > capacity)
    )
    search = _LocalSearch(sizes, bins, capacity)
    while np.count_nonzero(search.fills) > lower_bound and search.sweep():
        pass
    return search.bins[:-1]


class _LocalSearch:
    """Local search state: bin assignments, loads and contents.

    Items move in subsets of up to two, stored as index pairs padded with ``_NO_ITEM``.
    """

    def __init__(self, sizes: np.ndarray, bins: np.ndarray, capacity: int):
        self.capacity = capacity
        self.fills = np.bincount(bins, sizes).astype(np.int64)
        # Append sentinel entries so that ``_NO_ITEM`` can be used as an index.
        self.sizes = np.append(sizes, 0)
        self.bins = np.append(bins, -1)
        self.contents = [[] for _ in self.fills]
        for item, bin_id in enumerate(bins.tolist()):
            self.contents[bin_id].append(item)

    def sweep(self) -> bool:
        """Apply the best swap for each partially filled bin, fullest first.

        Return whether any swap was made.
        """
        partial_bins = np.flatnonzero((self.fills > 0) & (self.fills < self.capacity))
        candidates = np.array(
            [subset for bin_id in partial_bins for subset in self._parcels(bin_id)]
        )
        candidate_sizes = self.sizes[candidates].sum(axis=1)
        order = np.argsort(candidate_sizes, kind="stable")
        candidates, candidate_sizes = candidates[order], candidate_sizes[order]
        targets = partial_bins[np.argsort(-self.fills[partial_bins], kind="stable")]
        return (
            sum(self._top_up(target, candidates, candidate_sizes) for target in targets)
            > 0
        )

    def _parcels(self, bin_id: int) -> list[tuple[int, int]]:
        """Return a bin's single items and item pairs, each deduplicated by total size."""
        by_size = {}
        for item in self.contents[bin_id]:
            by_size.setdefault(self.sizes[item], []).append(item)
        pair_items = [item for items in by_size.values() for item in items[:2]]
        pairs = {
            self.sizes[a] + self.sizes[b]: (a, b)
            for a, b in combinations(pair_items, 2)
        }
        return [*((items[0], _NO_ITEM) for items in by_size.values()), *pairs.values()]

    def _top_up(
        self, target: int, candidates: np.ndarray, candidate_sizes: np.ndarray
    ) -> bool:
        """Try to swap a possibly empty subset of bin ``target`` for a larger candidate that fits."""
        load = self.fills[target]
        subsets = np.array([(_NO_ITEM, _NO_ITEM), *self._parcels(target)])
        subset_sizes = self.sizes[subsets].sum(axis=1)
        starts = np.searchsorted(candidate_sizes, subset_sizes, "right")
        counts = (
            np.searchsorted(
                candidate_sizes, subset_sizes + self.capacity - load, "right"
            )
            - starts
        )
        out_idx = np.repeat(np.arange(len(subsets)), counts)
        in_idx = (
            np.arange(len(out_idx)) + (starts + counts - np.cumsum(counts))[out_idx]
        )

        deltas = candidate_sizes[in_idx] - subset_sizes[out_idx]
        second_items = candidates[in_idx, 1]
        sources = self.bins[candidates[in_idx, 0]]
        # Candidates are built at the start of the sweep, so a pair may now span two bins.
        is_valid_pair = (self.bins[second_items] == sources) & (
            subsets[out_idx, 1] == _NO_ITEM
        )
        is_valid = (sources != target) & ((second_items == _NO_ITEM) | is_valid_pair)
        gains = is_valid * deltas * (load + deltas - self.fills[sources])
        if gains.max(initial=0) <= 0:
            return False
        best = gains.argmax()
        self._move(candidates[in_idx[best]], target)
        self._move(subsets[out_idx[best]], sources[best])
        return True

    def _move(self, subset: np.ndarray, target: int) -> None:
        for item in subset[subset != _NO_ITEM].tolist():
            self.contents[self.bins[item]].remove(item)
            self.fills[self.bins[item]] -= self.sizes[item]
            self.contents[target].append(item)
            self.fills[target] += self.sizes[item]
            self.bins[item] = target
