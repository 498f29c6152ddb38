"""Bags of word shingles, weighted Jaccard similarity and BagMinHash signatures (Ertl, KDD 2018)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clausemill.llm.arrays import Words, positions_in_runs, splitmix64

_LEFT, _RIGHT, _SIBLING, _LEAF = (np.uint64(stream << 60) for stream in range(1, 5))
_UNITS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class Bags:
    """Non-empty multisets in flat arrays. Bag ``i`` has the sorted ``elements[bounds[i]:bounds[i + 1]]``."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, classes: np.ndarray, size: int) -> "Bags":
        """Count the shingles of ``size`` lowercased words in each text. A shorter text yields a single shingle."""
        words = Words(pc.utf8_lower(texts), classes)
        padding = np.maximum(size - np.diff(words.bounds), 0)
        hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        word_offsets = words.bounds + np.append(0, np.cumsum(padding))
        shingles = np.zeros(len(hashes) - size + 1, np.uint64)
        for i in range(size):
            shingles = (
                shingles * np.uint64(0x100000001B3) + hashes[i : i + len(shingles)]
            )
        text_shingles = [
            np.sort(shingles[start : end - size + 1])
            for start, end in pairwise(word_offsets.tolist())
        ]
        shingles = np.concatenate(text_shingles)
        offsets = word_offsets - (size - 1) * np.arange(len(word_offsets))
        is_run_start = np.append(True, shingles[1:] != shingles[:-1])
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            shingles[run_starts],
            np.diff(run_starts, append=len(shingles)),
            np.searchsorted(run_starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.bounds[:-1])

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per bag. Equal bags have equal checksums."""
        weights = self.weights.astype(np.uint64)
        sums = [
            np.add.reduceat(
                splitmix64(self.elements + salt) * weights, self.bounds[:-1]
            )
            for salt in (_LEFT, _RIGHT)
        ]
        return np.column_stack(sums)

    def similarities(self, other: "Bags") -> np.ndarray:
        """Return the exact weighted Jaccard similarity of each bag to the bag at the same index in ``other``."""
        overlap = np.zeros(len(self))
        for i, (left, right) in enumerate(
            zip(pairwise(self.bounds), pairwise(other.bounds))
        ):
            left, right = slice(*left), slice(*right)
            match_indices = right.start + np.searchsorted(
                other.elements[right][:-1], self.elements[left]
            )
            is_match = other.elements[match_indices] == self.elements[left]
            overlap[i] = (
                np.minimum(self.weights[left], other.weights[match_indices]) @ is_match
            )
        return overlap / (self.totals() + other.totals() - overlap)

    def similarity_matrix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact pairwise similarities between the bags indexed by ``left`` and by ``right``.

        The k-th occurrence of an element is treated as a distinct unit, which reduces multiset intersection to set
        intersection. Intersection sizes are computed with matrix products over the shared units.
        """
        bag_ids = np.repeat(np.arange(len(self)), self.totals())
        units = np.repeat(self.elements, self.weights) + splitmix64(
            positions_in_runs(self.weights).astype(np.uint64)
        )
        order = np.argsort(units)
        is_duplicate = np.append(False, np.diff(units[order]) == 0)
        is_shared = is_duplicate | np.roll(is_duplicate, -1)
        bag_ids = bag_ids[order][is_shared]
        unit_ids = np.cumsum(~is_duplicate[is_shared]) - 1
        overlap = np.zeros((len(left), len(right)))
        split_indices = np.flatnonzero(np.diff(unit_ids // _UNITS_PER_PRODUCT)) + 1
        for rows, cols in zip(
            np.split(bag_ids, split_indices),
            np.split(unit_ids % _UNITS_PER_PRODUCT, split_indices),
        ):
            incidence = np.zeros((len(self), cols.max(initial=0) + 1), np.float32)
            incidence[rows, cols] = 1
            overlap += incidence[left] @ incidence[right].T
        totals = self.totals()
        return np.where(
            left[:, None] == right,
            1,
            overlap / (totals[left, None] + totals[right] - overlap),
        )


def signatures(bags: Bags, size: int, seed: int = 0) -> np.ndarray:
    """Compute a BagMinHash signature of ``size`` components for each bag.

    Two bags match in each component with probability equal to their weighted Jaccard similarity.

    Each unit of an element's weight has a Poisson process that depends only on the element and the unit. Its
    points are assigned to random components, and a component's value is the time of its earliest point. Points are
    only sampled up to a time horizon by which nearly all components have one. The horizon is doubled for the few
    bags that still have empty components.
    """
    min_times = np.full((len(bags), size), np.inf)
    horizons = size * (np.log(size) + 2) / bags.totals()
    bag_ids = np.repeat(np.arange(len(bags)), np.diff(bags.bounds))
    seeds = splitmix64(bags.elements ^ np.uint64(seed))
    weights = bags.weights
    while len(bag_ids):
        _sample_leaf_points(
            min_times, horizons, *_descend_to_leaves(bag_ids, seeds, weights, horizons)
        )
        is_pending = np.isinf(min_times).any(axis=1)[bag_ids]
        bag_ids = bag_ids[is_pending]
        seeds = seeds[is_pending]
        weights = weights[is_pending]
        horizons = 2 * horizons
    # Round to single precision to drop the low-order bits, where logarithms can differ between CPUs.
    return min_times.astype(np.float32).view(np.uint32)


def _exponential_variates(seeds: np.ndarray) -> np.ndarray:
    return -np.log(((seeds >> np.uint64(11)).view(np.int64) + 0.5) * 2.0**-53)


def _descend_to_leaves(
    bag_ids: np.ndarray, seeds: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> list[np.ndarray]:
    """Return the bag id, seed and first point of each unit of weight whose first point precedes the bag's horizon.

    The blocks of units 1, 2, 3-4, 5-8, ... each form one process whose rate is the block size. A process with a
    point before the horizon is split in two: one half inherits the point, and the other restarts from that time.
    The cost is therefore logarithmic in the weight, and bags sample the same points for the units they share.
    """
    block_counts = np.frexp(weights - 1)[1] + 1
    block_indices = positions_in_runs(block_counts)
    bag_ids, seeds, weights = (
        np.repeat(values, block_counts) for values in (bag_ids, seeds, weights)
    )
    seeds = splitmix64(seeds + block_indices.astype(np.uint64))
    block_starts = (1 << block_indices) >> 1
    widths = np.maximum(block_starts, 1)
    processes = [
        bag_ids,
        seeds,
        _exponential_variates(seeds) / widths,
        widths,
        weights - block_starts,
    ]
    leaves = []
    while len(processes[0]):
        bag_ids, seeds, times, widths, units = processes
        is_active = (times < horizons[bag_ids]) & (units > 0)
        leaf_indices = np.flatnonzero(is_active & (widths == 1))
        leaves.append([bag_ids[leaf_indices], seeds[leaf_indices], times[leaf_indices]])
        split_indices = np.flatnonzero(is_active & (widths > 1))
        bag_ids, seeds, times, widths, units = (
            values[split_indices] for values in processes
        )
        half = widths >> 1
        draws = splitmix64(seeds + _SIBLING)
        is_left = draws & np.uint64(1) == 0
        next_times = times + _exponential_variates(draws) / half
        left = [
            bag_ids,
            splitmix64(seeds + _LEFT),
            np.where(is_left, times, next_times),
            half,
            units,
        ]
        right = [
            bag_ids,
            splitmix64(seeds + _RIGHT),
            np.where(is_left, next_times, times),
            half,
            units - half,
        ]
        processes = [np.concatenate(children) for children in zip(left, right)]
    return [np.concatenate(values) for values in zip(*leaves)]


def _sample_leaf_points(
    min_times: np.ndarray,
    horizons: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
) -> None:
    """Update ``min_times`` in place with each process's points up to the horizon, sampling in growing batches."""
    size, n_drawn = min_times.shape[1], 0
    while len(bag_ids):
        batch_size = max(n_drawn // 2, 1)
        draws = splitmix64(
            seeds
            + _LEAF
            + np.arange(n_drawn, n_drawn + batch_size, dtype=np.uint64)[:, None]
        )
        points = np.cumsum(np.vstack([times, _exponential_variates(draws)]), axis=0)
        components = (splitmix64(draws) >> np.uint64(32)).view(np.int64) * size >> 32
        points[points >= horizons[bag_ids]] = np.inf
        np.minimum.at(
            min_times.reshape(-1),
            (bag_ids * size + components).ravel(),
            points[:-1].ravel(),
        )
        active = np.flatnonzero(np.isfinite(points[-1]))
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        times = points[-1][active]
        n_drawn = n_drawn + batch_size
