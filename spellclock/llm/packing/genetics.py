"""Grouping genetic algorithm for bin packing (Falkenauer, 1996), for a single island of an island model.

An individual is an array of each item's bin ID, with bins numbered consecutively from 0. Each gene is a whole bin.
"""

from bisect import bisect_left, insort

import numpy as np

UNPLACED = -1
# Maximum number of bins injected per crossover and emptied per mutation.
MAX_INJECTED = 12
MAX_EMPTIED_BINS = 6
# Items are placed in decreasing order of length, with each sort key perturbed by up to this fraction.
MAX_NOISE = 0.3


class Island:
    """Evolves a population of bin packings for items with the given lengths."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self._fewest_bins = max(
            -(-self._lengths.sum() // capacity),
            np.count_nonzero(2 * self._lengths > capacity),
        )

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomly perturbed variants of it.

        Including the unperturbed solution ensures the best individual is never worse than best-fit decreasing.
        """
        empty_assignment = np.full(len(self._lengths), UNPLACED)
        return [
            self._best_fit(empty_assignment, MAX_NOISE * i / population_size)
            for i in range(population_size)
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Generate up to `n_offspring` children and return the fittest individuals, best first.

        Stops early once a packing reaches the lower bound on the bin count and is therefore optimal.
        """
        ranked = sorted(
            ((self.cost(bins), bins) for bins in population), key=lambda entry: entry[0]
        )[:population_size]
        for _ in range(n_offspring):
            if ranked[0][0][0] <= self._fewest_bins:
                break
            parent, donor = (
                ranked[rank][1]
                for rank in self._random.integers(len(ranked), size=(2, 2)).min(axis=1)
            )
            child = (
                self.cross(parent, donor)
                if parent is not donor and self._random.random() < 0.5
                else parent
            )
            child = self.mutate(child)
            cost = self.cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda entry: entry[0])
                del ranked[population_size:]
        return [bins for _, bins in ranked]

    def cost(self, bins: np.ndarray) -> tuple[int, float]:
        """Return the cost to minimise: the bin count, then the negated mean squared fill ratio.

        The tie-breaker favours uneven loads, because a nearly empty bin is close to being eliminated.
        """
        fill_ratios = self._fills(bins) / self._capacity
        return len(fill_ratios), -float(np.mean(fill_ratios**2))

    def cross(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins, remove overlapping parent bins and repack displaced items."""
        parent_loads = self._fills(parent)
        donor_loads = self._fills(donor)
        gains = np.bincount(
            donor, np.maximum(donor_loads[donor] - parent_loads[parent], 0)
        )
        is_injected = self._draw(
            (gains + 1e-3) * (donor_loads >= donor_loads.mean()), MAX_INJECTED
        )[donor]
        has_conflict = np.bincount(parent[is_injected], minlength=len(parent_loads)) > 0
        child = np.where(
            is_injected,
            len(parent_loads) + donor,
            np.where(has_conflict[parent], UNPLACED, parent),
        )
        return self._best_fit(child, blur=0)

    def mutate(self, bins: np.ndarray) -> np.ndarray:
        """Empty a few bins, sampled with weights based on their free capacity, and repack their items."""
        is_emptied = self._draw(
            self._capacity - self._fills(bins) + 0.1, MAX_EMPTIED_BINS
        )
        return self._best_fit(np.where(is_emptied[bins], UNPLACED, bins), MAX_NOISE)

    def _best_fit(self, bins: np.ndarray, blur: float) -> np.ndarray:
        """Assign each unplaced item to the bin with the least free capacity that fits it, or open a new bin."""
        items = np.flatnonzero(bins == UNPLACED)
        noisy_lengths = self._lengths[items] * (
            1 + blur * self._random.uniform(-1, 1, len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        is_used = np.bincount(bins + 1)[1:] > 0
        free_capacity = self._capacity - self._fills(bins + 1)[1:][is_used]
        bins = np.append(np.cumsum(is_used) - 1, UNPLACED)[bins]

        # Encode each open bin as one integer: free capacity in the upper bits and bin ID in the lower 32.
        usable_ids = np.flatnonzero(
            free_capacity >= self._lengths[items].min(initial=self._capacity)
        )
        open_bins = np.sort(free_capacity[usable_ids] << 32 | usable_ids).tolist()
        next_bin_id = len(free_capacity)
        assigned_ids = []
        for encoded_length in (self._lengths[items] << 32).tolist():
            index = bisect_left(open_bins, encoded_length)
            if index < len(open_bins):
                best_bin = open_bins.pop(index)
            else:
                best_bin = self._capacity << 32 | next_bin_id
                next_bin_id = next_bin_id + 1
            insort(open_bins, best_bin - encoded_length)
            assigned_ids.append(best_bin & 0xFFFFFFFF)
        bins[items] = assigned_ids
        return bins

    def _fills(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins, self._lengths).astype(np.int64)

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of up to `max_bins` bins, selected by weighted sampling without replacement."""
        sample_size = min(
            self._random.integers(1, max_bins + 1), np.count_nonzero(weights)
        )
        keys = weights / self._random.exponential(size=len(weights))
        return keys >= np.partition(keys, -sample_size)[-sample_size]
