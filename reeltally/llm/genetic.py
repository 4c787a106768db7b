"""A single island of an island-model grouping genetic algorithm for bin packing.

Each gene is a whole bin, as in Falkenauer, "A hybrid grouping genetic algorithm for bin packing"
(1996). A packing is an array of each item's bin index, with items sorted by decreasing size.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 4
_MAX_DISSOLVED_BINS = 3


class Island:
    """Evolves packings for one list of item sizes. Results are deterministic for a given seed."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: tuple[int, ...]):
        self._sizes = sizes
        self._capacity = capacity
        self._random = np.random.default_rng(seed)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the total size of the items in each bin."""
        return np.bincount(packing + 1, self._sizes)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key favoring fewer bins, then fuller bins (others get easier to empty)."""
        fills = self.fills(packing)
        return len(fills), -int(fills @ fills)

    def lower_bound(self) -> int:
        """Return the Martello-Toth L2 lower bound on the number of bins."""
        capacity = self._capacity
        counts = np.bincount(self._sizes, minlength=capacity + 2)
        suffix_counts = np.cumsum(counts[::-1])[::-1]
        suffix_volumes = np.cumsum((counts * np.arange(len(counts)))[::-1])[::-1]
        small_cutoffs = np.arange(capacity // 2 + 1)
        large_cutoffs = capacity - small_cutoffs + 1
        shared_bins = -(
            -(suffix_volumes[small_cutoffs] - suffix_volumes[large_cutoffs]) // capacity
        )
        return int(
            max(
                (suffix_counts[large_cutoffs] + shared_bins).max(),
                suffix_counts[capacity // 2 + 1],
            )
        )

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then increasingly noisy orderings."""
        packings = []
        for noise in np.linspace(0, 0.3, count):
            noisy_sizes = self._sizes * np.exp(
                self._random.normal(0, noise, len(self._sizes))
            )
            empty = np.full(len(self._sizes), _UNPLACED, np.int32)
            packings.append(
                self._best_fit(empty, np.argsort(-noisy_sizes, kind="stable"))
            )
        return packings

    def evolve(
        self, population: list[np.ndarray], size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the ``size`` best with distinct costs, best first.

        Stops early once a packing reaches the lower bound.
        """
        by_cost = {self.cost(packing): packing for packing in population}
        min_bins = self.lower_bound()
        for _ in range(n_offspring):
            costs = sorted(by_cost)
            if costs[0][0] == min_bins:
                break
            receiver = by_cost[costs[self._random.integers(len(costs), size=2).min()]]
            donor = population[self._random.integers(len(population))]
            child = self._crossover(receiver, donor)
            by_cost[self.cost(child)] = child
            if len(by_cost) > size:
                del by_cost[max(by_cost)]
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def _crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, and dissolve the receiver bins that duplicate their items.

        As a mutation, a few underfilled bins are also dissolved. Freed items are repacked.
        """
        receiver_fills = self.fills(receiver)
        donor_fills = self.fills(donor)
        improvement = np.bincount(
            donor, (donor_fills[donor] - receiver_fills[receiver]).clip(0)
        )
        injected = self._draw(
            improvement * (donor_fills >= np.median(donor_fills)), _MAX_INJECTED_BINS
        )
        moved = injected[donor]
        dissolved = self._draw(self._capacity - receiver_fills, _MAX_DISSOLVED_BINS)
        dissolved[receiver[moved]] = True

        retained_ids = np.where(dissolved, _UNPLACED, np.cumsum(~dissolved) - 1)
        injected_ids = np.sum(~dissolved) + np.cumsum(injected) - 1
        child = np.where(moved, injected_ids[donor], retained_ids[receiver]).astype(
            np.int32
        )
        return self._best_fit(child, np.flatnonzero(child == _UNPLACED))

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of up to ``max_bins`` bins, sampled in proportion to their weights."""
        mask = np.zeros(len(weights), bool)
        if weights.any():
            count = self._random.integers(1, max_bins + 1)
            mask[
                self._random.choice(len(weights), count, p=weights / weights.sum())
            ] = True
        return mask

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item, in order, to the tightest bin that fits it, or else to a new bin."""
        residuals = self._capacity - self.fills(packing)
        usable = np.flatnonzero(
            residuals >= self._sizes[items].min(initial=self._capacity)
        )
        bins_by_residual = defaultdict(list)
        for bin_id, residual in zip(usable.tolist(), residuals[usable].tolist()):
            bins_by_residual[residual].append(bin_id)
        # Bit r is set if some bin has a residual capacity of exactly r.
        residual_bitset = sum(1 << residual for residual in bins_by_residual)
        n_bins, assignments = len(residuals), []
        for size in self._sizes[items].tolist():
            if feasible := residual_bitset >> size:
                residual = size + (feasible & -feasible).bit_length() - 1
                bin_id = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    residual_bitset ^= 1 << residual
            else:
                residual, bin_id, n_bins = self._capacity, n_bins, n_bins + 1
            bins_by_residual[residual - size].append(bin_id)
            residual_bitset |= 1 << (residual - size)
            assignments.append(bin_id)
        packing[items] = assignments
        return packing
