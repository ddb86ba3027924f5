"""One island of a grouping genetic algorithm for bin packing.

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996). A packing is an
array of each item's bin id, with bins numbered consecutively. Each gene is a whole bin.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

DISPLACED = -1

# Limits on the number of bins injected by crossover and emptied by mutation.
MAX_INJECTED = 8
MAX_EMPTIED = 6
# Relative noise that perturbs the item order for every initial individual except the first.
ORDER_NOISE = 0.05


@dataclass(frozen=True)
class Island:
    """Evolves one subpopulation, given item ``lengths``, bin ``capacity`` and its own RNG."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def found(self, size: int) -> list[np.ndarray]:
        """Create an initial population that includes best-fit decreasing, so no result is worse."""
        noise = self.random.normal(1, ORDER_NOISE, (size, len(self.lengths)))
        noise[0] = 1
        unassigned = np.full(len(self.lengths), DISPLACED)
        orders = np.argsort(-self.lengths * noise, axis=1, kind="stable")
        return [self.best_fit(unassigned, order) for order in orders]

    def evolve(
        self, population: list[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the ``size`` best packings, best first."""
        min_bins = -(-self.lengths.sum() // self.capacity)
        ranked = sorted(
            ((self.cost(bins), bins) for bins in population), key=_first_element
        )[:size]
        for _ in range(n_children):
            if ranked[0][1].max() + 1 == min_bins:
                break
            host, donor = np.sort(self.random.integers(len(ranked), size=2))
            child = self.cross(ranked[host][1], ranked[donor][1])
            insort(ranked, (self.cost(child), child), key=_first_element)
            del ranked[size:]
        return [bins for _, bins in ranked]

    def cost(self, bins: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill, which favours nearly emptying a bin."""
        fill_ratios = self._fills(bins) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def cross(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, empty overlapping host bins, then mutate and repack."""
        loads = self._fills(donor)
        well_filled = np.flatnonzero(loads >= loads.mean())
        is_injected = np.isin(donor, self._some(well_filled, MAX_INJECTED))
        child = np.where(np.isin(host, host[is_injected]), DISPLACED, host)
        child[is_injected] = host.max() + 1 + donor[is_injected]

        child = _renumber_bins(child)
        emptiest = np.argsort(self._fills(child), kind="stable")[: 4 * MAX_EMPTIED]
        child[np.isin(child, [emptiest[0], *self._some(emptiest, MAX_EMPTIED)])] = (
            DISPLACED
        )
        child = self._swap_in(_renumber_bins(child))
        return self.best_fit(child, self._displaced(child))

    def best_fit(self, bins: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, opening a new bin if needed."""
        bins, residuals = bins.copy(), self.capacity - self._fills(bins)
        usable = np.flatnonzero(residuals >= self.lengths[items].min())
        open_bins = sorted(zip(residuals[usable].tolist(), usable.tolist()))
        n_bins = len(residuals)
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            i = bisect_left(open_bins, (length, 0))
            residual, bin_id = (
                open_bins.pop(i) if i < len(open_bins) else (self.capacity, n_bins)
            )
            bins[item], n_bins = bin_id, max(n_bins, bin_id + 1)
            if residual > length:
                insort(open_bins, (residual - length, bin_id))
        return bins

    def _swap_in(self, bins: np.ndarray) -> np.ndarray:
        """Swap displaced items with shorter ones to fill bins and leave smaller items to repack."""
        residuals = self.capacity - self._fills(bins)
        placed = np.flatnonzero(bins != DISPLACED)
        placed = placed[residuals[bins[placed]] > 0]
        for item in self._displaced(bins):
            gains = self.lengths[item] - self.lengths[placed]
            max_gains = residuals[bins[placed]]
            gains[gains > max_gains] = 0
            if gains.max(initial=0) > 0:
                best = gains.argmax()
                residuals[bins[placed[best]]] -= gains[best]
                bins[item], bins[placed[best]] = bins[placed[best]], DISPLACED
                placed[best] = item
        return bins

    def _displaced(self, bins: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(bins == DISPLACED)
        return items[np.argsort(-self.lengths[items], kind="stable")]

    def _fills(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins + 1, self.lengths)[1:].astype(np.int64)

    def _some(self, choices: np.ndarray, max_samples: int) -> np.ndarray:
        return self.random.choice(choices, self.random.integers(1, max_samples + 1))


def _first_element(pair: tuple[float, np.ndarray]) -> float:
    return pair[0]


def _renumber_bins(bins: np.ndarray) -> np.ndarray:
    is_used = np.bincount(bins + 1)[1:] > 0
    return np.append(np.cumsum(is_used) - 1, DISPLACED)[bins]
