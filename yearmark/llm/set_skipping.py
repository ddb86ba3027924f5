"""Exact Jaccard similarity join within one tile of sets, using set-relation skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(VLDB 2017). Each set is given as its size and the shingles it shares with other sets, rarest
first. The omitted shingles would sort first, so a position is the size minus the suffix length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from yearmark.llm.arrays import (
    lengths_to_bounds,
    bounds_to_parent_indices,
    concat_ranges,
    run_starts,
    segment_sums,
)
from yearmark.llm.words import count_remaining_words

# Reuse the pivot's results if the symmetric difference is at most this fraction of a set's tokens.
MAX_DIFFERENCE = 0.5


@dataclass(frozen=True)
class ShingleSets:
    """The sets in a tile, with shingles encoded as zero-based ids in ``tokens``."""

    tokens: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray
    percent: int

    def __getitem__(self, number: int) -> np.ndarray:
        return self.tokens[self.bounds[number] : self.bounds[number + 1]]

    def needed(self, total_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets to match, given the sum of their sizes."""
        return -(-self.percent * total_sizes // (100 + self.percent))


class SkipIndex:
    """Inverted index of prefix tokens, with postings blocked by set size and sorted by position."""

    def __init__(self, sets: ShingleSets, indexed: np.ndarray):
        self.sets = sets
        set_indices = bounds_to_parent_indices(sets.bounds)
        suffix_lengths = count_remaining_words(sets.bounds)
        sizes = sets.sizes[set_indices]
        entries = np.lexsort((-suffix_lengths, sizes, sets.tokens))
        entries = entries[indexed[set_indices[entries]]]
        self.holders = set_indices[entries]
        self.holder_bounds = np.searchsorted(
            sets.tokens[entries], np.arange(sets.tokens.max() + 2)
        )

        prefix = entries[100 * suffix_lengths[entries] >= sets.percent * sizes[entries]]
        is_block_start = run_starts(sets.tokens[prefix], sizes[prefix])
        self.block_starts = np.flatnonzero(is_block_start)
        self.block_tokens = sets.tokens[prefix[is_block_start]]
        self.block_sizes = sizes[prefix[is_block_start]]
        self.entry_sets = set_indices[prefix]
        self.entry_keys = ((np.cumsum(is_block_start) - 1) << 32) + (
            sizes - suffix_lengths
        )[prefix]

    def probe(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's candidate blocks and the offset at which the scan of each can stop.

        Positional filter: at the first common token of two matching sets, both suffixes must cover
        the minimum overlap. Once an entry fails this check, so do all later entries in its block.
        """
        tokens = self.sets[number]
        size = self.sets.sizes[number]
        suffix_lengths = np.arange(len(tokens), 0, -1)
        in_prefix = 100 * suffix_lengths >= self.sets.percent * size
        starts = np.searchsorted(self.block_tokens, tokens[in_prefix], "left")
        stops = np.searchsorted(self.block_tokens, tokens[in_prefix], "right")
        blocks = concat_ranges(starts, stops)
        min_overlap = self.sets.needed(size + self.block_sizes[blocks])
        is_candidate = (
            np.repeat(suffix_lengths[in_prefix], stops - starts) >= min_overlap
        )
        max_keys = (blocks << 32) + self.block_sizes[blocks] - min_overlap
        return blocks[is_candidate], np.searchsorted(
            self.entry_keys, max_keys[is_candidate], "right"
        )

    def count_held(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each indexed set contains."""
        posting_indices = concat_ranges(
            self.holder_bounds[tokens], self.holder_bounds[tokens + 1]
        )
        return np.bincount(
            self.holders[posting_indices], minlength=len(self.sets.sizes)
        )


class Pivot:
    """Cached candidates and overlaps of one set, reused to match similar sets incrementally."""

    def __init__(self, index: SkipIndex, number: int):
        self.index = index
        self.sets = index.sets
        self.tokens = index.sets[number]
        self.has = np.zeros(len(index.holder_bounds), dtype=bool)
        self.has[self.tokens] = True
        self.unread = index.block_starts.copy()
        self.overlaps = np.full(len(self.sets.sizes), -1)

    def resembles(self, number: int) -> bool:
        """Return whether matching a set incrementally is cheaper than starting from scratch."""
        tokens = self.sets[number]
        difference = len(tokens) + len(self.tokens) - 2 * self.has[tokens].sum()
        return difference <= MAX_DIFFERENCE * len(tokens)

    def partners(self, number: int) -> np.ndarray:
        """Return the indexed sets that match a set, counting only its difference from the pivot."""
        self._add_candidates(number)
        tokens, sizes = self.sets[number], self.sets.sizes
        added_overlap = self.index.count_held(tokens[~self.has[tokens]])
        removed_overlap = self.index.count_held(
            np.setdiff1d(self.tokens, tokens, assume_unique=True)
        )
        is_match = self.overlaps + added_overlap - removed_overlap >= self.sets.needed(
            sizes[number] + sizes
        )
        return np.flatnonzero((self.overlaps >= 0) & is_match)

    def _add_candidates(self, number: int) -> None:
        """Add candidates from the index entries not yet scanned for this pivot."""
        blocks, stops = self.index.probe(number)
        starts = self.unread[blocks]
        self.unread[blocks] = np.maximum(starts, stops)
        candidates = self.index.entry_sets[concat_ranges(starts, self.unread[blocks])]
        new_candidates = np.unique(candidates[self.overlaps[candidates] < 0])
        set_starts = self.sets.bounds[new_candidates]
        set_stops = self.sets.bounds[new_candidates + 1]
        in_pivot = self.has[self.sets.tokens[concat_ranges(set_starts, set_stops)]]
        self.overlaps[new_candidates] = segment_sums(
            in_pivot, lengths_to_bounds(set_stops - set_starts)
        )


def link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Join a tile's ``probing`` sets with its ``indexed`` sets without materialising the pairs.

    Returns one row per matched ``set_id``: ``n_links`` is the total ``copies`` of its matches, and
    ``root`` is the smallest id in its connected component within the tile.
    """
    tile = tile.sort_by([("size", "ascending"), ("set_id", "ascending")])
    ids, sizes, copy_counts, probing, indexed = (
        tile[name].to_numpy()
        for name in ("set_id", "size", "copies", "probing", "indexed")
    )
    shingle_lists = tile["shingles"].combine_chunks()
    _, tokens = np.unique(shingle_lists.flatten().to_numpy(), return_inverse=True)
    bounds = lengths_to_bounds(shingle_lists.value_lengths().to_numpy())
    index = SkipIndex(ShingleSets(tokens, bounds, sizes, percent), indexed)

    n_links = np.zeros_like(copy_counts)
    roots = ids.copy()
    pivot = None
    for set_idx in np.flatnonzero(probing):
        if pivot is None or not pivot.resembles(set_idx):
            pivot = Pivot(index, set_idx)
        matches = pivot.partners(set_idx)
        if indexed[set_idx]:
            matches = matches[matches < set_idx]
        n_links[set_idx] += copy_counts[matches].sum()
        n_links[matches] += copy_counts[set_idx]
        roots_to_merge = np.unique(roots[np.append(matches, set_idx)])
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"set_id": ids, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )
