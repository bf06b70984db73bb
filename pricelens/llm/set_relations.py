"""Index-level and answer-level skipping for exact set similarity joins.

See Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join" (2017).
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from pricelens.llm.arrays import (
    expand_segments,
    expand_segments_in_chunks,
    is_run_start,
)

RaggedArray = tuple[np.ndarray, np.ndarray]


class Threshold(NamedTuple):
    """A minimum Jaccard similarity of ``above / below``, with exact bounds for both integer arrays and columns."""

    above: int
    below: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Convert a decimal similarity such as 0.85 to a rational threshold."""
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def links(self, size, other_size, diff_size):
        """Check whether two sets meet the threshold, given the size of their symmetric difference."""
        return diff_size * (self.below + self.above) <= (size + other_size) * (
            self.below - self.above
        )

    def can_spare(self, size, n_missing):
        """Check whether a set can meet the threshold with a candidate that lacks ``n_missing`` of its elements."""
        return (size - n_missing) * self.below >= size * self.above

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap two sets need to meet the threshold."""
        return -(-(size + other_size) * self.above // (self.below + self.above))

    def least_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a candidate set that can meet the threshold."""
        return -(-size * self.above // self.below)


class BlockIndex:
    """An inverted index whose posting lists are sorted by set size, then by the element's position in its set.

    Entries with the same posting list and set size form a block. They all require the same overlap with a probe, so
    once one entry fails the positional filter, the rest of the block is skipped.
    """

    def __init__(
        self,
        list_ids: np.ndarray,
        sizes: np.ndarray,
        positions: np.ndarray,
        threshold: Threshold,
    ):
        is_start = is_run_start(list_ids, sizes)
        self._threshold = threshold
        self._starts = np.flatnonzero(is_start)
        self._sizes = sizes[is_start]
        self._blocks = _pack_pairs(list_ids[is_start], sizes[is_start])
        self._entries = _pack_pairs(is_start.cumsum() - 1, positions)

    def probe(
        self, list_ids: np.ndarray, sizes: np.ndarray, max_sizes: np.ndarray
    ) -> Iterator[RaggedArray]:
        """Yield chunks of candidate (probe, entry) index pairs. ``max_sizes`` caps each probe's candidate set size."""
        lo = np.searchsorted(
            self._blocks, _pack_pairs(list_ids, self._threshold.least_partner(sizes))
        )
        hi = np.searchsorted(
            self._blocks, _pack_pairs(list_ids, np.minimum(max_sizes, 1 << 31)), "right"
        )
        for probes, block_offsets in expand_segments_in_chunks(np.maximum(hi - lo, 0)):
            blocks = lo[probes] + block_offsets
            starts = self._starts[blocks]
            candidate_sizes = self._sizes[blocks]
            max_positions = candidate_sizes - self._threshold.least_overlap(
                candidate_sizes, sizes[probes]
            )
            ends = np.searchsorted(
                self._entries, _pack_pairs(blocks, max_positions), "right"
            )
            for pair_idx, entry_offsets in expand_segments_in_chunks(ends - starts):
                yield probes[pair_idx], starts[pair_idx] + entry_offsets


def _pack_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    return (major.astype(np.int64) << 32) + minor


def derive_difference_sizes(
    follower_diffs: RaggedArray, match_diffs: RaggedArray
) -> np.ndarray:
    """Compute the symmetric difference size between each follower set and each of its leader's matches.

    Both inputs are encoded as symmetric differences from the leader. Starting from a match's difference size, each
    element in the follower's difference adds one, or subtracts one if it is also in the match's difference.
    """
    (follower_values, follower_offsets), (match_values, match_offsets) = (
        follower_diffs,
        match_diffs,
    )
    follower_sizes = np.diff(follower_offsets)
    match_sizes = np.diff(match_offsets)
    order = np.argsort(match_values)
    match_values = match_values[order]
    match_idx = expand_segments(match_sizes)[0][order]
    follower_idx = expand_segments(follower_sizes)[0]
    lo = np.searchsorted(match_values, follower_values)
    hi = np.searchsorted(match_values, follower_values, "right")
    diff_sizes = follower_sizes[:, None] + match_sizes
    for element_idx, offsets in expand_segments_in_chunks(hi - lo):
        flat_idx = (
            follower_idx[element_idx] * len(match_sizes)
            + match_idx[lo[element_idx] + offsets]
        )
        diff_sizes -= 2 * np.bincount(flat_idx, minlength=diff_sizes.size).reshape(
            diff_sizes.shape
        )
    return diff_sizes


def find_spanning_forest(adjacency: np.ndarray) -> np.ndarray:
    """Return the edge mask of a spanning forest of a bipartite graph, given its boolean biadjacency matrix."""
    forest = np.zeros_like(adjacency)
    unvisited = [adjacency.any(axis=1), adjacency.any(axis=0)]
    while unvisited[0].any():
        frontier = unvisited[0].argmax(keepdims=True)
        side = 0
        while len(frontier):
            unvisited[side][frontier] = False
            adjacency_view, forest_view = (
                (adjacency.T, forest.T) if side else (adjacency, forest)
            )
            edges = adjacency_view[frontier] & unvisited[1 - side]
            next_frontier = np.flatnonzero(edges.any(axis=0))
            forest_view[
                frontier[edges[:, next_frontier].argmax(axis=0)], next_frontier
            ] = True
            frontier, side = next_frontier, 1 - side
    return forest
