"""Multisets of word shingles, their weighted Jaccard similarity, and BagMinHash signatures that estimate it.

See Ertl, "BagMinHash: minwise hashing algorithm for weighted sets" (2018).
"""

from typing import NamedTuple

import numpy as np

from pricelens.llm.arrays import (
    lengths_to_offsets,
    expand_segments,
    mix64,
    is_run_start,
    segment_sums,
    salt_hashes,
)
from pricelens.llm.words import Words

_HALF_BITS = np.uint64(32)
_PACKED_INFINITY = np.uint64(np.float32(np.inf).view(np.uint32)) << _HALF_BITS
_POINTS_PER_BATCH = 32


class ShingleBags(NamedTuple):
    """Distinct shingle hashes and their counts for each text, sorted by hash within the text."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each text, including duplicates."""
        return segment_sums(self.weights, self.bounds)

    def fingerprints(self, salt: int) -> np.ndarray:
        """Return a 64-bit hash of each multiset."""
        return segment_sums(
            salt_hashes(salt_hashes(self.elements, salt), self.weights), self.bounds
        ).view(np.int64)

    def similarity(self, left_index: int, right_index: int) -> float:
        """Compute the weighted Jaccard similarity of two texts: sum of minimum counts / sum of maximum counts."""
        left, right = (
            slice(*self.bounds[index : index + 2])
            for index in (left_index, right_index)
        )
        positions = np.searchsorted(self.elements[right][:-1], self.elements[left])
        is_shared = self.elements[right][positions] == self.elements[left]
        intersection = np.minimum(self.weights[left], self.weights[right][positions])[
            is_shared
        ].sum()
        return intersection / (
            self.weights[left].sum() + self.weights[right].sum() - intersection
        )


def build_shingle_bags(words: Words, width: int) -> ShingleBags:
    """Count the ``width``-word shingles in each text. A shorter, non-empty text becomes a single shingle."""
    window_starts, shingles = words.windows(width)
    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < width))
    segment_ids, positions = expand_segments(words.counts[short_texts])
    short_shingles = segment_sums(
        salt_hashes(
            words.hashes[words.bounds[short_texts][segment_ids] + positions], positions
        ),
        lengths_to_offsets(words.counts[short_texts]),
    )
    shingles = np.insert(
        shingles,
        np.searchsorted(window_starts, words.bounds[short_texts]),
        short_shingles,
    )
    offsets = lengths_to_offsets(np.maximum(words.counts - width + 1, words.counts > 0))
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    run_starts = np.flatnonzero(
        is_run_start(shingles, expand_segments(np.diff(offsets))[0])
    )
    return ShingleBags(
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
        np.searchsorted(run_starts, offsets),
    )


def compute_signatures(bags: ShingleBags, num_hashes: int) -> np.ndarray:
    """Compute ``num_hashes`` values per text. Two texts match on each with probability equal to their similarity.

    Each integer weight level of each element has a rate-1 Poisson process whose points are assigned to random
    signature components. A component keeps its earliest point among the levels covered by the text's weights.
    Levels are merged into the binary hierarchy nodes (0, 1], (1, 2], (2, 4], ..., so a weight ``w`` needs only about
    ``log w`` processes, and each point samples its level within the node. A process stops once its time exceeds the
    maximum across the text's components, usually after one or two points.
    """
    num_texts = len(bags.bounds) - 1
    element_indices, heights = expand_segments(1 + np.frexp(bags.weights - 1)[1])
    lower_bounds = (1 << heights) >> 1
    rates = (1 << heights) - lower_bounds
    residual_weights = bags.weights[element_indices] - lower_bounds
    seeds = salt_hashes(bags.elements[element_indices], heights)
    text_ids = expand_segments(np.diff(bags.bounds))[0][element_indices]
    last_times = np.zeros(len(seeds), np.float32)
    # Pack each point's time into the high bits and its random ID into the low bits, so the minimum is the earliest.
    min_points = np.full(num_texts * num_hashes, _PACKED_INFINITY)
    num_drawn = 0
    while len(seeds):
        steps = np.arange(
            num_drawn, num_drawn + min(num_drawn // 2 + 1, _POINTS_PER_BATCH)
        )
        points = salt_hashes(seeds, steps[:, None])
        uniforms = ((points >> _HALF_BITS).astype(np.float32) + 0.5) / 2.0**32
        times = last_times - np.log(uniforms).cumsum(axis=0) / rates.astype(np.float32)
        random_bits = mix64(points)
        is_accepted = (random_bits.view(np.int64) & (rates - 1)) < residual_weights
        components = text_ids * num_hashes + (
            (random_bits >> _HALF_BITS) * np.uint64(num_hashes) >> _HALF_BITS
        ).view(np.int64)
        packed_points = times.view(np.uint32).astype(
            np.uint64
        ) << _HALF_BITS | points.astype(np.uint32)
        np.minimum.at(min_points, components[is_accepted], packed_points[is_accepted])
        max_times = (
            (min_points.reshape(num_texts, num_hashes).max(axis=1) >> _HALF_BITS)
            .astype(np.uint32)
            .view(np.float32)
        )
        active = np.flatnonzero(times[-1] <= max_times[text_ids])
        seeds, rates, residual_weights, text_ids, last_times = (
            state[active]
            for state in (seeds, rates, residual_weights, text_ids, times[-1])
        )
        num_drawn += len(steps)
    return min_points.astype(np.uint32).reshape(num_texts, num_hashes)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per band of each signature. Salting by position keeps keys of different bands distinct."""
    salted_hashes = salt_hashes(
        signatures.astype(np.uint64), np.arange(signatures.shape[1])
    )
    return (
        salted_hashes.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
    )
