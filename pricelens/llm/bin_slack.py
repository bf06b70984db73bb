"""Minimum bin slack packing: fill one window at a time with the items that minimize its unused capacity.

See Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999).
"""

from collections import Counter

import numpy as np


def find_min_slack_packing(length_counts: np.ndarray, capacity: int) -> Counter:
    """Return item counts by length for the next window, given ``length_counts[n]`` remaining items of length ``n``.

    The longest item is always included so that long items aren't left until the end. The rest is an exact bounded
    subset sum on a bitset: bit ``s`` means sum ``s`` is reachable, and a shift adds a batch of equal-length items.
    Batches of 1, 2, 4, ... items cover every count. Longer items are tried first to save short ones for small gaps.
    """
    lengths = np.flatnonzero(length_counts)[::-1]
    max_length = int(lengths[0])
    free_capacity = capacity - max_length
    capacity_mask = (1 << free_capacity + 1) - 1
    reachable, steps = 1, []
    for length in map(int, lengths[lengths <= free_capacity]):
        remaining = min(
            int(length_counts[length]) - (length == max_length), free_capacity // length
        )
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            steps.append((reachable, length, batch_size))
            reachable |= (reachable << batch_size * length) & capacity_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        if reachable >> free_capacity:
            break

    selected_counts = Counter({max_length: 1})
    target_sum = reachable.bit_length() - 1
    for prev_reachable, length, batch_size in reversed(steps):
        if not prev_reachable >> target_sum & 1:
            selected_counts[length] += batch_size
            target_sum -= batch_size * length
    return selected_counts
