"""Bin packing of a length histogram by linear grouping (de la Vega and Lueker, 1981).

Large lengths are rounded up within groups of equal cardinality, and a linear program picks bin
configurations for the few sizes that remain. The actual lengths then replace the rounded ones, and
small items fill the gaps by best fit. Identical bins are handled as one ``BinGroup``, so the cost
depends on the capacity and not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# Every basis is a valid packing, so capping the pivots at worst loses a little packing efficiency.
_PIVOTS_PER_SIZE = 20


class BinGroup(NamedTuple):
    """``n_bins`` identical bins, with their free capacity and contents as (length, count) pairs."""

    gap: int
    n_bins: int
    contents: tuple[tuple[int, int], ...]

    def adding(self, length: int, per_bin: int, n_bins: int) -> BinGroup:
        return BinGroup(
            self.gap - length * per_bin, n_bins, (*self.contents, (length, per_bin))
        )


def pack_histogram(
    counts: np.ndarray, small_fraction: float, n_groups: int
) -> list[BinGroup]:
    """Pack ``counts[length]`` items of each length into bins of capacity ``len(counts) - 1``.

    Items up to ``small_fraction`` of the capacity are small; the rest form ``n_groups`` groups.
    """
    capacity = len(counts) - 1
    max_small_length = int(small_fraction * capacity)
    groups = _build_linear_groups(counts, max_small_length, n_groups)
    sizes = np.array([group[0][0] for group in groups], np.int64)
    demands = np.array(
        [sum(count for _, count in group) for group in groups], np.float64
    )

    bin_groups = []
    for configuration, amount in _solve_configuration_lp(sizes, demands, capacity):
        bin_groups += _fill_bins(configuration, int(amount), groups, capacity)
    bin_groups = best_fit(
        bin_groups, counts - _count_packed_lengths(bin_groups, capacity)
    )

    # Rounding leaves gaps that no small item fits. Repack those bins together with the small
    # items that needed new bins.
    full_bins = [
        bins
        for bins in bin_groups
        if not bins.gap and max(bins.contents)[0] > max_small_length
    ]
    remaining = counts - _count_packed_lengths(full_bins, capacity)
    plans = (
        bin_groups,
        best_fit(full_bins, remaining),
        full_bins + _pack_min_slack(remaining),
    )
    return min(plans, key=lambda plan: sum(bins.n_bins for bins in plan))


def best_fit(bin_groups: list[BinGroup], counts: np.ndarray) -> list[BinGroup]:
    """Add items by best-fit decreasing: longest first, each into the smallest gap that fits it."""
    capacity = len(counts) - 1
    bin_groups = sorted(bin_groups)
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(bin_groups, (length,))
            bins = (
                bin_groups.pop(index)
                if index < len(bin_groups)
                else BinGroup(capacity, remaining, ())
            )
            per_bin = min(bins.gap // length, remaining)
            n_bins = min(bins.n_bins, remaining // per_bin)
            insort(bin_groups, bins.adding(length, per_bin, n_bins))
            if bins.contents and n_bins < bins.n_bins:
                insort(bin_groups, bins._replace(n_bins=bins.n_bins - n_bins))
            remaining -= per_bin * n_bins
    return bin_groups


def _pack_min_slack(counts: np.ndarray) -> list[BinGroup]:
    """Repeatedly pack the longest remaining item with the items that minimize the bin's slack."""
    capacity = len(counts) - 1
    remaining = counts.tolist()
    bin_groups = []
    for longest in range(capacity, 0, -1):
        while remaining[longest]:
            available = [*remaining[:longest], remaining[longest] - 1]
            contents = Counter(
                [longest, *_solve_subset_sum(available, capacity - longest)]
            )
            n_bins = min(
                remaining[length] // per_bin for length, per_bin in contents.items()
            )
            for length, per_bin in contents.items():
                remaining[length] -= per_bin * n_bins
            bin_groups.append(
                BinGroup(
                    capacity - sum(contents.elements()), n_bins, tuple(contents.items())
                )
            )
    return bin_groups


def _solve_subset_sum(counts: list[int], capacity: int) -> Iterator[int]:
    """Yield the item lengths with the largest sum within ``capacity``, preferring longer items."""
    # Bit s of ``reachable`` is set if a subset of the items considered so far sums to s.
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in range(min(capacity, len(counts) - 1), 0, -1):
        for _ in range(min(counts[length], capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not (prev_reachable >> remaining) & 1:
            remaining -= length
            yield length


def _count_packed_lengths(bin_groups: list[BinGroup], capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    for bins in bin_groups:
        for length, per_bin in bins.contents:
            counts[length] += per_bin * bins.n_bins
    return counts


def _build_linear_groups(
    counts: np.ndarray, max_small_length: int, n_groups: int
) -> list[deque]:
    """Group large items shorter than the capacity into queues of [length, count], longest first.

    Consecutive groups that round up to the same size are merged into one queue.
    """
    lengths = range(len(counts) - 2, max_small_length, -1)
    cardinality = -(-sum(int(counts[length]) for length in lengths) // n_groups)
    groups, free_slots = [], 0
    for length in lengths:
        remaining = int(counts[length])
        while remaining:
            if not free_slots:
                free_slots = cardinality
                if not groups or groups[-1][0][0] != length:
                    groups.append(deque())
            n_assigned = min(free_slots, remaining)
            groups[-1].append([length, n_assigned])
            free_slots = free_slots - n_assigned
            remaining = remaining - n_assigned
    return groups


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Cover the demands with the fewest bins, using the simplex method with column generation."""
    if not len(sizes):
        return iter(())
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Equal demands would tie nearly every ratio test, so perturb them to avoid degenerate pivots.
    amounts = (
        demands + np.sqrt(np.arange(2, len(sizes) + 2)) * 1e-5
    ) / basis.diagonal()
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_unbounded_knapsack(sizes, dual_prices, capacity)
        nonzero = np.flatnonzero(entering)
        direction = (inverse[:, nonzero] * entering[nonzero]).sum(axis=1)
        if direction.sum() <= 1 + _TOLERANCE:
            break
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(amounts[candidates] / direction[candidates])]
        amount = amounts[leaving] / direction[leaving]
        row = inverse[leaving] / direction[leaving]
        amounts -= amount * direction
        inverse -= direction[:, None] * row
        basis[leaving], amounts[leaving], inverse[leaving] = entering, amount, row
    return zip(basis, amounts + 1e-3)


def _solve_unbounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the count of each size in an optimal unbounded knapsack; sizes must be descending."""
    best_smaller_price = np.maximum.accumulate(np.append(prices, 0)[::-1])[::-1][1:]
    undominated = np.flatnonzero(prices > best_smaller_price)
    weights = sizes[undominated]
    stride = int(sizes[undominated].min(initial=capacity))
    # Negative capacities index the second half, where -inf marks them as infeasible.
    value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    for start in range(stride, capacity + 1, stride):
        capacities = np.arange(start, min(start + stride, capacity + 1))
        value[capacities] = (
            value[capacities[:, None] - weights] + prices[undominated]
        ).max(axis=1, initial=0)
    counts = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while value[remaining] > 0:
        best = undominated[np.argmax(value[remaining - weights] + prices[undominated])]
        counts[best] += 1
        remaining -= sizes[best]
    return counts


def _fill_bins(
    configuration: np.ndarray, n_bins: int, groups: list[deque], capacity: int
) -> list[BinGroup]:
    """Fill ``n_bins`` bins of one configuration with actual lengths drawn from the groups."""
    bin_groups = [BinGroup(capacity, n_bins, ())]
    for index in np.repeat(np.arange(len(groups)), configuration):
        group, filled = groups[index], []
        for bins in bin_groups:
            remaining = bins.n_bins
            while remaining > 0 and group:
                length, count = group.popleft()
                n_assigned = min(count, remaining)
                filled.append(bins.adding(length, 1, n_assigned))
                remaining -= n_assigned
                if n_assigned < count:
                    group.appendleft([length, count - n_assigned])
            if remaining > 0:
                filled.append(bins._replace(n_bins=remaining))
        bin_groups = filled
    return [bins for bins in bin_groups if bins.contents]
