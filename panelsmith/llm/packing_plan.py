"""Bin packing by linear grouping, on a histogram of lengths.

See Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + ε in linear time" (1981).
Pieces of equal length are interchangeable, as are identically filled sequences. The plan therefore
stores ranges of both, so its size depends on the capacity rather than on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

N_GROUPS = 96
MAX_LARGE_PER_SEQUENCE = (2, 3, 5)

_TOLERANCE = 1e-7
_PIVOTS_PER_GROUP = 8
_ROUNDING_WASTE = 0.003
_REFINEMENT_FACTOR = 8


class Placement(NamedTuple):
    """A rank range of equal-length pieces, assigned to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int


class PackingPlan:
    """The placements made so far and the counts of unplaced pieces."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.histogram = histogram
        self.capacity = capacity
        self.left = Counter(histogram)
        self.placements: list[Placement] = []
        self.n_sequences = 0

    def open(self, size: int) -> _SequenceRange:
        """Allocate ``size`` empty sequences."""
        self.n_sequences += size
        return _SequenceRange(self.capacity, self.n_sequences - size, size)

    def fill(
        self, seq_range: _SequenceRange, length: int, per_sequence: int, n_pieces: int
    ) -> list[_SequenceRange]:
        """Assign pieces to a range; return its fully assigned, partial and untouched subranges."""
        rank = self.histogram[length] - self.left[length]
        offset = self.capacity - seq_range.room
        self.placements.append(
            Placement(length, rank, n_pieces, seq_range.first, per_sequence, offset)
        )
        self.left[length] -= n_pieces
        n_filled, remainder = divmod(n_pieces, per_sequence)
        n_used = n_filled + (remainder > 0)
        return [
            _SequenceRange(
                seq_range.room - per_sequence * length, seq_range.first, n_filled
            ),
            _SequenceRange(
                seq_range.room - remainder * length,
                seq_range.first + n_filled,
                n_used - n_filled,
            ),
            _SequenceRange(
                seq_range.room, seq_range.first + n_used, seq_range.size - n_used
            ),
        ]


def plan_packing(
    histogram: dict[int, int], capacity: int, n_groups: int = N_GROUPS
) -> PackingPlan:
    """Find the best large-piece threshold using ``n_groups`` groups, then refine the grouping.

    The threshold is lowered while the plan wastes more capacity than rounding up accounts for.
    Finer groups reduce rounding waste, and configurations with fewer pieces allow more groups at
    an acceptable cost.
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans = {}
    for max_large in MAX_LARGE_PER_SEQUENCE:
        plans[max_large] = _plan_with_threshold(
            histogram, capacity, capacity // (max_large + 1), n_groups
        )
        if plans[max_large].n_sequences == lower_bound:
            return plans[max_large]
        if plans[max_large].n_sequences <= (1 + _ROUNDING_WASTE) * lower_bound:
            break
    max_large = min(plans, key=lambda candidate: plans[candidate].n_sequences)
    n_refined_groups = _REFINEMENT_FACTOR * n_groups // max_large
    refined_plan = _plan_with_threshold(
        histogram, capacity, capacity // (max_large + 1), n_refined_groups
    )
    return min(plans[max_large], refined_plan, key=lambda plan: plan.n_sequences)


def _plan_with_threshold(
    histogram: dict[int, int], capacity: int, threshold: int, n_groups: int
) -> PackingPlan:
    plan = PackingPlan(histogram, capacity)
    ranges = []
    groups = _build_linear_groups(
        {
            length: count
            for length, count in histogram.items()
            if threshold < length < capacity
        },
        n_groups,
    )
    sizes = [max(group) for group in groups]
    counts = [group.total() for group in groups]
    for slots, n_sequences in _optimise_configurations(sizes, counts, capacity):
        ranges += _fill_configuration_slots(
            plan, plan.open(n_sequences), [groups[slot] for slot in slots]
        )
    _best_fit_decreasing(plan, ranges)
    return plan


def _build_linear_groups(histogram: dict[int, int], n_groups: int) -> list[Counter]:
    """Split the pieces, longest first, into groups of equal cardinality; the last may be smaller."""
    cardinality = -(-sum(histogram.values()) // n_groups)
    groups, n_free = [], 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        while n_pieces:
            if not n_free:
                groups.append(Counter())
                n_free = cardinality
            groups[-1][length] = n_assigned = min(n_free, n_pieces)
            n_free = n_free - n_assigned
            n_pieces = n_pieces - n_assigned
    return groups


def _optimise_configurations(
    sizes: list[int], counts: list[int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return (group indices, sequence count) pairs, with pieces rounded up to their group's size.

    The configuration LP is solved by the simplex method with column generation. The solution is
    rounded down, which leaves fewer sequences' worth of unplaced pieces than there are groups.
    Every basis is feasible, so it is safe to stop a degenerate search early.
    """
    if not sizes:
        return []
    basis = np.diag([capacity // size for size in sizes])
    basis_inverse = np.linalg.inv(basis)
    # Equal cardinalities cause frequent ties, so perturb the demands slightly to break them.
    demand = np.array(counts) * (
        1 + 1e-9 * np.random.default_rng(0).random(len(counts))
    )
    for _ in range(_PIVOTS_PER_GROUP * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = basis_inverse @ entering
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            np.argmin(
                (basis_inverse @ demand)[candidate_rows] / direction[candidate_rows]
            )
        ]
        basis[:, leaving] = entering
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving] = pivot_row

    solution, remaining = [], np.array(counts)
    for configuration, amount in zip(basis.T, basis_inverse @ counts):
        used_groups = np.flatnonzero(configuration)
        n_sequences = int(
            min(amount + 1e-6, *remaining[used_groups] // configuration[used_groups])
        )
        if n_sequences > 0:
            remaining -= n_sequences * configuration
            solution.append(
                (
                    np.repeat(used_groups, configuration[used_groups]).tolist(),
                    n_sequences,
                )
            )
    return solution


def _solve_pricing_knapsack(
    sizes: list[int], prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack: return the counts per size that maximise a sequence's price."""
    best_value = np.zeros(capacity + 1)
    last_group = np.full(capacity + 1, -1)
    for group in np.flatnonzero(prices > _TOLERANCE):
        size = sizes[group]
        for start in range(size, capacity + 1, size):
            block = slice(start, min(start + size, capacity + 1))
            candidate_value = (
                best_value[start - size : block.stop - size] + prices[group]
            )
            last_group[block][candidate_value > best_value[block]] = group
            np.maximum(best_value[block], candidate_value, out=best_value[block])
    counts = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while last_group[remaining_capacity] >= 0:
        counts[last_group[remaining_capacity]] += 1
        remaining_capacity -= sizes[last_group[remaining_capacity]]
    return counts


def _fill_configuration_slots(
    plan: PackingPlan, empty_range: _SequenceRange, slots: list[Counter]
) -> list[_SequenceRange]:
    """Assign one actual piece from each slot's group to every sequence of a configuration.

    The fullest sequence gets the longest piece, which concentrates the spare capacity so that
    small pieces can use it.
    """
    ranges = [empty_range]
    for group in slots:
        pending, ranges = sorted(ranges, reverse=True), []
        while pending:
            seq_range, length = pending.pop(), max(group)
            n_pieces = min(seq_range.size, group[length])
            filled, _, unfilled = plan.fill(seq_range, length, 1, n_pieces)
            group -= Counter({length: n_pieces})
            ranges.append(filled)
            if unfilled.size:
                pending.append(unfilled)
    return ranges


def _best_fit_decreasing(plan: PackingPlan, ranges: list[_SequenceRange]) -> None:
    """Place each remaining piece, longest first, in the sequence with the tightest fit."""
    ranges = sorted(ranges)
    for length in sorted(plan.left, reverse=True):
        while n_remaining := plan.left[length]:
            index = bisect_left(ranges, (length,))
            if index < len(ranges):
                seq_range = ranges.pop(index)
            else:
                seq_range = plan.open(-(-n_remaining // (plan.capacity // length)))
            per_sequence = seq_range.room // length
            for subrange in plan.fill(
                seq_range,
                length,
                per_sequence,
                min(n_remaining, seq_range.size * per_sequence),
            ):
                if subrange.size and subrange.room:
                    insort(ranges, subrange)
