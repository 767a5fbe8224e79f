"""Solve the cutting-stock problem on a histogram of item sizes using column generation.

Based on Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961). The
linear program (LP) has one constraint per size, so solve time is independent of the item count.
"""

from collections import Counter

import numpy as np

_OPTIMALITY_GAP = 5e-4
_EPSILON = 1e-7
_PIVOTS_PER_PRICING = 24
_PRICINGS_PER_SIZE = 4

Pattern = tuple[tuple[int, int], ...]


def plan_patterns(histogram: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Return the bin count for each pattern of (size, copies), packing every item exactly once.

    The LP solution is rounded down, then rounded up where the remaining demand allows. The residual,
    less than one bin per size, is packed greedily in decreasing size order.
    """
    plan: Counter[Pattern] = Counter()
    if not histogram:
        return plan
    sizes = np.array(sorted(histogram, reverse=True))
    remaining = np.array([histogram[size] for size in sizes])

    def apply_pattern(pattern: np.ndarray, max_bins: float) -> None:
        size_idx = np.flatnonzero(pattern)
        if n_bins := int(
            min(max_bins, (remaining[size_idx] // pattern[size_idx]).min())
        ):
            remaining[size_idx] -= n_bins * pattern[size_idx]
            plan[
                tuple(zip(sizes[size_idx].tolist(), pattern[size_idx].tolist()))
            ] += n_bins

    patterns, amounts = solve_relaxation(sizes, remaining, capacity)
    fractional_parts, integer_parts = np.modf(amounts + _EPSILON)
    for pattern, integer_part in zip(patterns, integer_parts):
        apply_pattern(pattern, integer_part)
    for i in np.argsort(-fractional_parts, kind="stable"):
        apply_pattern(patterns[i], fractional_parts[i] > 2 * _EPSILON)
    while remaining.any():
        apply_pattern(_build_greedy_pattern(sizes, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns (rows of copies per size) and fractional amounts.

    The simplex method minimizes the bin count from a greedy initial basis, generating columns with a
    knapsack over the dual prices. It stops once the volume bound or Farley's bound shows that the
    solution is within the optimality gap. Every intermediate basis is feasible.
    """
    basis = _build_greedy_basis(sizes, demand, capacity)
    for _ in range(_PRICINGS_PER_SIZE * len(sizes)):
        columns = find_best_patterns(sizes, basis.prices(), capacity)
        best_value = (columns * basis.prices()).sum(axis=1).max()
        lower_bound = max(
            (sizes * demand).sum() / capacity, basis.amounts.sum() / best_value
        )
        for _ in range(_PIVOTS_PER_PRICING):
            column_values = (columns * basis.prices()).sum(axis=1)
            if column_values.max() <= 1 + _EPSILON:
                break
            basis.enter(columns[column_values.argmax()])
        if basis.amounts.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
    return basis.patterns, basis.amounts


class _Basis:
    """A feasible simplex basis with one pattern per size, initialized to one item per bin."""

    def __init__(self, demand: np.ndarray):
        self.patterns = np.eye(len(demand), dtype=np.int64)
        self.amounts = demand.astype(float)
        self._inverse = np.eye(len(demand))

    def prices(self) -> np.ndarray:
        return self._inverse.sum(axis=0)

    def enter(self, pattern: np.ndarray) -> int:
        """Pivot ``pattern`` into the basis and return the index of the pattern it replaces."""
        direction = (self._inverse * pattern).sum(axis=1)
        candidates = np.flatnonzero(direction > _EPSILON)
        # Break ratio-test ties in favor of the largest pivot for numerical stability.
        leaving = candidates[
            ((self.amounts[candidates] + _EPSILON) / direction[candidates]).argmin()
        ]
        pivot = direction[leaving]
        amount = self.amounts[leaving] / pivot
        pivot_row = self._inverse[leaving] / pivot
        self.amounts = np.maximum(self.amounts - amount * direction, 0)
        self._inverse -= np.outer(direction, pivot_row)
        self.patterns[leaving], self.amounts[leaving], self._inverse[leaving] = (
            pattern,
            amount,
            pivot_row,
        )
        return leaving


def _build_greedy_pattern(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(sizes)
    remaining_capacity = capacity
    for i in sorted(np.flatnonzero(available), key=lambda i: -sizes[i]):
        pattern[i] = min(available[i], remaining_capacity // sizes[i])
        remaining_capacity -= pattern[i] * sizes[i]
    return pattern


def _build_greedy_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> _Basis:
    basis = _Basis(demand)
    available = np.ones(len(sizes), bool)
    while available.any():
        available[
            basis.enter(_build_greedy_pattern(sizes, available * capacity, capacity))
        ] = False
    return basis


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each size by solving an unbounded knapsack."""
    best_values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    for subcapacity in range(sizes.min(), capacity + 1):
        values = np.where(
            sizes <= subcapacity, best_values[subcapacity - sizes] + prices, 0
        )
        best = values.argmax()
        if values[best] > 0:
            best_values[subcapacity], patterns[subcapacity] = (
                values[best],
                patterns[subcapacity - sizes[best]],
            )
            patterns[subcapacity, best] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))
