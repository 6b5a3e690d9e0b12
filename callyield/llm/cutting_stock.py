"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

A pattern specifies the number of items of each size in one bin. The master linear program decides
how often to use each pattern, and a knapsack subproblem over its dual prices generates improving
patterns. Runtime depends only on the bin capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

_OPTIMALITY_GAP = 1e-6
_EPSILON = 1e-7
_PIVOTS_PER_PRICING = 32
_SMOOTHING_FACTOR = 0.98
# Iteration cap to guard against cycling. Every basis is feasible, so at worst it adds some padding.
_PRICINGS_PER_SIZE = 20

Pattern = tuple[tuple[int, int], ...]


def _solve_pricing_problem(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-value pattern containing it."""
    value_by_size = np.zeros(capacity + 1)
    value_by_size[sizes] = np.maximum(duals, 0)
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, capacity + 1), np.int16)
    for cap in range(1, capacity + 1):
        totals = best_values[:cap] + value_by_size[cap:0:-1]
        prev_cap = totals.argmax()
        best_values[cap], best_patterns[cap] = totals[prev_cap], best_patterns[prev_cap]
        best_patterns[cap, cap - prev_cap] += 1
    return best_patterns[capacity - sizes][:, sizes] * (duals > 0) + np.eye(len(sizes))


def _build_greedy_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(sizes)
    while len(
        candidates := np.flatnonzero((remaining > pattern) & (sizes <= capacity))
    ):
        index = candidates[-1]
        pattern[index] = min(remaining[index], capacity // sizes[index])
        capacity -= pattern[index] * sizes[index]
    return pattern


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial feasible basis. Each pattern exhausts one size to ensure linear independence."""
    basis = []
    remaining = demand.astype(float)
    available = np.full(len(sizes), capacity)
    for _ in sizes:
        basis.append(pattern := _build_greedy_pattern(sizes, available, capacity))
        size_indices = np.flatnonzero(pattern)
        exhausted_index = size_indices[
            (remaining[size_indices] / pattern[size_indices]).argmin()
        ]
        remaining -= pattern * (remaining[exhausted_index] / pattern[exhausted_index])
        available[exhausted_index] = 0
    return np.array(basis)


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and fractional bin counts that minimize total bins.

    Uses the revised simplex method, initialized with a greedy packing.
    """
    basis = _build_greedy_basis(sizes, demand, capacity)
    basis_inverse = np.linalg.inv(basis.T)
    bin_counts = np.maximum(basis_inverse @ demand, 0)
    duals = basis_inverse.sum(axis=0)
    lower_bound = sizes @ demand / capacity
    for _ in range(_PRICINGS_PER_SIZE * len(sizes)):
        patterns = _solve_pricing_problem(sizes, duals, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (patterns @ duals).max())
        if bin_counts.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        # Duals oscillate. Smoothing them toward the relative sizes yields patterns that stay useful.
        smoothed_duals = (
            _SMOOTHING_FACTOR * sizes / capacity + (1 - _SMOOTHING_FACTOR) * duals
        )
        if (
            (
                smoothed_patterns := _solve_pricing_problem(
                    sizes, smoothed_duals, capacity
                )
            )
            @ duals
        ).max() > 1 + _OPTIMALITY_GAP:
            patterns = smoothed_patterns
        norms = np.linalg.norm(patterns, axis=1)
        for _ in range(_PIVOTS_PER_PRICING):
            savings = patterns @ duals - 1
            entering = (savings / norms**2).argmax()
            if savings[entering] <= _EPSILON:
                break
            direction = basis_inverse @ patterns[entering]
            candidates = np.flatnonzero(direction > _EPSILON)
            leaving = candidates[
                ((bin_counts[candidates] + _EPSILON) / direction[candidates]).argmin()
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step_size = bin_counts[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
            basis_inverse[affected_rows] -= np.outer(
                direction[affected_rows], pivot_row
            )
            bin_counts = np.maximum(bin_counts - step_size * direction, 0)
            duals -= savings[entering] * pivot_row
            basis[leaving], basis_inverse[leaving], bin_counts[leaving] = (
                patterns[entering],
                pivot_row,
                step_size,
            )
    return basis, bin_counts


def solve_cutting_stock(
    histogram: Mapping[int, int], capacity: int
) -> dict[Pattern, int]:
    """Return the bin count per pattern of (size, count) pairs needed to pack exactly `histogram`.

    The LP solution is rounded down, then rounded up in descending order of fractional part while
    demand allows. The few remaining items are packed greedily into new bins, largest first.
    """
    if not histogram:
        return {}
    sizes, remaining = np.array(sorted(histogram.items())).T
    patterns, lp_counts = solve_lp_relaxation(sizes, remaining.astype(float), capacity)
    bin_counts = Counter()

    def allocate_bins(pattern: np.ndarray, max_bins: int) -> None:
        size_indices = np.flatnonzero(pattern)
        if n_bins := int(
            min(max_bins, (remaining[size_indices] // pattern[size_indices]).min())
        ):
            remaining[size_indices] -= n_bins * pattern[size_indices]
            bin_counts[
                tuple(zip(sizes[size_indices].tolist(), pattern[size_indices].tolist()))
            ] += n_bins

    for pattern, lp_count in zip(patterns, lp_counts):
        allocate_bins(pattern, int(lp_count + _EPSILON))
    for pattern in patterns[
        np.argsort(-(lp_counts % 1))[
            : np.count_nonzero(lp_counts % 1 > _OPTIMALITY_GAP)
        ]
    ]:
        allocate_bins(pattern, 1)
    while remaining.any():
        allocate_bins(
            _build_greedy_pattern(sizes, remaining, capacity), remaining.max()
        )
    return dict(bin_counts)
