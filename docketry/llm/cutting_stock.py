"""Sequence packing plans computed from a histogram of item lengths.

This is the cutting-stock problem, solved by column generation (Gilmore and Gomory, 1961). The
problem size depends only on the sequence capacity, not on the number of documents.
"""

from typing import NamedTuple

import numpy as np

from docketry.llm.algebra import invert_matrix

# Stop the linear program once it is provably within this relative gap of the optimum, or after
# this many pricing rounds. Every basis packs all items, so stopping early can only add padding.
_OPTIMALITY_GAP = 1e-4
_MAX_PRICING_ROUNDS = 60

_STABILIZATION_FACTOR = 100
_EPSILON = 1e-7


class Patterns(NamedTuple):
    """Pattern ``p`` has ``counts[p, n]`` items of length ``n`` and is used ``repeats[p]`` times."""

    counts: np.ndarray
    repeats: np.ndarray


def plan_patterns(histogram: np.ndarray) -> Patterns:
    """Return patterns that pack exactly ``histogram[n]`` items of each length ``n >= 1``.

    The capacity is the last index of the histogram. The fractional solution is rounded down,
    which leaves less than one sequence per pattern; the remainder is packed longest first.
    """
    counts, repeats = solve_relaxation(histogram)
    remaining = histogram.astype(np.int64)
    selected = []

    def apply_pattern(pattern: np.ndarray, n_repeats: int) -> None:
        item_lengths = np.flatnonzero(pattern)
        if (
            n_repeats := min(
                n_repeats, (remaining[item_lengths] // pattern[item_lengths]).min()
            )
        ) > 0:
            remaining[item_lengths] -= n_repeats * pattern[item_lengths]
            selected.append((pattern, n_repeats))

    for pattern, n_repeats in zip(counts, repeats, strict=True):
        apply_pattern(pattern, int(n_repeats + _OPTIMALITY_GAP))
    while remaining.any():
        apply_pattern(_build_longest_first_pattern(remaining), remaining.max())
    return Patterns(
        np.array([pattern for pattern, _ in selected], np.int64).reshape(
            -1, len(histogram)
        ),
        np.array([n_repeats for _, n_repeats in selected], np.int64),
    )


def plan_cuts(
    histogram: np.ndarray, patterns: Patterns, max_waste: float
) -> np.ndarray:
    """Return the prefix length to split off for each item length, or the full length if unsplit.

    Some items, such as those just over half the capacity, waste space in any pattern. While
    ``patterns`` waste more than ``max_waste`` plus one sequence, the longest item of each wasteful
    pattern is split at the longest prefix that divides the capacity. Remainders may be split again.
    """
    capacity = len(histogram) - 1
    lengths = np.arange(len(histogram))
    is_divisor = capacity % np.maximum(lengths, 1) == 0
    longest_prefix = np.maximum.accumulate(lengths * is_divisor)
    split_points = lengths.copy()
    histogram = histogram.copy()
    while (patterns.repeats.sum() - 1) * capacity * (
        1 - max_waste
    ) > histogram @ lengths:
        wasteful_patterns = patterns.counts[
            patterns.counts @ lengths < capacity * (1 - max_waste)
        ]
        lengths_to_split = ((wasteful_patterns > 0) * lengths * ~is_divisor).max(axis=1)
        if not lengths_to_split.any():
            break
        split_points[lengths_to_split] = longest_prefix[lengths_to_split]
        for length in np.flatnonzero(split_points < lengths)[::-1]:
            np.add.at(
                histogram,
                [split_points[length], length - split_points[length]],
                histogram[length],
            )
            histogram[length] = 0
        patterns = plan_patterns(histogram)
    return split_points


def solve_relaxation(histogram: np.ndarray) -> Patterns:
    """Solve the LP relaxation with the simplex method, minimizing the number of sequences.

    The initial basis has one greedy pattern per length. Its dual prices give the value of an item
    of each length, and patterns whose value exceeds the cost of one sequence enter the basis.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    counts = np.zeros((len(lengths), capacity + 1), np.int64)
    if not len(lengths):
        return Patterns(counts, np.zeros(0))
    # Perturb the demand slightly to prevent cycling among degenerate bases.
    demand = histogram[lengths] + np.random.default_rng(0).uniform(
        0, 1e-6, len(lengths)
    )
    basis = _build_greedy_basis(lengths, demand, capacity)
    lower_bound = demand @ lengths / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        inverse = invert_matrix(basis)
        repeats = np.maximum(inverse @ demand, 0)
        prices = inverse.sum(axis=0)
        candidates = find_best_patterns(lengths, prices, capacity)
        # The highest pattern value gives a lower bound on the optimum (Farley, 1990).
        lower_bound = max(lower_bound, repeats.sum() / (candidates @ prices).max())
        if repeats.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        # Dual prices oscillate between bases. Biasing them towards the lengths finds fuller patterns.
        stabilized = find_best_patterns(
            lengths, prices + _STABILIZATION_FACTOR * lengths / capacity, capacity
        )
        _pivot_into_basis(basis, inverse, repeats, np.vstack([candidates, stabilized]))
    counts[:, lengths] = basis.T
    return Patterns(counts, np.maximum(invert_matrix(basis) @ demand, 0))


def find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length. ``lengths`` must be ascending.

    Solves the unbounded knapsack problem by dynamic programming over the remaining capacity.
    """
    best_values = np.zeros(capacity + 1)
    best_counts = np.zeros((capacity + 1, len(lengths)))
    for space in range(lengths[0], capacity + 1):
        n_fitting = np.searchsorted(lengths, space, side="right")
        values = prices[:n_fitting] + best_values[space - lengths[:n_fitting]]
        if values[item := values.argmax()] > 0:
            best_values[space], best_counts[space] = (
                values[item],
                best_counts[space - lengths[item]],
            )
            best_counts[space, item] += 1
    return best_counts[capacity - lengths] + np.eye(len(lengths))


def _pivot_into_basis(
    basis: np.ndarray, inverse: np.ndarray, repeats: np.ndarray, candidates: np.ndarray
) -> None:
    """Pivot candidates into the basis by the steepest-edge rule while the objective improves."""
    directions = candidates @ inverse.T
    for _ in candidates:
        gains = directions.sum(axis=1) - 1
        if gains.max() <= _OPTIMALITY_GAP / 2:
            return
        entering = (
            gains / np.sqrt(1 + np.einsum("ij,ij->i", directions, directions))
        ).argmax()
        direction = directions[entering].copy()
        eligible_rows = np.flatnonzero(direction > _EPSILON)
        leaving = eligible_rows[
            (repeats[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        step = repeats[leaving] / direction[leaving]
        factors = directions[:, leaving] / direction[leaving]
        repeats -= step * direction
        directions -= np.outer(factors, direction)
        basis[:, leaving], directions[:, leaving], repeats[leaving] = (
            candidates[entering],
            factors,
            step,
        )


def _build_greedy_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Return longest-first patterns as columns, using each until one of its lengths is exhausted."""
    remaining, patterns = np.zeros(capacity + 1), []
    remaining[lengths] = demand
    for _ in lengths:
        pattern = _build_longest_first_pattern(np.ceil(remaining).astype(np.int64))
        item_lengths = np.flatnonzero(pattern)
        ratios = remaining[item_lengths] / pattern[item_lengths]
        remaining[item_lengths] = np.maximum(
            remaining[item_lengths] - ratios.min() * pattern[item_lengths], _EPSILON
        )
        remaining[item_lengths[ratios.argmin()]] = 0
        patterns.append(pattern[lengths])
    return np.array(patterns, np.float64).T


def _build_longest_first_pattern(remaining: np.ndarray) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    free_space = len(remaining) - 1
    for length in np.flatnonzero(remaining)[::-1].tolist():
        if length <= free_space:
            pattern[length] = min(remaining[length], free_space // length)
            free_space -= pattern[length] * length
    return pattern
