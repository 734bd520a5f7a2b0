"""Build a packing plan using only the histogram of piece lengths.

This is histogram packing by non-negative least squares (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). Its cost depends on the sequence length, not on the corpus size.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[int, ...]
"""The lengths of the pieces in one sequence."""

# The solver stores a capacity x capacity matrix and about capacity^2 / 12 patterns.
MAX_CAPACITY = 8_192
# A pattern that reduces the error with a slope below this has little effect on the rounded counts.
_MIN_SLOPE = 0.01
_MAX_STEPS_PER_LENGTH = 10
# Counts are rounded to nearest, down, and down minus one, which gives leftover pieces more ways to
# combine. The plan with the fewest sequences is used.
_ROUNDING_SHIFTS = (0.5, 0.0, -1.0)


def plan_packing(histogram: np.ndarray) -> Counter[Pattern]:
    """Return a repeat count for each pattern such that every piece has exactly one slot.

    ``histogram[n]`` counts the pieces of length ``n``; its last index is the sequence length.
    """
    patterns = enumerate_full_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    active_rows = np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]
    roundings = (
        np.maximum(np.floor(repeats[active_rows] + shift), 0)
        for shift in _ROUNDING_SHIFTS
    )
    return min(
        (
            _complete_plan(patterns[active_rows], counts, histogram)
            for counts in roundings
        ),
        key=Counter.total,
    )


def _complete_plan(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> Counter[Pattern]:
    """Cap each pattern's count by the available pieces, then pack the remainder with ``pack_best_fit``."""
    remaining = histogram.tolist()
    plan: Counter[Pattern] = Counter()
    for lengths, count in zip(patterns.tolist(), counts):
        pattern = tuple(filter(None, lengths))
        plan[pattern] = min(
            int(count),
            *(remaining[length] // pattern.count(length) for length in pattern),
        )
        for length in pattern:
            remaining[length] -= plan[pattern]
    return plan + pack_best_fit(remaining, len(histogram) - 1)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all zero-padded patterns of up to three observed lengths that fill a sequence exactly."""
    capacity = len(histogram) - 1
    is_present = np.concatenate([[True], histogram[1:] > 0])
    patterns = []
    for shortest in np.flatnonzero(is_present[: capacity // 3 + 1]):
        middle = np.arange(shortest, (capacity - shortest) // 2 + 1)
        triples = np.column_stack(
            [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        )
        patterns.append(triples[is_present[triples].all(axis=1)])
    return np.concatenate(patterns)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    The Lawson-Hanson active-set method uses no more patterns than there are lengths, so
    little is lost by rounding.
    """
    active_set = _ActiveSet(patterns, histogram)
    first, second, third = np.ascontiguousarray(patterns.T)
    tolerance = max(_MIN_SLOPE, 1e-9 * histogram.max())
    for _ in range(_MAX_STEPS_PER_LENGTH * min(len(histogram), len(patterns))):
        residual = active_set.residual()
        slopes = residual[first] + residual[second] + residual[third]
        best_row = int(slopes.argmax())
        if slopes[best_row] < tolerance or not active_set.add(best_row):
            break
        active_set.solve()
    repeats = np.zeros(len(patterns))
    repeats[active_set.rows] = active_set.repeats
    return repeats


class _ActiveSet:
    """The active patterns, with a square root ``R`` of their inverse Gram matrix ``R @ R.T``."""

    def __init__(self, patterns: np.ndarray, histogram: np.ndarray) -> None:
        self._patterns = patterns
        self._histogram = histogram
        self._room = np.zeros((len(histogram), len(histogram)))
        self.rows = np.empty(0, np.int64)
        self.repeats = np.empty(0)

    def residual(self) -> np.ndarray:
        """Return the piece count minus the slot count for each length."""
        return self._without_padding(
            self._histogram - self._slots(self.rows, self.repeats)
        )

    def add(self, row: int) -> bool:
        """Add a pattern, or return False if it is a linear combination of the active patterns."""
        column = self._without_padding(self._slots([row], [1.0]))
        size = len(self.rows)
        projected = self._correlate(column) @ self._root()
        schur_complement = column @ column - projected @ projected
        if schur_complement < 1e-9:
            return False
        self._room[size, :size] = 0
        self._room[: size + 1, size] = np.append(
            -(self._root() @ projected), 1
        ) / np.sqrt(schur_complement)
        self.rows, self.repeats = np.append(self.rows, row), np.append(self.repeats, 0)
        return True

    def solve(self) -> None:
        """Step to the least-squares solution, dropping any pattern whose count reaches zero on the way."""
        while True:
            step = self._root() @ (self._correlate(self.residual()) @ self._root())
            blocking = np.flatnonzero(self.repeats + step < 0)
            if not len(blocking):
                self.repeats += step
                return
            step_sizes = self.repeats[blocking] / -step[blocking]
            self.repeats = np.maximum(self.repeats + step_sizes.min() * step, 0)
            self._drop(blocking[step_sizes.argmin()])

    def _drop(self, index: int) -> None:
        """Remove a pattern: Householder-reflect its row of ``R`` onto the last axis, then drop both."""
        root = self._root()
        reflector = root[index].copy()
        reflector[-1] += np.copysign(np.linalg.norm(reflector), reflector[-1])
        root -= np.outer(root @ reflector, reflector * (2 / (reflector @ reflector)))
        root[index], self.rows[index], self.repeats[index] = (
            root[-1],
            self.rows[-1],
            self.repeats[-1],
        )
        self.rows, self.repeats = self.rows[:-1], self.repeats[:-1]

    def _root(self) -> np.ndarray:
        return self._room[: len(self.rows), : len(self.rows)]

    def _correlate(self, by_length: np.ndarray) -> np.ndarray:
        return by_length[self._patterns[self.rows]].sum(axis=1)

    def _slots(self, rows: np.ndarray | list, repeats: np.ndarray | list) -> np.ndarray:
        return np.bincount(
            self._patterns[rows].ravel(), np.repeat(repeats, 3), len(self._histogram)
        )

    @staticmethod
    def _without_padding(by_length: np.ndarray) -> np.ndarray:
        return np.concatenate([[0.0], by_length[1:]])


def pack_best_fit(histogram: list[int], capacity: int) -> Counter[Pattern]:
    """Pack pieces using best-fit decreasing, processing sequences with the same pattern as a group."""
    by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        num_pieces = histogram[length]
        while num_pieces:
            free_space = next(
                (
                    space
                    for space in range(length, capacity)
                    if by_free_space.get(space)
                ),
                capacity,
            )
            pattern, num_sequences = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), num_pieces)
            )
            per_sequence = min(free_space // length, num_pieces)
            num_filled = min(num_sequences, num_pieces // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                (pattern + (length,) * per_sequence, num_filled)
            )
            if pattern and num_filled < num_sequences:
                by_free_space[free_space].append((pattern, num_sequences - num_filled))
            num_pieces -= per_sequence * num_filled
    plan: Counter[Pattern] = Counter()
    for groups in by_free_space.values():
        for pattern, num_sequences in groups:
            plan[pattern] += num_sequences
    return plan
