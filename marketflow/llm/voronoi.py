"""Task-local distance computation and Voronoi partitioning for the metric similarity join.

Jaccard distance satisfies the triangle inequality. If ``y`` is nearest to pivot ``p`` and within ``r`` of
``x``, then ``x`` is at most ``2r`` further from ``p`` than from its own nearest pivot. This bound defines
the cell's window. Replicating ``x`` to every cell whose window contains it preserves all matching pairs
(Jacox and Samet, "Metric Space Similarity Joins").

Each set in a region is on the left side of the join, the right side or both, and left is compared with
right. Replicas are only added to the right side, so each candidate pair is compared exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from marketflow.llm.arrays import RaggedArray

NUM_PIVOTS = 16
# Sets further than this from all pivots go to an outlier cell instead of being replicated to every window.
CELL_RADIUS = 0.5
# Split a region only if at most this fraction of its comparisons would remain.
MAX_REMAINING_WORK_RATIO = 0.8
# Up to this many comparisons, brute force is cheaper than selecting pivots.
LEAF_COMPARISONS = 64

_EPSILON = 1e-9
_ELEMENTS_PER_PRODUCT = 2_048


def compute_overlap_sizes(
    sets: RaggedArray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return exact pairwise intersection and union sizes for the sets indexed by ``rows`` and ``columns``."""
    order = np.argsort(sets.values)
    is_duplicate = np.diff(sets.values[order]) == 0
    equals_previous = np.insert(is_duplicate, 0, False)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_previous | equals_next
    set_indices = sets.owners()[order[is_shared]]
    element_indices = np.cumsum(~equals_previous[is_shared]) - 1

    intersection = np.zeros((len(rows), len(columns)), np.int64)
    n_elements = element_indices.max(initial=-1) + 1
    for offset in range(0, n_elements, _ELEMENTS_PER_PRODUCT):
        start, end = np.searchsorted(
            element_indices, [offset, offset + _ELEMENTS_PER_PRODUCT]
        )
        membership = np.zeros(
            (len(sets), min(_ELEMENTS_PER_PRODUCT, n_elements - offset)), np.float32
        )
        membership[set_indices[start:end], element_indices[start:end] - offset] = 1
        intersection += (membership[rows] @ membership[columns].T).astype(np.int64)
    sizes = sets.sizes
    intersection = np.where(rows[:, None] == columns, sizes[columns], intersection)
    return intersection, sizes[rows, None] + sizes[columns] - intersection


def assign_cells(
    distances: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return left and right membership masks for each cell, given each set's distances to the pivots."""
    radius = float(1 - threshold) + _EPSILON
    padded = np.column_stack([distances, np.full(len(distances), CELL_RADIUS)])
    nearest_cell = padded.argmin(axis=1)[:, None]
    min_distance = padded.min(axis=1)[:, None]
    in_window = np.column_stack(
        [
            distances <= np.minimum(min_distance + radius, CELL_RADIUS) + radius,
            min_distance + radius >= CELL_RADIUS,
        ]
    )
    cells = np.arange(padded.shape[1])
    # To avoid duplicate pairs, sets on both sides are only replicated to lower-numbered cells.
    can_replicate = ~is_left[:, None] | (cells <= nearest_cell)
    return (
        is_left[:, None] & (cells == nearest_cell),
        is_right[:, None] & in_window & can_replicate,
    )


def prepend_centroid(pivots: RaggedArray) -> RaggedArray:
    """Prepend the set of elements found in a majority of ``pivots``. For near-duplicates, it estimates the original."""
    elements, counts = np.unique(pivots.values, return_counts=True)
    centroid = elements[2 * counts > len(pivots)]
    return RaggedArray.of_sizes(centroid, [len(centroid)]).followed_by(pivots)


def split_cell_cores(
    distances: np.ndarray,
    cell_left: np.ndarray,
    cell_right: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split off each cell's core to skip comparisons within it, and return the left, right and core masks.

    By the triangle inequality, all sets within half the join radius of a pivot match each other. This
    core moves to an extra cell, where it is compared only with non-core sets close enough to match.
    """
    core_radius = float(1 - threshold) / 2
    n_pivots = distances.shape[1]
    in_core = (cell_left & cell_right)[:, :n_pivots] & (
        distances <= core_radius - _EPSILON
    )
    near_core = (
        cell_right[:, :n_pivots] & ~in_core & (distances <= 3 * core_radius + _EPSILON)
    )
    outside_core = ~np.pad(in_core, [(0, 0), (0, 1)])
    return (
        np.hstack([cell_left & outside_core, in_core]),
        np.hstack([cell_right & outside_core, near_core]),
        in_core,
    )


def links(
    sets: RaggedArray, is_left: np.ndarray, is_right: np.ndarray, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield each matching pair in a region exactly once, in two-column arrays of row indices."""
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(is_right)
    n_comparisons = len(left_rows) * len(right_rows)
    if n_comparisons > LEAF_COMPARISONS:
        n_pivots = min(NUM_PIVOTS, round(len(left_rows) ** 0.5))
        pivots = np.random.default_rng(n_comparisons).choice(
            left_rows, n_pivots, replace=False
        )
        intersection, union = compute_overlap_sizes(sets, np.arange(len(sets)), pivots)
        cell_left, cell_right = assign_cells(
            1 - intersection / union, is_left, is_right, threshold
        )
        if (
            cell_left.sum(axis=0) @ cell_right.sum(axis=0)
            <= MAX_REMAINING_WORK_RATIO * n_comparisons
        ):
            for on_left, on_right in zip(cell_left.T, cell_right.T):
                rows = np.flatnonzero(on_left | on_right)
                for pairs in links(
                    sets.take(rows), on_left[rows], on_right[rows], threshold
                ):
                    yield rows[pairs]
            return
    if n_comparisons:
        intersection, union = compute_overlap_sizes(sets, left_rows, right_rows)
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        is_redundant = (
            is_right[left_rows, None]
            & is_left[right_rows]
            & (left_rows[:, None] >= right_rows)
        )
        row, column = np.nonzero(is_similar & ~is_redundant)
        yield np.column_stack([left_rows[row], right_rows[column]])
