"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

The plan's size and cost depend on the window, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

# Lengths are rounded up into at most this many classes, which limits the solver to a few thousand combinations.
LENGTH_CLASSES = 256

# The contents of one sequence, as ordered (piece length, piece count) pairs.
Layout = tuple[tuple[int, int], ...]


def iter_combinations_with_sum(
    total: int, depth: int, min_value: int = 1
) -> Iterator[tuple[int, ...]]:
    """Yield the non-decreasing combinations of up to ``depth`` positive integers that sum to ``total``."""
    yield (total,)
    if depth > 1:
        for first in range(min_value, total // 2 + 1):
            yield from (
                (first, *rest)
                for rest in iter_combinations_with_sum(total - first, depth - 1, first)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||matrix @ x - target||`` (Lawson and Hanson, 1974)."""
    columns = np.ascontiguousarray(matrix.T)
    solution = np.zeros(len(columns))
    active = np.zeros(0, int)
    residual = target
    tolerance = 1e-9 * np.abs(columns @ target).max()
    while (gradient := columns @ residual).max() > tolerance:
        active = np.union1d(active, [gradient.argmax()])
        while True:
            active_columns = columns[active]
            current = solution[active]
            optimum = np.linalg.solve(
                active_columns @ active_columns.T, active_columns @ target
            )
            if (optimum >= 0).all():
                break
            # Step toward the unconstrained optimum until a coefficient reaches zero, then drop it from the active set.
            max_steps = np.divide(
                current,
                current - optimum,
                out=np.full(len(optimum), np.inf),
                where=optimum < 0,
            )
            solution[active] = np.maximum(
                current + max_steps.min() * (optimum - current), 0
            )
            solution[active[max_steps.argmin()]] = 0
            active = np.delete(active, max_steps.argmin())
        solution[active] = optimum
        residual, prev_residual = target - optimum @ active_columns, residual
        if residual @ residual >= prev_residual @ prev_residual:
            break
    return solution


def _solve_layouts(
    remaining: Counter, window: int, depth: int
) -> list[tuple[Layout, int]]:
    """Build layouts up to each combination's rounded repeat count, consuming pieces from ``remaining`` in place."""
    class_width = -(-window // LENGTH_CLASSES)
    n_classes = window // class_width
    combinations = list(iter_combinations_with_sum(n_classes, depth))
    packing_matrix = np.array(
        [
            np.bincount(combination, minlength=n_classes + 1)
            for combination in combinations
        ],
        float,
    ).T
    class_lengths = [
        range(size * class_width, (size - 1) * class_width, -1)
        for size in range(n_classes + 1)
    ]
    histogram = np.array(
        [sum(remaining[length] for length in lengths) for lengths in class_lengths],
        float,
    )
    # Long leftover pieces are harder to pack than short ones, so their rows get higher weights.
    weights = np.sqrt(np.arange(n_classes + 1))
    repeats = np.rint(
        non_negative_least_squares(
            packing_matrix * weights[:, None], histogram * weights
        )
    )

    layouts = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        n_needed = int(repeats[index])
        while n_needed:
            selected: Counter = Counter()
            for size in combinations[index]:
                selected[
                    next(
                        (
                            length
                            for length in class_lengths[size]
                            if remaining[length] > selected[length]
                        ),
                        None,
                    )
                ] += 1
            if None in selected:
                break
            n_sequences = min(
                n_needed, *(remaining[length] // n for length, n in selected.items())
            )
            remaining.subtract(
                {length: n * n_sequences for length, n in selected.items()}
            )
            layouts.append((tuple(selected.items()), n_sequences))
            n_needed -= n_sequences
    return layouts


def _pack_best_fit_decreasing(
    layouts: list[tuple[Layout, int]], remaining: Counter, window: int
) -> list[tuple[Layout, int]]:
    """Pack the remaining pieces with best-fit decreasing, processing identical sequences as a group."""
    groups = sorted(
        (window - sum(length * n for length, n in layout), layout, size)
        for layout, size in layouts
    )
    for length, n_pieces in sorted(remaining.items(), reverse=True):
        while n_pieces:
            best_fit_index = bisect_left(groups, (length,))
            is_new = best_fit_index == len(groups)
            free_space, layout, size = (
                (window, (), n_pieces) if is_new else groups.pop(best_fit_index)
            )
            per_sequence = min(free_space // length, n_pieces)
            n_filled = min(size, n_pieces // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    (*layout, (length, per_sequence)),
                    n_filled,
                ),
            )
            if n_filled < size and not is_new:
                insort(groups, (free_space, layout, size - n_filled))
            n_pieces -= n_filled * per_sequence
    return [(layout, size) for _, layout, size in groups]


def plan_sequences(
    histogram: Mapping[int, int], window: int, depth: int
) -> list[tuple[Layout, int]]:
    """Return ``(layout, sequence count)`` pairs that together hold exactly the pieces counted in ``histogram``.

    Repeat counts for the combinations of up to ``depth`` lengths that fill the window are fitted to the histogram
    by least squares. The counts are rounded, and the remaining pieces are packed greedily.
    """
    if any(length is None or not 0 < length <= window for length in histogram):
        raise ValueError(f"Every piece must have between 1 and {window} tokens")
    remaining = Counter(histogram)
    return _pack_best_fit_decreasing(
        _solve_layouts(remaining, window, depth), remaining, window
    )
