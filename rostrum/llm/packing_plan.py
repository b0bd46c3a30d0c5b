"""Plan sequence packing from a histogram of piece lengths, using non-negative least squares.

Based on Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without
cross-contamination", 2021. Runtime and plan size depend only on the window size, not on the number
of pieces.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

# The piece lengths in a sequence, and the number of sequences with that layout.
Pattern = tuple[tuple[int, ...], int]


class Slot(NamedTuple):
    """Placement of ``count`` pieces of one length, starting at index ``first`` within that length.

    Positions are token offsets into the concatenation of all sequences: the n-th piece starts at
    ``position + n * stride``.
    """

    length: int
    first: int
    count: int
    position: int
    stride: int


def plan_slots(histogram: np.ndarray, depth: int, max_padding: float) -> list[Slot]:
    """Assign every piece a slot; ``histogram[n]`` counts pieces of length n, up to the window size.

    Exact-fit combinations are placed first, then the remaining pieces are packed by best fit.
    Pieces whose sequences would exceed ``max_padding`` are concatenated without padding instead.
    """
    window = len(histogram) - 1
    combinations = find_exact_fit_combinations(histogram, depth)
    exact_fits, residual = round_repeats(
        combinations, solve_repeats(combinations, histogram), histogram
    )
    slots = []
    placed = np.zeros_like(histogram)
    position = 0
    for lengths, count in exact_fits + _best_fit_decreasing(residual):
        if window - sum(lengths) <= max_padding * window:
            for length, end in zip(lengths, np.cumsum(lengths).tolist()):
                start = position + end - length
                slots.append(Slot(length, int(placed[length]), count, start, window))
                placed[length] += count
            position += count * window
    for length in np.flatnonzero(histogram - placed).tolist():
        count = int(histogram[length] - placed[length])
        slots.append(Slot(length, int(placed[length]), count, position, length))
        position += count * length
    return slots


def find_exact_fit_combinations(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Return all combinations of up to ``depth`` observed lengths that sum to the window size.

    Shorter combinations are zero-padded.
    """
    window = len(histogram) - 1
    usable = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(usable)
    prefixes = np.zeros((1, 0), np.int64)
    for remaining_depth in range(depth, 1, -1):
        min_length = prefixes.max(axis=1, initial=0, keepdims=True)
        max_length = (window - prefixes.sum(axis=1, keepdims=True)) // remaining_depth
        rows, columns = np.nonzero((min_length <= lengths) & (lengths <= max_length))
        prefixes = np.column_stack([prefixes[rows], lengths[columns]])
    remainders = window - prefixes.sum(axis=1)
    return np.column_stack([prefixes, remainders])[usable[remainders]]


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit each combination's repeat count to the histogram by non-negative least squares.

    Uses the Lawson-Hanson active-set method. The inverse Gram matrix is updated incrementally as
    combinations enter and leave the active set, so each step is quadratic in the size of that set.
    """
    lengths = np.ascontiguousarray(combinations.T)
    target = np.append(0.0, histogram[1:])
    active = np.empty(0, int)
    repeats = np.empty(0)
    inverse = np.empty((0, 0))
    for _ in range(5 * len(target)):
        fitted = np.bincount(
            lengths[:, active].ravel(), np.tile(repeats, len(lengths)), len(target)
        )
        gains = np.append(0.0, (target - fitted)[1:])[lengths].sum(axis=0)
        gains[active] = 0
        if gains.max(initial=0) <= 1e-7 * target.max():
            break
        entering = gains.argmax()
        counts = np.append(
            0, np.bincount(lengths[:, entering], minlength=len(target))[1:]
        )
        gram_column = counts[lengths[:, active]].sum(axis=0)
        border = np.append(inverse @ gram_column, -1)
        inverse = np.pad(inverse, (0, 1))
        inverse += np.outer(
            border, border / (counts @ counts - gram_column @ border[:-1])
        )
        active = np.append(active, entering)
        repeats = np.append(repeats, 0)

        # Move towards the unconstrained solution, dropping each combination that reaches zero.
        while (solution := inverse @ target[lengths[:, active]].sum(axis=0)).min(
            initial=0
        ) < 0:
            infeasible = np.flatnonzero(solution < 0)
            steps = repeats[infeasible] / (repeats - solution)[infeasible]
            repeats += steps.min() * (solution - repeats)
            leaving = infeasible[steps.argmin()]
            inverse -= np.outer(
                inverse[leaving], inverse[leaving] / inverse[leaving, leaving]
            )
            inverse = np.delete(np.delete(inverse, leaving, axis=0), leaving, axis=1)
            active = np.delete(active, leaving)
            repeats = np.delete(repeats, leaving).clip(0)
        repeats = solution
    return np.bincount(active, repeats, len(combinations))


def round_repeats(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Pattern], np.ndarray]:
    """Round repeat counts to integers, capped by the available pieces.

    Returns the resulting patterns and the histogram of the remaining pieces.
    """
    patterns, residual = [], histogram.copy()
    for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths = [length for length in reversed(combinations[i].tolist()) if length]
        max_repeats = min(
            int(residual[length]) // lengths.count(length) for length in lengths
        )
        if count := min(round(repeats[i]), max_repeats):
            patterns.append((tuple(lengths), count))
            np.subtract.at(residual, lengths, count)
    return patterns, residual


def _best_fit_decreasing(histogram: np.ndarray) -> list[Pattern]:
    """Bin-pack pieces using best-fit decreasing, updating identical sequences in bulk."""
    window = len(histogram) - 1
    by_capacity: dict[int, list[Pattern]] = defaultdict(list)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            capacity = next(
                (
                    capacity
                    for capacity in range(length, window)
                    if by_capacity[capacity]
                ),
                window,
            )
            lengths, available = (
                by_capacity[capacity].pop() if capacity < window else ((), remaining)
            )
            per_sequence = min(capacity // length, remaining)
            count = min(available, remaining // per_sequence)
            by_capacity[capacity - per_sequence * length].append(
                (lengths + (length,) * per_sequence, count)
            )
            if lengths and count < available:
                by_capacity[capacity].append((lengths, available - count))
            remaining -= per_sequence * count
    return [
        pattern for capacity in sorted(by_capacity) for pattern in by_capacity[capacity]
    ]
