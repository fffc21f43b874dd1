"""Plan sequence packing from a length histogram: which lengths share a sequence, and how often each pattern repeats.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Runtime and plan size
are bounded by the window length, regardless of how many pieces the histogram counts.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# For the least-squares problem, lengths are rounded up into at most this many classes.
_LENGTH_CLASSES = 256


class PackingPattern(NamedTuple):
    """A sequence layout used ``repeats`` times, where ``pieces`` maps each piece length to its count."""

    pieces: Counter[int]
    repeats: int


def combinations(total: int, depth: int, max_value: int) -> Iterator[tuple[int, ...]]:
    """Yield every non-increasing tuple of ``depth`` integers in [0, ``max_value``] that sums to ``total``."""
    if depth == 1:
        yield (total,)
        return
    for first in range(min(total, max_value), math.ceil(total / depth) - 1, -1):
        for rest in combinations(total - first, depth - 1, first):
            yield first, *rest


def solve_repeats(combos: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Return the repeat count for each combination so that class usage best approximates ``class_counts``.

    Uses the Lawson-Hanson active-set method for non-negative least squares. Unlike a gradient method, it selects
    no more combinations than there are classes, which keeps rounding error small. Class 0 denotes an empty slot.
    """
    class_mask = np.arange(len(class_counts)) > 0
    active = np.empty(0, int)
    usage = np.empty((len(class_counts), 0))
    repeats = np.empty(0)
    for _ in range(8 * len(class_counts)):
        gains = (class_counts - usage @ repeats)[combos.T].sum(axis=0)
        best = gains.argmax()
        if gains[best] <= 1e-9 * class_counts.max() or best in active:
            break
        active = np.append(active, best)
        repeats = np.append(repeats, 0)
        usage = np.column_stack(
            [usage, np.bincount(combos[best], minlength=len(class_counts)) * class_mask]
        )
        while (
            is_negative := (
                unconstrained := np.linalg.solve(
                    usage.T @ usage, usage.T @ class_counts
                )
            )
            < 0
        ).any():
            # Step towards the unconstrained solution until a count hits zero, then drop that combination.
            step_sizes = np.divide(
                repeats,
                repeats - unconstrained,
                out=np.full(len(unconstrained), np.inf),
                where=is_negative,
            )
            keep_mask = np.arange(len(unconstrained)) != step_sizes.argmin()
            repeats = (repeats + step_sizes.min() * (unconstrained - repeats)).clip(
                min=0
            )[keep_mask]
            active = active[keep_mask]
            usage = usage[:, keep_mask]
        repeats = unconstrained
    return np.bincount(active, repeats, len(combos))


class _PieceInventory:
    """Tracks the pieces that have not yet been assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int], window: int) -> None:
        self.counts = +Counter(histogram)
        self.window = window
        self.lengths = sorted(self.counts)

    def _longest(self, max_length: int, reserved: Counter[int]) -> int:
        indices = reversed(range(bisect_right(self.lengths, max_length)))
        return next(
            (
                length
                for i in indices
                if self.counts[length := self.lengths[i]] > reserved[length]
            ),
            0,
        )

    def take(
        self, length_ranges: Sequence[range], max_repeats: float
    ) -> PackingPattern | None:
        """Allocate up to ``max_repeats`` identical sequences: one piece per range, then the longest that still fit."""
        pieces: Counter[int] = Counter()
        for length_range in length_ranges:
            if (length := self._longest(length_range[-1], pieces)) not in length_range:
                return None
            pieces[length] += 1
        free_tokens = self.window - sum(pieces.elements())
        while length := self._longest(free_tokens, pieces):
            num_added = min(free_tokens // length, self.counts[length] - pieces[length])
            pieces[length] += num_added
            free_tokens -= num_added * length

        repeats = min(
            max_repeats,
            *(self.counts[length] // count for length, count in pieces.items()),
        )
        for length, count in pieces.items():
            self.counts[length] -= repeats * count
            if not self.counts[length]:
                self.lengths.remove(length)
        return PackingPattern(pieces, repeats)


def plan_packing(
    histogram: Mapping[int, int], window: int, depth: int
) -> tuple[list[PackingPattern], list[PackingPattern]]:
    """Return the least-squares patterns and the residual patterns, which together use every piece exactly once.

    Combinations of up to ``depth`` length classes that fill the window are fitted to the histogram, and their repeat
    counts are rounded. Each is applied while its pieces are available, and the remainder is packed longest first.
    """
    if any(not 0 < length <= window for length in histogram):
        raise ValueError(f"pieces must have 1 to {window} tokens")
    class_width = math.ceil(window / _LENGTH_CLASSES)
    num_classes = window // class_width
    class_counts = np.zeros(num_classes + 1)
    for length, count in histogram.items():
        if length <= num_classes * class_width:
            class_counts[math.ceil(length / class_width)] += count
    combos = np.array(list(combinations(num_classes, depth, num_classes)), order="F")
    repeats = np.rint(solve_repeats(combos, class_counts)).astype(int)

    inventory = _PieceInventory(histogram, window)
    solved_patterns = []
    residual_patterns = []
    for combo, remaining_repeats in zip(
        combos[repeats > 0].tolist(), repeats[repeats > 0].tolist()
    ):
        length_ranges = [
            range((size - 1) * class_width + 1, size * class_width + 1)
            for size in combo
            if size
        ]
        while remaining_repeats and (
            pattern := inventory.take(length_ranges, remaining_repeats)
        ):
            solved_patterns.append(pattern)
            remaining_repeats -= pattern.repeats
    while inventory.lengths:
        residual_patterns.append(inventory.take((), math.inf))
    return solved_patterns, residual_patterns
