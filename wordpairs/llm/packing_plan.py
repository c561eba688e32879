"""Computes a bin-packing plan for sequences from the histogram of piece lengths.

Runtime depends on the capacity rather than the corpus size: each pattern is applied in bulk, as often as counts allow.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import comb

import numpy as np

Pattern = tuple[int, ...]

MAX_COMPLEMENT = 3
_NEARLY_FULL_RATIO = 127 / 128


class _PieceInventory:
    """Tracks the unpacked pieces, indexed by the sums reachable from their lengths.

    `_ways[size, total]` counts the ordered tuples of `size` available lengths that sum to `total`. The sums are small
    integers, so they index the table directly.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts
        self._ways = np.zeros((MAX_COMPLEMENT + 1, len(counts)), np.int64)
        self._ways[0, 0] = 1
        for size in range(1, MAX_COMPLEMENT + 1):
            for length in np.flatnonzero(counts):
                self._ways[size, length:] += self._ways[size - 1, :-length]

    def complete(self, prefix: Pattern, gap: int, size: int) -> Pattern | None:
        """Extend `prefix` with `size` pieces that sum to `gap`. Prefers balanced lengths to conserve short pieces."""
        if size == 0:
            return prefix
        if not self._ways[size, gap]:
            return None
        lengths = np.arange(-(-gap // size), min(gap, prefix[-1]) + 1)
        for length in lengths[
            (self.counts[lengths] > 0) & (self._ways[size - 1, gap - lengths] > 0)
        ].tolist():
            if self.counts[length] > prefix.count(length):
                if pattern := self.complete((*prefix, length), gap - length, size - 1):
                    return pattern
        return None

    def consume(self, pattern: Pattern) -> int:
        """Remove the pattern's pieces from the inventory as many times as possible, and return the repeat count."""
        required = Counter(pattern)
        repeats = min(
            int(self.counts[length]) // count for length, count in required.items()
        )
        for length, count in required.items():
            self.counts[length] -= repeats * count
            if not self.counts[length]:
                self._withdraw(length)
        return repeats

    def _withdraw(self, length: int) -> None:
        for size in range(1, MAX_COMPLEMENT + 1):
            for count in range(1, size + 1):
                self._ways[size, count * length :] -= (
                    comb(size, count) * self._ways[size - count, : -count * length]
                )


def _complement_patterns(
    inventory: _PieceInventory, capacity: int
) -> Iterator[Pattern]:
    """Greedily yield packing patterns, each chosen from the pieces remaining in the inventory.

    Exact-fit pairs are always optimal, so they come first. Next, the longest piece is combined with two or three
    pieces that fill its gap. Pieces over half the capacity cannot share a sequence, so each prefers one near-exact
    fit, and falls back to the best available one, before exact fills use up the pieces that fit its gap.
    """
    if inventory.counts[capacity]:
        yield (capacity,)
    for length in range(capacity - 1, 0, -1):
        if inventory.counts[length] and (
            pattern := inventory.complete((length,), capacity - length, 1)
        ):
            yield pattern
    for length in range(capacity - 1, 0, -1):
        gap = capacity - length
        while inventory.counts[length]:
            pattern = inventory.complete((length,), gap, 2) or inventory.complete(
                (length,), gap, 3
            )
            if length > gap:
                best_fit = (
                    length,
                    *np.flatnonzero(inventory.counts[: gap + 1])[-1:].tolist(),
                )
                if not pattern or sum(best_fit) >= capacity * _NEARLY_FULL_RATIO:
                    pattern = best_fit
            if not pattern:
                break
            yield pattern


def _best_fit_decreasing(
    counts: np.ndarray, capacity: int
) -> Iterator[tuple[Pattern, int]]:
    """Assign each piece, longest first, to the sequence with the smallest gap that fits. Equal lengths are batched."""
    groups: list[tuple[int, Pattern, int]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(groups, (length,))
            gap, pattern, available = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            per_sequence = min(gap // length, remaining)
            used = min(available, remaining // per_sequence)
            insort(
                groups,
                (gap - per_sequence * length, pattern + (length,) * per_sequence, used),
            )
            if pattern and used < available:
                insort(groups, (gap, pattern, available - used))
            remaining -= used * per_sequence
    return ((pattern, repeats) for _, pattern, repeats in groups)


def plan_sequences(
    pieces_by_length: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return (pattern, sequence count) pairs covering all pieces. A pattern's lengths descend and fit `capacity`."""
    if not all(length and 0 < length <= capacity for length in pieces_by_length):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    inventory = _PieceInventory(
        np.array(
            [pieces_by_length.get(length, 0) for length in range(capacity + 1)],
            np.int64,
        )
    )
    complement_plan = [
        (pattern, inventory.consume(pattern))
        for pattern in _complement_patterns(inventory, capacity)
    ]
    return [*complement_plan, *_best_fit_decreasing(inventory.counts, capacity)]
