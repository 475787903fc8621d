"""Bin packing of pieces into fixed-capacity sequences, planned from a histogram of piece lengths.

The running time and the size of the plan depend only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Maximum number of pieces used to fill a gap exactly.
_MAX_FILLERS = 3


class PackingLayout(NamedTuple):
    """A pattern of piece ``lengths`` used by ``sequences`` sequences, with ``gap`` tokens free."""

    gap: int
    lengths: tuple[int, ...]
    sequences: int


class SubsetSumIndex:
    """Tracks the available pieces and the sums reachable with up to three of their lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = Counter(counts)
        # _ways[k, s] is the number of multisets of k available lengths that sum to s.
        self._ways = np.zeros((_MAX_FILLERS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in counts:
            for size in range(1, _MAX_FILLERS + 1):
                self._ways[size, length:] += self._ways[size - 1, :-length]

    def complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of lengths that sum to ``gap``.

        Combinations of fewer, longer pieces come first, to conserve short pieces.
        """
        for size in range(_MAX_FILLERS + 1):
            if self._ways[size, gap]:
                yield from self._split(gap, size, shortest=1)

    def take(self, lengths: tuple[int, ...]) -> int:
        """Consume a combination as many times as the counts allow, and return that number."""
        required_counts = Counter(lengths)
        repeats = min(
            self.counts[length] // required
            for length, required in required_counts.items()
        )
        for length, required in required_counts.items():
            self.counts[length] -= required * repeats
            if repeats and not self.counts[length]:
                for size in range(_MAX_FILLERS, 0, -1):
                    self._ways[size, length:] -= self._ways[size - 1, :-length]
        return repeats

    def _split(self, total: int, size: int, shortest: int) -> Iterator[tuple[int, ...]]:
        if size == 0:
            yield ()
            return
        candidates = np.arange(total // size, shortest - 1, -1)
        for length in candidates[
            self._ways[1, candidates] * self._ways[size - 1, total - candidates] > 0
        ]:
            for rest in self._split(total - int(length), size - 1, int(length)):
                yield (*rest, int(length))


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[PackingLayout]:
    """Return layouts that pack exactly ``counts[length]`` pieces of each length, 1 to ``capacity``.

    In descending order, each length is matched with combinations that fill its gap exactly. The
    remaining pieces are packed by best-fit decreasing. Exact fits can exhaust the short pieces that
    step needs, so while the plan exceeds the lower bound, the most recent exact fits are rolled
    back in doubling steps and repacked. The plan with the least padding is returned.
    """
    index = SubsetSumIndex(+Counter(counts), capacity)
    exact_fits = []
    residuals = Counter()
    for length in sorted(counts, reverse=True):
        complements = index.complements(capacity - length)
        while (
            index.counts[length] and (complement := next(complements, None)) is not None
        ):
            if repeats := index.take((length, *complement)):
                exact_fits.append(PackingLayout(0, (length, *complement), repeats))
        residuals[length] = index.take((length,))

    best_plan = exact_fits + best_fit_decreasing(residuals, capacity)
    rollback_size = 1
    while exact_fits and _total_padding(best_plan) >= capacity:
        for layout in exact_fits[-rollback_size:]:
            for length in layout.lengths:
                residuals[length] += layout.sequences
        exact_fits = exact_fits[:-rollback_size]
        rollback_size = 2 * rollback_size
        best_plan = min(
            best_plan,
            exact_fits + best_fit_decreasing(residuals, capacity),
            key=_total_padding,
        )
    return best_plan


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingLayout]:
    """Pack by best-fit decreasing, filling all sequences that share a layout in a single step."""
    layouts: list[PackingLayout] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            position = bisect_left(layouts, length, key=lambda layout: layout.gap)
            best_fit = (
                layouts.pop(position)
                if position < len(layouts)
                else PackingLayout(capacity, (), remaining)
            )
            per_sequence = min(best_fit.gap // length, remaining)
            n_filled = min(best_fit.sequences, remaining // per_sequence)
            lengths = best_fit.lengths + (length,) * per_sequence
            insort(
                layouts,
                PackingLayout(best_fit.gap - per_sequence * length, lengths, n_filled),
            )
            if best_fit.lengths and n_filled < best_fit.sequences:
                insort(
                    layouts, best_fit._replace(sequences=best_fit.sequences - n_filled)
                )
            remaining -= per_sequence * n_filled
    return layouts


def _total_padding(layouts: list[PackingLayout]) -> int:
    return sum(layout.gap * layout.sequences for layout in layouts)
