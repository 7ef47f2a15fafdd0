"""Plan which piece lengths share a sequence, using exact-complement hashing and then best fit.

The plan is built from a histogram of piece lengths. Its size and cost depend on the sequence
capacity, not on the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

# Maximum number of pieces combined to fill a gap exactly.
MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """The piece lengths in a sequence, and the number of sequences that use this layout."""

    lengths: tuple[int, ...]
    sequences: int


class ComplementIndex:
    """A hash index from a target sum to the singles, pairs and triples of lengths that total it.

    Each entry lists the candidates for the longest part; the remainder is looked up recursively
    with one fewer part. Entries are built lazily. Available counts only decrease, so exhausted
    candidates are pruned permanently.
    """

    def __init__(self, available: Counter[int]) -> None:
        self._stock = available
        self._lengths = sorted(available)
        self._longest_parts: dict[tuple[int, int], list[int]] = {}

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Return the fewest available pieces (at most three) that fill `gap` exactly, or None.

        Prefers the most even split, which saves short pieces for the final small gaps.
        """
        matches = (
            self._find(gap, n_parts) for n_parts in range(1, MAX_COMPLEMENT_PIECES + 1)
        )
        return next(filter(None, matches), None) if gap else ()

    def _find(
        self, total: int, n_parts: int, reserved: tuple[int, ...] = ()
    ) -> tuple[int, ...] | None:
        """Find `n_parts` available pieces that sum to `total`, excluding the `reserved` pieces."""
        if n_parts == 1:
            return (total,) if self._stock[total] > reserved.count(total) else None
        candidates = self._entry(total, n_parts)
        for i in reversed(range(len(candidates))):
            length = candidates[i]
            if self._stock[length] > reserved.count(length):
                if rest := self._find(total - length, n_parts - 1, (*reserved, length)):
                    return (length, *rest)
            if length not in reserved and total - length not in reserved:
                del candidates[i]
        return None

    def _entry(self, total: int, n_parts: int) -> list[int]:
        if (total, n_parts) not in self._longest_parts:
            start = bisect_left(self._lengths, total / n_parts)
            stop = bisect_right(self._lengths, total - n_parts + 1)
            self._longest_parts[total, n_parts] = self._lengths[start:stop][::-1]
        return self._longest_parts[total, n_parts]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that together use exactly `counts[length]` pieces of each length."""
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    exact_patterns, residuals = _pack_exact_fit(Counter(counts), capacity)
    return exact_patterns + _pack_best_fit_decreasing(residuals, capacity)


def _pack_exact_fit(
    available: Counter[int], capacity: int
) -> tuple[list[PackingPattern], Counter[int]]:
    """Pack longest pieces first, and return the exact-fit patterns and the residual piece counts.

    If a piece's gap cannot be filled exactly, the longest pieces that fit with it also become
    residuals. Otherwise they would be packed with each other, leaving it alone in its sequence.
    """
    index = ComplementIndex(available)
    patterns = []
    residuals = Counter()
    lengths_desc = sorted(available, reverse=True)
    for i, longest in enumerate(lengths_desc):
        while available[longest]:
            lengths = _build_next_sequence(lengths_desc[i:], available, index, capacity)
            needed = Counter(lengths)
            n_sequences = min(
                available[length] // count for length, count in needed.items()
            )
            used = {length: count * n_sequences for length, count in needed.items()}
            available.subtract(used)
            if sum(lengths) == capacity:
                patterns.append(PackingPattern(lengths, n_sequences))
            else:
                residuals.update(used)
    return patterns, residuals


def _build_next_sequence(
    lengths_desc: list[int],
    available: Counter[int],
    index: ComplementIndex,
    capacity: int,
) -> tuple[int, ...]:
    """Greedily add the longest pieces that fit until the index finds an exact complement."""
    selected, gap, complement = [], capacity, None
    for length in lengths_desc:
        while complement is None and available[length] and length <= gap:
            selected.append(length)
            available[length] -= 1
            gap -= length
            complement = index.complement(gap)
        if complement is not None:
            break
    available.update(selected)
    return (*selected, *(complement or ()))


def _pack_best_fit_decreasing(
    counts: Counter[int], capacity: int
) -> list[PackingPattern]:
    """Pack with best-fit decreasing, processing all sequences of a pattern as one batch."""
    patterns_by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    gaps: list[int] = []

    def add_pattern(gap: int, pattern: PackingPattern) -> None:
        if pattern.sequences and pattern.lengths:
            patterns_by_gap[gap].append(pattern)
            insort(gaps, gap)

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit_index = bisect_left(gaps, length)
            gap = gaps.pop(best_fit_index) if best_fit_index < len(gaps) else capacity
            pattern = (
                patterns_by_gap[gap].pop()
                if gap < capacity
                else PackingPattern((), remaining)
            )
            per_sequence = min(gap // length, remaining)
            n_filled = min(pattern.sequences, remaining // per_sequence)
            add_pattern(
                gap, PackingPattern(pattern.lengths, pattern.sequences - n_filled)
            )
            add_pattern(
                gap - per_sequence * length,
                PackingPattern(pattern.lengths + (length,) * per_sequence, n_filled),
            )
            remaining -= per_sequence * n_filled
    return [
        pattern for gap in sorted(patterns_by_gap) for pattern in patterns_by_gap[gap]
    ]
