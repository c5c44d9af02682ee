"""Plan sequence packing into context windows using only a histogram of sequence lengths.

Uses the minimum bin slack heuristic, seeded with the longest remaining sequence (Fleszar and Hindi,
"New heuristics for one-dimensional bin-packing", 2002). Each pattern is repeated as often as the
counts allow, which at least halves the count of one of its lengths. This gives at most about four
patterns per unit of capacity, regardless of the number of sequences.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """One window's sequence counts by length (``pieces``) and the number of such ``windows``."""

    pieces: dict[int, int]
    windows: int


def plan_windows(counts: Mapping[int, int], capacity: int) -> Iterator[PackingPattern]:
    """Yield packing patterns that together cover every sequence in the length histogram."""
    remaining = {length: count for length, count in counts.items() if count}
    lengths = sorted(remaining)
    if lengths and not 1 <= lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"pieces must have from 1 to {capacity} tokens")
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = find_best_fill(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        n_windows = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            remaining[length] -= copies * n_windows
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield PackingPattern(dict(sorted(pattern.items(), reverse=True)), n_windows)


def find_best_fill(
    lengths: list[int], counts: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the multiset of the sorted ``lengths`` with the largest sum within ``capacity``.

    Solves bounded subset sum with a bitset: bit s of ``reachable`` is set if sum s is attainable.
    Long sequences are tried first and preferred when backtracking, leaving short ones for later gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for index in range(bisect_right(lengths, capacity) - 1, -1, -1):
        length = lengths[index]
        available = min(counts[length], capacity // length)
        copies = 1
        # Binary splitting: groups of 1, 2, 4, ... copies plus the remainder can form any count.
        while available:
            steps.append((length, copies, reachable))
            reachable = (reachable | reachable << length * copies) & capacity_mask
            available -= copies
            copies = min(2 * copies, available)
        if reachable >> capacity:
            break
    target = reachable.bit_length() - 1
    selected = Counter()
    for length, copies, prev_reachable in reversed(steps):
        if not prev_reachable >> target & 1:
            selected[length] += copies
            target -= length * copies
    return selected
