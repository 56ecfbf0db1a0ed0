"""Cutting-stock patterns for filling sequences with pieces of known lengths.

Works on a histogram of lengths, whose size is bounded by the sequence length
whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np


def best_pattern(lengths: np.ndarray, worth: np.ndarray, room: int) -> tuple[float, list[int]]:
    """The filling that is worth the most, and its worth, as places in
    ``lengths``; a knapsack solved for each exact filling."""
    best, last = np.full(room + 1, -np.inf), np.full(room + 1, -1)
    best[0] = 0
    fits = np.searchsorted(lengths, np.arange(room + 1), side="right")
    for w in range(int(lengths[0]), room + 1):
        options = best[w - lengths[:fits[w]]] + worth[:fits[w]]
        last[w] = k = int(options.argmax())
        best[w] = options[k]
    end = int(best.argmax())
    worth_most, items = float(best[end]), []
    while end > 0:
        items.append(int(last[end]))
        end -= int(lengths[last[end]])
    return worth_most, items


def fill_patterns(lengths: np.ndarray, counts: np.ndarray, room: int, tolerance: float, rounds: int) -> list[tuple[list[int], int]]:
    """Fillings, as places in ``lengths``, and how often to use each, so that
    every piece is used once.

    A linear program chooses how often each filling is used so that the fewest
    sequences are needed. It starts with fillings of one length each; in each round the
    dual prices of the lengths make a knapsack problem whose solution is the
    filling that helps most. It ends when none can save more than the share
    ``tolerance``, or after ``rounds``, with a solution that is valid at any
    time. Whole multiples are used as they are, never more often than there are
    pieces, so rounding errors of the program cannot lose or repeat any. The few
    pieces left over go into the fullest filling that takes them, longest first.
    """
    n = len(lengths)
    each = room // lengths
    basis = [[i] * int(each[i]) for i in range(n)]
    inverse, use = np.diag(1.0 / each), counts / each
    for _ in range(rounds):
        worth, items = best_pattern(lengths, inverse.sum(axis=0), room)
        if worth <= 1 + tolerance:
            break
        column = np.bincount(items, minlength=n)
        change = (inverse * column).sum(axis=1)
        ratio = np.full(n, np.inf)
        np.divide(use, change, out=ratio, where=change > 1e-9)
        leaves = int(ratio.argmin())
        if not np.isfinite(ratio[leaves]):
            break
        entering = max(ratio[leaves], 0.0)
        use = np.maximum(use - entering * change, 0)
        use[leaves] = entering
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        basis[leaves] = items
    left, chosen = counts.astype(np.int64).copy(), []
    for items, amount in sorted(zip(basis, use), key=lambda p: -p[1]):
        column = np.bincount(items, minlength=n)
        times = min(int(amount + 1e-6), int((left[column > 0] // column[column > 0]).min()))
        if times:
            left -= times * column
            chosen.append((items, times))
    return chosen + [(items, 1) for items in fill_rest(lengths, left, room)]


def fill_rest(lengths: np.ndarray, left: np.ndarray, room: int) -> list[list[int]]:
    """Best-fit filling of the pieces that rounding leaves."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    for i in range(len(lengths) - 1, -1, -1):
        size = int(lengths[i])
        for _ in range(int(left[i])):
            free = next((f for f in range(size, room + 1) if by_room.get(f)), None)
            at = len(bins) if free is None else by_room[free].pop()
            if free is None:
                bins.append([])
            bins[at].append(i)
            by_room.setdefault((room if free is None else free) - size, []).append(at)
    return bins
