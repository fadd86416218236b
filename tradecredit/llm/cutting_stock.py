"""Cutting-stock patterns by column generation.

Bins of one capacity are to hold a given number of items of each length. A
pattern says how many items of each length share a bin. The linear program
over all patterns is solved without listing them: the current solution puts a
price on each length, and a knapsack dynamic program finds the pattern whose
items are worth more than a bin, until there is none. Whole multiples of the
solution's patterns are used as they are, and the few items left over are
packed first-fit in order of decreasing length.
"""

from __future__ import annotations

import numpy as np


def best_pattern(values: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable pattern for a bin of ``len(values)``, where item ``i`` has length ``i + 1``."""
    capacity = len(values)
    worth, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = values[:room] + worth[room - 1 :: -1]
        last[room] = options.argmax()
        worth[room] = options[last[room]]
    pattern, room = np.zeros(capacity, np.int64), capacity
    while room > 0:
        pattern[last[room]] += 1
        room -= last[room] + 1
    return float(worth[capacity]), pattern


def solve(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often each is used, in the linear program's optimum."""
    capacity = len(demand)
    lengths = np.flatnonzero(demand)
    per_bin = capacity // (lengths + 1)
    patterns = np.diag(per_bin).astype(float)
    inverse, used = np.diag(1 / per_bin), demand[lengths] / per_bin
    for _ in range(20 * len(lengths)):
        values = np.zeros(capacity)
        values[lengths] = np.maximum(inverse.sum(0), 0)
        worth, pattern = best_pattern(values)
        if worth <= 1 + 1e-4:
            break
        column = inverse @ pattern[lengths]
        ratio = np.full(len(lengths), np.inf)
        np.divide(used, column, out=ratio, where=column > 1e-9)
        out = int(ratio.argmin())
        step = ratio[out]
        used = np.maximum(used - step * column, 0)
        used[out] = step
        patterns[:, out] = pattern[lengths]
        row = inverse[out] / column[out]
        inverse = inverse - np.outer(column, row)
        inverse[out] = row
    return patterns, used


def plan_bins(demand: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """``(number of bins, {length: items in each})`` that hold exactly ``demand``.

    ``demand[i]`` items have length ``i + 1``; a bin has room for ``len(demand)``.
    The plan's size depends on the number of lengths, not on that of the items.
    """
    plan, rest = [], demand.astype(np.int64).copy()
    lengths = np.flatnonzero(demand)
    if len(lengths):
        patterns, used = solve(demand)
        for column, times in zip(patterns.T, np.floor(used + 1e-6).astype(np.int64)):
            items = {int(n) + 1: int(c) for n, c in zip(lengths, column) if c}
            times = min([times, *(rest[n - 1] // c for n, c in items.items())])
            if times > 0:
                plan.append((int(times), items))
                for n, c in items.items():
                    rest[n - 1] -= times * c
    rooms: list[int] = []
    bins: list[dict[int, int]] = []
    for length in range(len(demand), 0, -1):
        for _ in range(int(rest[length - 1])):
            at = next((i for i, room in enumerate(rooms) if room >= length), len(rooms))
            if at == len(rooms):
                rooms.append(len(demand))
                bins.append({})
            rooms[at] -= length
            bins[at][length] = bins[at].get(length, 0) + 1
    return plan + [(1, items) for items in bins]
