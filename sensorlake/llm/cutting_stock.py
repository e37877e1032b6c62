"""Cutting-stock plans: how to fill sequences of a fixed size from a histogram of piece sizes.

The linear program over filling patterns is solved by column generation: the
current plan's dual prices value each size, a knapsack over those values finds
the best new pattern, and the plan improves until no pattern is worth more than
one sequence. The work depends on the number of size classes, never on the
number of pieces.
"""

from __future__ import annotations

import numpy as np

TOLERANCE = 1e-7


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The pattern (pieces per size class 1..n, capacity n) of the highest total price."""
    n = len(prices)
    best = np.zeros(n + 1)
    chosen = np.zeros(n + 1, np.int64)
    for room in range(1, n + 1):
        values = best[room - 1 :: -1][:room] + prices[:room]
        k = int(values.argmax())
        if values[k] > best[room - 1]:
            best[room], chosen[room] = values[k], k + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(n, np.int64), n
    while room:
        if chosen[room]:
            pattern[chosen[room] - 1] += 1
            room -= chosen[room]
        else:
            room -= 1
    return float(best[n]), pattern


def solve(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row) and how often to use each, as the linear program's fractional optimum.

    Only sizes in demand take part, and their demand is raised by tiny distinct
    amounts, so that no exchange of patterns leaves the plan as it was.
    """
    n = len(demand)
    used = np.flatnonzero(demand)
    fits = n // (used + 1)
    wanted = demand[used] + np.linspace(1e-3, 2e-3, len(used))
    patterns = np.diag(fits).astype(float)
    inverse = np.diag(1.0 / fits)
    uses = inverse @ wanted
    for turn in range(20 * n):
        if turn % 200 == 199:
            inverse = np.linalg.inv(patterns.T)
            uses = np.maximum(inverse @ wanted, 0)
        prices = np.zeros(n)
        prices[used] = inverse.sum(axis=0)
        value, pattern = best_pattern(prices)
        # uses.sum() / value is a lower bound of the optimum.
        if value <= 1 + TOLERANCE or uses.sum() * (1 - 1 / value) < max(1e-4 * uses.sum(), 0.1):
            break
        pattern = pattern[used]
        step = inverse @ pattern
        ratios = np.where(step > TOLERANCE, uses / np.where(step > TOLERANCE, step, 1), np.inf)
        out = int(ratios.argmin())
        amount = ratios[out]
        uses = np.maximum(uses - amount * step, 0)
        uses[out] = amount
        patterns[out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    whole = np.zeros((len(used), n), np.int64)
    whole[:, used] = patterns
    return whole, uses


def plan(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Whole patterns with their number of uses that hold exactly ``demand`` pieces of every size class.

    The fractional plan is rounded down; the few pieces left over (fewer than
    one pattern per size class) are filled in by size, largest first.
    """
    demand = np.asarray(demand, np.int64)
    if not demand.sum():
        return []
    patterns, uses = solve(demand.astype(float))
    whole = np.floor(uses + 1e-6).astype(np.int64)
    left = demand.copy()
    result = []
    for pattern, count in zip(patterns, whole):
        held = pattern > 0
        count = int(min(count, (left[held] // pattern[held]).min())) if held.any() else 0
        if count > 0:
            result.append((pattern, count))
            left = left - count * pattern
    while left.any():
        pattern, room = np.zeros_like(left), len(left)
        for k in np.flatnonzero(left)[::-1]:
            take = min(int(left[k]), room // (k + 1))
            pattern[k] += take
            room -= take * (k + 1)
        count = int((left[pattern > 0] // pattern[pattern > 0]).min())
        result.append((pattern, count))
        left = left - count * pattern
    return result
