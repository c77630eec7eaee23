"""Days on which a daily series moves to a new level."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Context, Decimal
from fractions import Fraction
from math import lcm


def levels(series: Sequence[int]) -> list[tuple[int, int]]:
    """Split a series into runs around one level each: (first, last) place of every run.

    The split has the least sum of squared differences from the runs' means,
    plus a price for each run: twice the series' noise times the logarithm of
    its length, with the noise taken from the steps between neighbours. Of equal
    splits the one with the fewest and then the earliest runs is taken. All
    sums are whole numbers, so rounding decides nothing.
    """
    n = len(series)
    if n < 2:
        return [(0, n - 1)] if n else []
    scale = lcm(*range(1, n + 1))
    sums = [0]
    for value in series:
        sums.append(sums[-1] + value)

    # best[i]: the most that a split of the places from i on into k runs explains, and where its second run starts.
    best: list[tuple[int, int]] = [((sums[n] - sums[i]) ** 2 * scale // (n - i), n) for i in range(n)]
    ways = [best]
    for k in range(2, n + 1):
        ways.append([
            max((((sums[j] - sums[i]) ** 2 * scale // (j - i) + best[j][0], -j) for j in range(i + 1, n - k + 2)), default=(-1, 0))
            for i in range(n)
        ])
        best = ways[-1] = [(gain, -j) for gain, j in ways[-1]]
    steps = sum((a - b) ** 2 for a, b in zip(series, series[1:]))
    price = Fraction(steps, n - 1) * Fraction(Decimal(n).ln(Context(prec=60))) * scale
    runs = min(range(n), key=lambda k: ((k + 1) * price - ways[k][0][0], k))
    found, start = [], 0
    for k in range(runs, -1, -1):
        end = ways[k][start][1]
        found.append((start, end - 1))
        start = end
    return found
