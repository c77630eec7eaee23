"""Byte-pair merging of many short sequences at once.

Sequences lie end to end in one array of symbols. In every step each sequence
applies its own lowest-rank pair, all in the same few array operations, until
no sequence has a pair left. That is the order in which the tokenizers' own
libraries merge, so the surviving symbols are the same tokens.
"""

from __future__ import annotations

import heapq

import numpy as np

NONE = np.int64(1) << 62
LOW = (np.int64(1) << 32) - 1
# Sequences longer than this are merged one by one with a queue.
LONG = 256
CLASSES = (2, 4, 6, 8, 10, 12, 16, 24, 48, 96, LONG)


class MergeTable:
    """Pairs of symbols that may merge, with their rank and result."""

    def __init__(self, symbols: int, pairs: dict[tuple[int, int], tuple[int, int]]):
        self.base = np.int64(symbols + 1)
        keys = np.array([a * int(self.base) + b for a, b in pairs] or [-1], np.int64)
        order = np.argsort(keys)
        values = np.array(list(pairs.values()) or [(0, 0)], np.int64)[order]
        self.keys, self.rank, self.result = keys[order], values[:, 0], values[:, 1]
        self.pairs = pairs

    def find(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = a * self.base + b
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, self.rank[at], self.result[at]

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every sequence to its end: the symbols left, and how many each sequence has."""
        starts = np.concatenate(([0], np.cumsum(lengths)))
        out, left = symbols.astype(np.int64), np.ones(len(symbols), bool)
        below = 1
        for most in CLASSES:
            rows = np.flatnonzero((lengths > below) & (lengths <= most))
            below = most
            if len(rows):
                n = lengths[rows]
                firsts = np.cumsum(n) - n
                where = np.repeat(starts[rows] - firsts, n) + np.arange(n.sum())
                out[where], left[where] = self._together(out[where], firsts)
        for row in np.flatnonzero(lengths > LONG):
            part = slice(starts[row], starts[row + 1])
            merged = self._alone(out[part].tolist())
            left[part] = np.arange(lengths[row]) < len(merged)
            out[starts[row] : starts[row] + len(merged)] = merged
        kept = np.concatenate(([0], np.cumsum(left)))[starts]
        return out[left], np.diff(kept)

    def _together(self, symbols: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        end = len(symbols)
        symbol = np.append(symbols, self.base - 1)
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        after[firsts[1:] - 1] = after[end - 1] = end
        before[firsts] = end
        left = np.ones(end + 1, bool)
        best = np.full(end + 1, NONE)
        result = np.zeros(end + 1, np.int64)

        def look(at: np.ndarray) -> None:
            known, rank, new = self.find(symbol[at], symbol[after[at]])
            best[at] = np.where(known, rank << 32 | at, NONE)
            result[at] = new

        look(np.arange(end))
        while True:
            lowest = np.minimum.reduceat(best[:end], firsts)
            at = lowest[lowest < NONE] & LOW
            if not len(at):
                return symbol[:end], left[:end]
            gone = after[at]
            symbol[at] = result[at]
            left[gone], best[gone] = False, NONE
            after[at] = after[gone]
            before[after[at]] = at
            ahead = before[at]
            look(np.concatenate((at, ahead[ahead < end])))

    def _alone(self, symbol: list[int]) -> list[int]:
        after, before = list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def look(a: int) -> None:
            b = after[a] if a >= 0 else len(symbol)
            if b < len(symbol) and (found := self.pairs.get((symbol[a], symbol[b]))):
                heapq.heappush(queue, (found[0], a, symbol[a], symbol[b]))

        for a in range(len(symbol)):
            look(a)
        while queue:
            _, a, x, y = heapq.heappop(queue)
            b = after[a]
            if symbol[a] != x or b >= len(symbol) or symbol[b] != y:
                continue
            symbol[a], symbol[b] = self.pairs[x, y][1], -1
            after[a] = after[b]
            if after[a] < len(symbol):
                before[after[a]] = a
            look(a)
            look(before[a])
        return [s for s in symbol if s >= 0]
