"""An FM-index over a sequence of word numbers, for finding many phrases at once.

All steps work on arrays, one entry per phrase or per occurrence.
"""

from __future__ import annotations

import numpy as np

# Every so many positions of the text are kept, to locate occurrences from.
SAMPLE = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the sorted length."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-length] = rank[length:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank[order] = new
        length *= 2
        if new[-1] == n - 1 or length >= n:
            return order


class PhraseIndex:
    """Searches text of word numbers from 1 up, with 0 between stretches of text."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols.astype(np.int64) + 1, 0)  # the end sorts before all
        order = suffix_order(text)
        last = text[order - 1]
        self.size = len(text)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.last = last
        self.kept = order % SAMPLE == 0
        self.places = order[self.kept]
        self.kept_before = np.concatenate([[0], np.cumsum(self.kept)])
        # A wavelet tree laid out level by level: ones before each position, and the zeros in all.
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = last >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), int(len(ones) - ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol is among the first ``end`` of the sorted suffixes' preceding symbols."""
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            one = symbol >> bit & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences, as phrase numbers and the positions where they start.

        ``phrases`` has one row per phrase, its words at the right end.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size)
        live = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            live = live[(lengths[live] < back) | (low[live] < high[live])]
            at = live[lengths[live] >= back]
            symbol = phrases[at, -back] + 1
            known = symbol < len(self.first) - 1
            at, symbol = at[known], symbol[known]
            missing = np.setdiff1d(live[lengths[live] >= back], at)
            low[missing] = high[missing] = 0
            low[at], high[at] = (self.first[symbol] + self.rank(symbol, x[at]) for x in (low, high))
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
        return phrase, self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of sorted suffixes: step back to the nearest kept one and count the steps."""
        place = np.full(len(row), -1)
        walking = np.arange(len(row))
        for steps in range(SAMPLE):
            done = self.kept[row]
            place[walking[done]] = self.places[self.kept_before[row[done]]] + steps
            walking, row = walking[~done], row[~done]
            if not len(row):
                break
            symbol = self.last[row]
            row = self.first[symbol] + self.rank(symbol, row)
        return place
