"""A run-length compressed Burrows-Wheeler transform that finds repeats inside one text.

The transform lists the symbol before each suffix, suffixes in sorted order. In repetitive
text it falls into few runs. Only where a run begins can the match between a suffix and its
sorted neighbour be maximal to the left; every other match is the one a position earlier, less
one symbol. So match lengths are measured at the sampled run starts alone and streamed from
there over all other positions.
"""

from __future__ import annotations

import numpy as np

PACKED = 7  # symbols of 9 bits that fit one integer


class RunIndex:
    """Index of ``text`` (small integers; 0 separates strings, and no match crosses it)."""

    def __init__(self, text: np.ndarray):
        self.text = text
        self._sort()
        before = np.where(self.order > 0, text[self.order - 1], 0)
        starts = np.ones(len(text), bool)
        starts[1:] = (before[1:] != before[:-1]) | (before[1:] == 0)
        self.run_starts = np.flatnonzero(starts)

    def _sort(self) -> None:
        """``order`` of all suffixes, and their ranks by the first 7, 14, 28 ... symbols.

        A rank is the place of the first suffix that begins alike. So ranks of other suffixes stay
        as they are when a round sorts only those that are still equal to a neighbour.
        """
        n = len(self.text)
        # The end of the text sorts before every symbol, so no two suffixes stay equal.
        padded = np.concatenate([self.text.astype(np.int64) + 1, np.zeros(PACKED, np.int64)])
        key = np.zeros(n, np.int64)
        for k in range(PACKED):
            key = key << 9 | padded[k : n + k]
        self.ranks: list[tuple[int, np.ndarray]] = []
        self.order, rank = np.arange(n), np.zeros(n, np.int64)
        places, suffixes, width = np.arange(n), np.arange(n), PACKED
        while len(places):
            by_key = np.argsort(key)
            key, suffixes = key[by_key], suffixes[by_key]
            self.order[places] = suffixes
            new = np.ones(len(places) + 1, bool)
            new[1:-1] = key[1:] != key[:-1]
            firsts = np.flatnonzero(new)
            rank[suffixes] = np.repeat(places[firsts[:-1]], np.diff(firsts))
            self.ranks.append((width, rank.astype(np.int32)))
            equal = ~(new[1:] & new[:-1])
            places, suffixes = places[equal], suffixes[equal]
            following = suffixes + width
            key = rank[suffixes] * (n + 1) + np.where(following < n, rank[np.minimum(following, n - 1)] + 1, 0)
            width *= 2

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` share, across separators too."""
        n, total = len(self.text), np.zeros(len(a), np.int64)
        for width, rank in reversed(self.ranks):
            inside = np.maximum(a, b) + total < n
            same = np.flatnonzero(inside)[rank[(a + total)[inside]] == rank[(b + total)[inside]]]
            total[same] += width
        for _ in range(PACKED - 1):
            inside = np.flatnonzero(np.maximum(a, b) + total < n)
            total[inside[self.text[(a + total)[inside]] == self.text[(b + total)[inside]]]] += 1
        return total

    def match_lengths(self) -> np.ndarray:
        """For each position, the longest match with the suffix sorted just before it."""
        n = len(self.text)
        rows = self.run_starts[self.run_starts > 0]
        reach = np.zeros(n, np.int64)
        at = self.order[rows]
        reach[at] = at + self.common(at, self.order[rows - 1])
        reach[self.order[0]] = self.order[0]
        reach = np.maximum.accumulate(reach)
        ends = np.append(np.flatnonzero(self.text == 0), n)
        to_end = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)
        return np.minimum(reach - np.arange(n), to_end)

    def repeated(self, length: int) -> np.ndarray:
        """True at each position whose next ``length`` symbols also start at an earlier position."""
        if not len(self.text):
            return np.zeros(0, bool)
        # Neighbours with a long match form a class of equal strings; its smallest start is the first.
        new = self.match_lengths()[self.order] < length
        new[0] = True
        first = np.minimum.reduceat(self.order, np.flatnonzero(new))
        out = np.ones(len(self.text), bool)
        out[first] = False
        return out
