"""How far two places of a sequence read alike, answered for many pairs of places at once.

Only suffixes that start at places of a difference cover are sorted: those whose remainder modulo 7 is 0, 1 or 3.  Every
difference modulo 7 is a difference of two of these, so from any two places both reach sorted ones after the same few words.
These words are compared one by one; from there, the least common prefix among the neighbours between the two sorted suffixes
answers, looked up in a sparse table.
"""

from __future__ import annotations

import numpy as np

STEP = 7
COVER = (0, 1, 3)

# Fewest words after which places with these remainders are both in the cover.
_SHIFTS = np.array([[min(d for d in range(STEP) if (a + d) % STEP in COVER and (b + d) % STEP in COVER) for b in range(STEP)]
                    for a in range(STEP)])


def _ranks(*columns: np.ndarray) -> tuple[np.ndarray, int]:
    """Dense rank of each row of the columns, and how many ranks there are."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), dtype=bool)
    for column in columns:
        new[1:] |= column[order[1:]] != column[order[:-1]]
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.cumsum(new)
    return ranks, int(new.sum()) + 1


class CommonPrefixes:
    """Longest common prefixes of the suffixes of ``words``, an array of non-negative integers."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        # Unique words behind the end, so that no two suffixes agree to their ends.
        self.words = np.concatenate([words, -1 - np.arange(2 * STEP)])
        places = np.flatnonzero(np.isin(np.arange(self.n) % STEP, COVER))
        ranks, distinct = _ranks(*[self.words[places + i] for i in range(STEP)])
        levels = []  # rank of the first 7, 14, 28, ... words from every sorted place
        while True:
            level = np.full(self.n + 1, -1)
            level[places] = ranks
            levels.append(level)
            if distinct >= len(places):
                break
            following = np.minimum(places + (STEP << (len(levels) - 1)), self.n)
            ranks, distinct = _ranks(ranks, level[following])
        self.rank = levels[-1]
        order = np.empty(len(places), dtype=np.int64)
        order[ranks] = places
        self.table = [self._neighbours(order, levels)]
        width = 1
        while 2 * width <= len(self.table[0]):
            last = self.table[-1]
            self.table.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _neighbours(self, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common blocks of seven words of each two neighbours in the sorted order."""
        a, b = order[:-1].copy(), order[1:].copy()
        blocks = np.zeros(len(a), dtype=np.int32)
        for power in range(len(levels) - 1, -1, -1):
            same = (np.maximum(a, b) < self.n) & (levels[power][np.minimum(a, self.n)] == levels[power][np.minimum(b, self.n)])
            blocks += same.astype(np.int32) << power
            a += same * (STEP << power)
            b += same * (STEP << power)
        return blocks

    def _compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words that agree from a and b on, compared one by one up to ``most`` (below 7)."""
        length = np.zeros(len(a), dtype=np.int64)
        for i in range(STEP - 1):
            length += (length == i) & (i < most) & (self.words[a + i] == self.words[b + i])
        return length

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at a and at b, for arrays of different places."""
        shift = _SHIFTS[a % STEP, b % STEP]
        length = self._compared(a, b, shift)
        on = np.flatnonzero((length == shift) & (np.maximum(a, b) + shift < self.n))
        x, y = self.rank[a[on] + shift[on]], self.rank[b[on] + shift[on]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.zeros(len(on), dtype=np.int64)
        for i in np.unique(level).tolist():
            at = level == i
            blocks[at] = np.minimum(self.table[i][low[at]], self.table[i][high[at] - (1 << i)])
        length[on] += STEP * blocks
        length[on] += self._compared(a[on] + length[on], b[on] + length[on], np.full(len(on), STEP - 1))
        return length
