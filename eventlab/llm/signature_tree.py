"""A tree over sets of hashes that finds all similar pairs.

Every set has a bitmap of its hashes.  A node holds the OR of its sets'
bitmaps and the range of their sizes.  Two nodes are followed down together
only while some pair below them could still overlap enough.
"""

from __future__ import annotations

import numpy as np

#: Sets in a leaf, and children of an inner node.
LEAF, FANOUT = 32, 8
#: Bits of a bitmap for each element of the largest set.
BITS_PER_ELEMENT = 8


def _enough(overlap, sizes, percent: int):
    """Whether |intersection| / |union| reaches ``percent`` when two sets with
    ``sizes`` elements in all share ``overlap``."""
    return (100 + percent) * overlap >= percent * sizes


class SignatureTree:
    """Similar pairs of ``sets``, sorted arrays of distinct 64-bit hashes."""

    def __init__(self, sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets], np.int64)
        firsts = np.array([s[0] for s in sets], np.uint64)
        self.order = np.lexsort((firsts, self.sizes))
        self.sets = [sets[i] for i in self.order]
        self.sizes = self.sizes[self.order]
        self.sides = None if sides is None else sides[self.order]
        width = 1 << int(BITS_PER_ELEMENT * self.sizes.max()).bit_length()
        self.bitmaps = np.zeros((len(sets), max(1, width // 64)), np.uint64)
        for row, s in zip(self.bitmaps, self.sets):
            places = s & np.uint64(width - 1)
            np.bitwise_or.at(row, (places >> np.uint64(6)).astype(np.int64), np.uint64(1) << (places & np.uint64(63)))
        #: Elements that share their bit with another element of the set.
        self.hidden = self.sizes - np.bitwise_count(self.bitmaps).sum(axis=1, dtype=np.int64)
        self.parent = np.arange(len(sets))
        self.levels = [self._nodes(np.arange(0, len(sets), LEAF), self.bitmaps, self.sizes, self.sizes, self.hidden)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, hidden = self.levels[-1]
            self.levels.append(self._nodes(np.arange(0, len(low), FANOUT), bits, low, high, hidden))

    @staticmethod
    def _nodes(starts, bits, low, high, hidden):
        return (
            np.bitwise_or.reduceat(bits, starts),
            np.minimum.reduceat(low, starts),
            np.maximum.reduceat(high, starts),
            np.maximum.reduceat(hidden, starts),
        )

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def _possible(self, level: int, x: int, y: int) -> bool:
        bits, low, high, hidden = self.levels[level]
        most = min(int(np.bitwise_count(bits[x] & bits[y]).sum()) + min(hidden[x], hidden[y]), high[x], high[y])
        return 100 * high[x] >= self.percent * low[y] and bool(_enough(most, low[x] + low[y], self.percent))

    def links(self) -> list[tuple[int, int]]:
        """Pairs of similar sets that join all groups of linked sets.

        Positions refer to the list given.  A pair whose sets are joined
        already is not compared, so a group of n copies costs few
        comparisons and gives n - 1 pairs.
        """
        found = []
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, x, y = stack.pop()
            if x != y and not self._possible(level, x, y):
                continue
            if level == 0:
                found += self._leaves(x, y)
                continue
            n = len(self.levels[level - 1][0])
            for i in range(x * FANOUT, min(n, (x + 1) * FANOUT)):
                for j in range(max(i, y * FANOUT), min(n, (y + 1) * FANOUT)):
                    stack.append((level - 1, i, j))
        return found

    def _leaves(self, x: int, y: int) -> list[tuple[int, int]]:
        a = np.arange(x * LEAF, min(len(self.sets), (x + 1) * LEAF))
        b = np.arange(y * LEAF, min(len(self.sets), (y + 1) * LEAF))
        roots_a, roots_b = (np.array([self._root(i) for i in side]) for side in (a, b))
        apart = roots_a[:, None] != roots_b[None, :]
        if x == y:
            apart &= a[:, None] < b[None, :]
        if self.sides is not None:
            apart &= self.sides[a][:, None] != self.sides[b][None, :]
        if not apart.any():
            return []
        most = np.empty(apart.shape, np.int64)
        for i, bits in enumerate(self.bitmaps[a]):
            missing = np.bitwise_count(bits & ~self.bitmaps[b]).sum(axis=1, dtype=np.int64)
            most[i] = self.sizes[a[i]] - missing
        apart &= _enough(most, self.sizes[a][:, None] + self.sizes[b][None, :], self.percent)
        found = []
        for i, j in zip(*np.nonzero(apart)):
            i, j = a[i], b[j]
            if self._root(i) == self._root(j):
                continue
            both = np.concatenate((self.sets[i], self.sets[j]))
            both.sort()
            overlap = np.count_nonzero(both[1:] == both[:-1])
            if _enough(overlap, len(both), self.percent):
                self.parent[self._root(i)] = self._root(j)
                found.append((int(self.order[i]), int(self.order[j])))
        return found
