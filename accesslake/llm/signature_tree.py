"""A signature tree over sets, to find pairs with a large overlap without comparing all.

A set is a bitmap of its hashed elements and its size. Nodes of the tree hold the
OR of the bitmaps below them and the range of sizes. Two sets share no more
elements than their bitmaps share bits, plus the elements that fell on a bit
already taken; the same holds for any two sets below a pair of nodes.
"""

from __future__ import annotations

import numpy as np

#: Sets in a leaf, and nodes below a node.
LEAF, FANOUT = 32, 4


def bitmap(elements: np.ndarray, bits: int) -> bytes:
    """The bitmap of a set of hashes; ``bits`` is a power of two of at least 64."""
    marks = np.zeros(bits, bool)
    marks[(elements & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(marks).tobytes()


class SignatureTree:
    """The sets of one group with a label each; sets of the same label need no comparison."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, labels: np.ndarray, percent: int) -> None:
        """``bitmaps`` has a row of 64-bit words for each set. Pairs matter from ``percent`` of common among all their elements on."""
        self.order = np.argsort(sizes, kind="stable")
        self.percent = percent
        self.labels = np.unique(labels, return_inverse=True)[1][self.order]
        sizes = sizes[self.order].astype(np.int64)
        words = bitmaps[self.order]
        taken = sizes - np.bitwise_count(words).sum(axis=1, dtype=np.int64)
        #: for each level, sets first: bitmaps, least and greatest size, most elements on bits already taken
        self.levels = [(words, sizes, sizes, taken)]
        width = LEAF
        while True:
            words, low, high, taken = self.levels[-1]
            starts = np.arange(0, len(low), width)
            self.levels.append((np.bitwise_or.reduceat(words, starts), np.minimum.reduceat(low, starts),
                                np.maximum.reduceat(high, starts), np.maximum.reduceat(taken, starts)))
            if len(starts) == 1:
                break
            width = FANOUT

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most elements that sets below nodes ``a`` and ``b`` can share, and whether that may be enough."""
        words, low, high, taken = self.levels[level]
        most = np.bitwise_count(words[a] & words[b]).sum(axis=-1, dtype=np.int64) + np.minimum(taken[a], taken[b])
        most = np.minimum(most, np.minimum(high[a], high[b]))
        return most, (100 + self.percent) * most >= self.percent * (low[a] + low[b])

    def leaf_pairs(self) -> np.ndarray:
        """Pairs of leaves that may hold similar sets, by walking down the tree twice at once."""
        pairs = np.zeros((1, 2), np.int64)
        for level in range(len(self.levels) - 1, 0, -1):
            pairs = pairs[self._possible(level, pairs[:, 0], pairs[:, 1])[1]]
            if level > 1:
                steps = np.stack(np.divmod(np.arange(FANOUT * FANOUT), FANOUT), axis=1)
                pairs = (pairs[:, None] * FANOUT + steps).reshape(-1, 2)
                pairs = pairs[(pairs[:, 0] <= pairs[:, 1]) & (pairs[:, 1] < len(self.levels[level - 1][1]))]
        return pairs[np.lexsort((pairs[:, 0], pairs[:, 1] - pairs[:, 0]))]

    def _compared(self, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """The sets of two leaves, the most that every two of them can share, and which may be similar; None if all have one label."""
        count = len(self.labels)
        rows, columns = (np.arange(LEAF * x, min(LEAF * (x + 1), count)) for x in pair)
        label = self.labels[rows[0]]
        if (self.labels[rows] == label).all() and (self.labels[columns] == label).all():
            return None
        most, near = self._possible(0, rows[:, None], columns)
        return rows, columns, most, near & (rows[:, None] < columns)

    def links(self) -> np.ndarray:
        """Pairs that may be similar, enough to join all sets of different labels that such pairs connect."""
        found = []
        for pair in self.leaf_pairs():
            while (compared := self._compared(pair)) is not None:
                rows, columns, most, near = compared
                share = np.where(near & (self.labels[rows][:, None] != self.labels[columns]), most / (self.levels[0][1][rows][:, None] + self.levels[0][1][columns]), 0)
                best = share.argmax(axis=0)
                chosen = np.flatnonzero(share[best, np.arange(len(columns))])
                if not len(chosen):
                    break
                for a, b in zip(rows[best[chosen]].tolist(), columns[chosen].tolist(), strict=True):
                    if self.labels[a] != self.labels[b]:
                        found.append((a, b))
                        self.labels[self.labels == self.labels[b]] = self.labels[a]
        return self.order[np.array(found, np.int64).reshape(-1, 2)]

    def undecided(self) -> np.ndarray:
        """The sets that may be similar to one of another label."""
        marked = np.zeros(len(self.labels), bool)
        for pair in self.leaf_pairs():
            if (compared := self._compared(pair)) is not None:
                rows, columns, _, near = compared
                near &= self.labels[rows][:, None] != self.labels[columns]
                marked[rows] |= near.any(axis=1)
                marked[columns] |= near.any(axis=0)
        return np.sort(self.order[marked])
