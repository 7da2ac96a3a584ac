"""Repeated strings of fixed length among chosen suffixes, by deep-shallow sorting in numpy."""

from __future__ import annotations

import numpy as np

#: Words of eight bytes by which all suffixes are split before the deep phase.
SHALLOW = 3


def words_of(data: bytes) -> np.ndarray:
    """The eight bytes from every position on, as numbers that compare like the bytes; ``data`` is padded with zeros."""
    padded = data + bytes(8)
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def _split(groups: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal (group, keys) together, and the new group of each ordered element."""
    order = np.lexsort((*keys[::-1], groups))
    new = np.zeros(len(order), bool)
    for column in (groups, *keys):
        ordered = column[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    return order, np.cumsum(new)


def repeated(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Marks those ``starts`` whose next ``length`` bytes also follow another of the starts.

    Shallow phase: a multikey quicksort splits the suffixes word by word and
    drops those left alone. Deep phase: each group that still agrees is ordered
    by a blind trie. One suffix is its trunk; every other one follows the trunk
    to the first word in which it differs and branches off there, so only
    suffixes that leave at the same place with the same word are compared again.
    """
    offsets = [*range(0, length - 7, 8)] + ([length - 8] if length % 8 else [])
    result = np.zeros(len(starts), bool)
    active, groups = np.arange(len(starts)), np.zeros(len(starts), np.int64)

    def crowded(order: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keep = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
        return active[order][keep], group[keep]

    for offset in offsets[:SHALLOW]:
        active, groups = crowded(*_split(groups, words[starts[active] + offset]))
    while len(active):
        first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        sizes = np.diff(np.r_[first, len(groups)])
        trunk = np.repeat(starts[active[first]], sizes)
        at = starts[active]
        leaves = np.full(len(active), len(offsets))
        on = np.arange(len(active))
        for level, offset in enumerate(offsets):
            same = words[at[on] + offset] == words[trunk[on] + offset]
            leaves[on[~same]] = level
            on = on[same]
        whole = leaves == len(offsets)
        number = np.repeat(np.arange(len(first)), sizes)
        result[active[whole & (np.bincount(number, whole)[number] > 1)]] = True
        left = np.flatnonzero(~whole)
        active, number, leaves = active[left], number[left], leaves[left]
        branch = words[starts[active] + np.array(offsets)[leaves]]
        active, groups = crowded(*_split(number, leaves, branch))
    return result
