"""Word shingles of texts as sets of 64-bit hashes, computed on whole batches with numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of each word of the bytes, in order."""
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside & np.r_[True, ~inside[:-1]])
    ends = np.flatnonzero(inside & np.r_[~inside[1:], True]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), _ODD))
    letters = (data[inside].astype(np.uint64) + np.uint64(1)) * powers[np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)]
    return mixed(np.add.reduceat(letters, firsts) + lengths.astype(np.uint64))


def shingle_sets(texts: Sequence[str | None], words: int) -> list[np.ndarray]:
    """The distinct shingles of ``words`` words of each text, as sorted hashes.

    A-Z count as a-z. A text of fewer words has its whole sequence as its only
    shingle; a text without words, or null, has none.
    """
    sets = []
    for text in texts:
        hashes = _word_hashes(np.frombuffer((text or "").encode("utf-8", "replace").translate(_LOWER), np.uint8))
        size = min(words, len(hashes))
        if size:
            total = np.full(len(hashes) - size + 1, np.uint64(size))
            for i in range(size):
                total = mixed(total * _ODD + hashes[i:len(hashes) - size + 1 + i])
            hashes = np.unique(total)
        sets.append(hashes)
    return sets
