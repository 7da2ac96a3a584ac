"""A counting quotient filter over 64-bit fingerprints, held in numpy arrays.

The leading bits of a fingerprint (its quotient) name a run; the run keeps the
remaining bits (the remainders) in order, each with a count. Nothing of a
fingerprint is lost, so filters of any size merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class CountingQuotientFilter:
    bits: int  # quotient bits: the filter has 2**bits runs
    runs: np.ndarray  # remainders in each run
    remainders: np.ndarray  # sorted inside each run
    counts: np.ndarray  # how often each fingerprint was added

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> CountingQuotientFilter:
        """The filter of the given unsigned fingerprints, repeats allowed."""
        order = np.argsort(fingerprints, kind="stable")
        ordered = fingerprints[order]
        weights = np.ones(len(ordered), np.int64) if counts is None else counts[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, np.int64)
        distinct = ordered[first]
        bits = max(1, int(len(distinct)).bit_length())
        shift = np.uint64(64 - bits)
        runs = np.bincount((distinct >> shift).astype(np.int64), minlength=1 << bits).astype(np.int32)
        remainders = distinct & ((np.uint64(1) << shift) - np.uint64(1))
        return cls(bits, runs, remainders, np.add.reduceat(weights, first) if len(first) else weights)

    def fingerprints(self) -> np.ndarray:
        """The distinct fingerprints in ascending order."""
        quotients = np.repeat(np.arange(len(self.runs), dtype=np.uint64), self.runs)
        return (quotients << np.uint64(64 - self.bits)) | self.remainders

    @classmethod
    def merged(cls, filters: Iterable[CountingQuotientFilter]) -> CountingQuotientFilter:
        """One filter with the counts of all; runs are already ordered, so the stable sort only merges them."""
        parts = list(filters)
        if not parts:
            return cls.of(np.zeros(0, np.uint64))
        return cls.of(np.concatenate([f.fingerprints() for f in parts]), np.concatenate([f.counts for f in parts]))

    def repeated(self) -> np.ndarray:
        """Fingerprints that were added more than once."""
        return self.fingerprints()[self.counts > 1]
