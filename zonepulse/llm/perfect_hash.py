"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import xxhash

from zonepulse.llm.arrays import mix64

_SHIFT_BATCH_SIZE = 64


class PerfectHash:
    """Maps ``n`` distinct keys one-to-one onto ``0 .. n - 1``. Unknown keys map to an arbitrary slot.

    Keys are hashed into ``n`` buckets. A multi-key bucket stores a displacement (shift) that maps its keys to
    free slots. A single-key bucket stores its slot directly, encoded as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes = _hash_keys(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError(
                "A perfect hash needs at least one key, and keys with distinct 64-bit hashes."
            )
        self._size = np.uint64(len(keys))
        self._shifts = np.zeros(len(keys), np.int64)

        buckets = (hashes % self._size).astype(np.int64)
        sizes = np.bincount(buckets, minlength=len(keys))
        bucketed_hashes = hashes[np.argsort(buckets)]
        ends = np.cumsum(sizes)
        occupied = np.zeros(len(keys), bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            self._shifts[bucket] = self._place(
                bucketed_hashes[ends[bucket] - sizes[bucket] : ends[bucket]], occupied
            )
        self._shifts[sizes == 1] = ~np.flatnonzero(~occupied)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot index for each key."""
        hashes = _hash_keys(keys)
        shifts = self._shifts[hashes % self._size]
        return np.where(shifts < 0, ~shifts, self._shifted(hashes, shifts))

    def _shifted(self, hashes: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        return (mix64(hashes + shifts.astype(np.uint64)) % self._size).astype(np.int64)

    def _place(self, hashes: np.ndarray, occupied: np.ndarray) -> int:
        """Return the first shift that maps a bucket's keys to distinct free slots, and mark those slots occupied."""
        for batch_start in count(0, _SHIFT_BATCH_SIZE):
            candidate_slots = self._shifted(
                hashes, np.arange(batch_start, batch_start + _SHIFT_BATCH_SIZE)[:, None]
            )
            for offset in np.flatnonzero(~occupied[candidate_slots].any(axis=1)):
                if len(set(candidate_slots[offset].tolist())) == len(hashes):
                    occupied[candidate_slots[offset]] = True
                    return batch_start + offset


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
