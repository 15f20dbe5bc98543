"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger 2009)."""

from __future__ import annotations

import itertools

import numpy as np

from spark_valuation.llm.arrays import splitmix64


class PerfectHash:
    """Maps n distinct 64-bit hashes one-to-one onto 0 .. n - 1, with a single table lookup.

    Keys are assigned to n buckets. A multi-key bucket stores a displacement that maps all its keys to
    free slots; a single-key bucket stores a remaining slot directly, as its bitwise complement. An unknown
    hash maps to an arbitrary slot, so callers must verify the key stored there.
    """

    def __init__(self, hashes: np.ndarray):
        if len(np.unique(hashes)) < len(hashes):
            raise ValueError("the keys of a perfect hash must differ")
        self._size = len(hashes)
        self._displacements = np.zeros(self._size, dtype=np.int32)
        hashes = hashes[np.argsort(self._bucket(hashes))]
        bucket_sizes = np.bincount(self._bucket(hashes))[self._bucket(hashes)]
        is_free = np.ones(self._size, dtype=bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            self._place(
                hashes[bucket_sizes == bucket_size].reshape(-1, bucket_size), is_free
            )
        self._displacements[self._bucket(hashes[bucket_sizes == 1])] = ~np.flatnonzero(
            is_free
        )

    def _place(self, buckets: np.ndarray, is_free: np.ndarray) -> None:
        """Find a collision-free displacement for each equal-sized bucket (one per row), and mark its slots as used."""
        for displacement in itertools.count():
            if not len(buckets):
                return
            slots = self._displaced(buckets, displacement)
            slot_counts = np.bincount(slots.ravel(), minlength=self._size)
            fits = (is_free[slots] & (slot_counts[slots] == 1)).all(axis=1)
            self._displacements[self._bucket(buckets[fits, 0])] = displacement
            is_free[slots[fits]] = False
            buckets = buckets[~fits]

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self._size).astype(np.intp)

    def _displaced(
        self, hashes: np.ndarray, displacement: np.ndarray | int
    ) -> np.ndarray:
        return self._bucket(splitmix64(hashes + np.uint64(displacement)))

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        entries = self._displacements[self._bucket(hashes)]
        return np.where(
            entries < 0, ~entries, self._displaced(hashes, np.maximum(entries, 0))
        )
