"""Minimal perfect hashing of byte strings using hash-and-displace, with vectorized lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crawlgraph.llm import ragged

_SEED_BATCH_SIZE = 32


class PerfectHash:
    """Maps n distinct keys to n slots without collisions.

    Keys are hashed into n buckets. A multi-key bucket stores a seed that hashes all of its keys to
    free slots. A single-key bucket stores one of the remaining slots directly, encoded as a negative number.
    """

    def __init__(self, keys: pa.Array) -> None:
        self._keys = keys
        hashes = ragged.hash_strings(keys)
        if not 0 < len(np.unique(hashes)) == len(keys):
            raise ValueError("there must be keys, and they must be distinct")
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets, minlength=len(keys))
        sorted_indices = np.argsort(buckets)
        offsets = ragged.lengths_to_offsets(bucket_sizes)
        self._seeds = np.zeros(len(keys), np.int32)
        self._key_in_slot = np.full(len(keys), -1, np.int32)
        for bucket in np.argsort(-bucket_sizes)[: np.count_nonzero(bucket_sizes > 1)]:
            key_indices = sorted_indices[offsets[bucket] : offsets[bucket + 1]]
            self._seeds[bucket], slots = self._displace(hashes[key_indices])
            self._key_in_slot[slots] = key_indices
        singleton_buckets = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(self._key_in_slot < 0)
        self._seeds[singleton_buckets] = ~free_slots
        self._key_in_slot[free_slots] = sorted_indices[offsets[singleton_buckets]]

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return the slot of each string. Strings that are not keys map to an arbitrary key's slot."""
        hashes = ragged.hash_strings(strings)
        seeds = self._seeds[self._buckets(hashes)]
        return np.where(seeds < 0, ~seeds, self._seeded(hashes, seeds))

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the index of each string in the keys, or -1 if it is not found."""
        key_indices = self._key_in_slot[self.slots(strings)]
        return np.where(
            pc.equal(self._keys.take(key_indices), strings).to_numpy(
                zero_copy_only=False
            ),
            key_indices,
            -1,
        )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self._keys))).astype(np.int64)

    def _seeded(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return self._buckets(
            ragged.mix(hashes + seeds.astype(np.uint64) * ragged.GOLDEN_GAMMA)
        )

    def _displace(self, hashes: np.ndarray) -> tuple[int, np.ndarray]:
        seeds = np.arange(_SEED_BATCH_SIZE)
        while True:
            slots = self._seeded(hashes, seeds[:, None])
            for seed_index in np.flatnonzero(self._key_in_slot[slots].max(axis=1) < 0):
                if len(set(slots[seed_index].tolist())) == len(hashes):
                    return seeds[seed_index], slots[seed_index]
            seeds += _SEED_BATCH_SIZE
