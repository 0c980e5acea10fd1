"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.blocks import mix64, get_bytes_and_offsets, hash_spans

_KEYS_PER_BUCKET = 2
_SEEDS_PER_BATCH = 32


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n - 1 without collisions.

    Keys are hashed into small buckets. In descending order of size, each bucket is assigned the
    first seed that maps its keys to free slots. A single-key bucket stores one of the remaining
    slots directly, encoded as `~slot`.
    """

    def __init__(self, keys: pa.Array) -> None:
        hashes = _hash_values(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError(
                "a perfect hash takes one or more keys that are all distinct"
            )
        self._size = len(keys)
        self._seeds = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int64)
        bucket_ids = self._bucket(hashes)
        bucket_sizes = np.bincount(bucket_ids, minlength=len(self._seeds))
        bucket_hashes = np.split(
            hashes[np.argsort(bucket_ids)], np.cumsum(bucket_sizes)[:-1]
        )

        occupied = np.zeros(len(keys), bool)
        for bucket_id in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            self._seeds[bucket_id] = self._place(bucket_hashes[bucket_id], occupied)
        self._seeds[bucket_sizes == 1] = ~np.flatnonzero(~occupied)

        self._positions = np.argsort(self._slots(hashes))
        self._keys = keys.cast(pa.large_binary()).take(self._positions)

    def slots(self, values: pa.Array) -> np.ndarray:
        """Return the slot of each value. Values that are not keys map to an arbitrary slot."""
        return self._slots(_hash_values(values))

    def find(self, values: pa.Array) -> np.ndarray:
        """Return each value's index in the keys, or -1, using one probe and one comparison."""
        slots = self.slots(values)
        is_match = pc.equal(self._keys.take(slots), values.cast(pa.large_binary()))
        return np.where(
            is_match.to_numpy(zero_copy_only=False), self._positions[slots], -1
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self._seeds))).astype(np.int64)

    def _displaced(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix64(hashes + seeds.astype(np.uint64)) % np.uint64(self._size)).astype(
            np.int64
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        seeds = self._seeds[self._bucket(hashes)]
        return np.where(seeds < 0, ~seeds, self._displaced(hashes, seeds))

    def _place(self, hashes: np.ndarray, occupied: np.ndarray) -> int:
        for first_seed in count(0, _SEEDS_PER_BATCH):
            seeds = np.arange(first_seed, first_seed + _SEEDS_PER_BATCH)
            candidate_slots = self._displaced(hashes, seeds[:, None])
            for seed_index in np.flatnonzero(~occupied[candidate_slots].any(axis=1)):
                if len(set(candidate_slots[seed_index].tolist())) == len(hashes):
                    occupied[candidate_slots[seed_index]] = True
                    return first_seed + seed_index


def _hash_values(values: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(values)
    return hash_spans(data, offsets[:-1], offsets[1:])
