"""Minimal perfect hashing using the hash-and-displace algorithm.

Keys are hashed into small buckets. Each bucket stores a *pilot* that maps its keys to free slots, so
n keys fill n slots and a lookup reads one pilot. See Belazzougui, Botelho and Dietzfelbinger, "Hash,
displace, and compress" (2009). Each key is represented by two independent 64-bit hashes.
"""

from __future__ import annotations

import numpy as np

from quayside.llm.words import GOLDEN_GAMMA, sizes_to_offsets, mix64

PILOT_DTYPE = np.dtype("<i4")
_KEYS_PER_BUCKET = 2
_MAX_TRIALS = 100_000


def bucket_count(n_keys: int) -> int:
    return n_keys // _KEYS_PER_BUCKET + 1


def bucket_indices(bucket_hashes: np.ndarray, n_keys: int) -> np.ndarray:
    return (bucket_hashes % bucket_count(n_keys)).astype(np.int64)


def slot_indices(
    slot_hashes: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. A negative pilot encodes the slot directly."""
    displaced = mix64(slot_hashes + pilots.astype(np.uint64) * GOLDEN_GAMMA) % n_keys
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(bucket_hashes: np.ndarray, slot_hashes: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket such that no keys collide. The keys must be distinct.

    Large buckets are placed first, while most slots are free, and each pilot is tried on all
    buckets of the same size at once. Single-key buckets are assigned the remaining slots.
    """
    n_keys = len(slot_hashes)
    buckets = bucket_indices(bucket_hashes, n_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    offsets = sizes_to_offsets(sizes)
    grouped_hashes = slot_hashes[np.argsort(buckets)]
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    is_occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        pilot = np.zeros(1, PILOT_DTYPE)
        while len(pending):
            if pilot[0] == _MAX_TRIALS:
                raise ValueError("the keys are not distinct")
            slots = slot_indices(
                grouped_hashes[offsets[pending, None] + np.arange(size)], pilot, n_keys
            )
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            fits = (is_first_occurrence & ~is_occupied[slots]).all(axis=1)
            is_occupied[slots[fits]] = True
            pilots[pending[fits]] = pilot
            pending, pilot = pending[~fits], pilot + 1
    pilots[sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
