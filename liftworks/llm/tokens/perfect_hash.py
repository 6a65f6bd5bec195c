"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho, Dietzfelbinger 2009)."""

from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np

from liftworks.llm.common.arrays import GOLDEN_GAMMA, mix64

_KEYS_PER_BUCKET = 2
_SEEDS_PER_TRY = 32


def _compute_slots(hashes: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (mix64(hashes + seeds.astype(np.uint64) * GOLDEN_GAMMA) % size).astype(
        np.int64
    )


@dataclass(frozen=True)
class PerfectHash:
    """Collision-free mapping from ``size`` known 64-bit hashes onto ``range(size)``.

    Keys are grouped into small buckets. Each bucket stores a seed that maps its keys to free slots;
    single-key buckets store the bitwise complement of the slot instead. Unknown keys also map to a
    slot, so callers must verify the match.
    """

    displacements: np.ndarray
    size: int

    @classmethod
    def build(cls, hashes: np.ndarray) -> "PerfectHash":
        size = len(hashes)
        if len(np.unique(hashes)) != size:
            raise ValueError("the keys of a perfect hash must be distinct")
        displacements = np.zeros(size // _KEYS_PER_BUCKET + 1, np.int32)
        buckets = defaultdict(list)
        for key_index, bucket in enumerate((hashes % len(displacements)).tolist()):
            buckets[bucket].append(key_index)

        is_free = np.ones(size, bool)
        multi_key_buckets = (
            bucket for bucket, indices in buckets.items() if len(indices) > 1
        )
        for bucket in sorted(
            multi_key_buckets, key=lambda bucket: -len(buckets[bucket])
        ):
            displacements[bucket], slots = _find_seed(hashes[buckets[bucket]], is_free)
            is_free[slots] = False
        single_key_buckets = [
            bucket for bucket, indices in buckets.items() if len(indices) == 1
        ]
        displacements[single_key_buckets] = ~np.flatnonzero(is_free)
        return cls(displacements, size)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        entries = self.displacements[hashes % len(self.displacements)]
        return np.where(
            entries < 0, ~entries, _compute_slots(hashes, entries, self.size)
        )


def _find_seed(hashes: np.ndarray, is_free: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the first seed that maps all ``hashes`` to distinct free slots, and those slots."""
    for base_seed in count(0, _SEEDS_PER_TRY):
        slots = _compute_slots(
            hashes,
            np.arange(base_seed, base_seed + _SEEDS_PER_TRY)[:, None],
            len(is_free),
        )
        for seed_offset in np.flatnonzero(is_free[slots].all(axis=1)):
            if len(set(slots[seed_offset].tolist())) == len(hashes):
                return base_seed + seed_offset, slots[seed_offset]
