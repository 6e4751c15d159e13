"""A cuckoo filter (Fan et al., 2014): approximate set membership that, unlike a Bloom filter, supports deletion."""

from itertools import count

import numpy as np

BUCKETS = 2**14
SLOTS = 4
_LOAD_FACTOR = 0.9
# Number of keys a filter can hold before it must be resized.
CAPACITY = int(_LOAD_FACTOR * BUCKETS * SLOTS)

_MAX_EVICTIONS = 200


class CuckooFilter:
    """Stores a 16-bit fingerprint of each 64-bit hash in one of two candidate buckets, with no false negatives.

    A full filter grows by adding slots to every bucket. Existing fingerprints stay in place, so insertion never fails
    and deletion stays exact. The false positive rate starts at about 1 in 8,000 and grows in proportion to bucket size.
    """

    def __init__(self, state: bytes | None = None) -> None:
        slots = (
            np.frombuffer(state, "<u2").copy()
            if state
            else np.zeros(BUCKETS * SLOTS, "<u2")
        )
        self._table = slots.reshape(BUCKETS, -1)

    def __bytes__(self) -> bytes:
        return self._table.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, buckets = _get_fingerprints_and_buckets(hashes)
        slots = np.hstack(
            [
                self._table[buckets],
                self._table[_get_alternate_bucket(buckets, fingerprints)],
            ]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        """Insert hashes in bulk. If both candidate buckets are full, evict one entry per bucket and retry."""
        rng, (fingerprints, buckets) = np.random.default_rng(
            0
        ), _get_fingerprints_and_buckets(hashes)
        while (
            np.count_nonzero(self._table) + len(hashes)
            > _LOAD_FACTOR * self._table.size
        ):
            self._widen()
        for eviction_round in count(1):
            for _ in range(2):
                fingerprints, buckets = self._exchange(
                    fingerprints, buckets, inserting=True
                )
            if not len(buckets):
                return
            swap_idx = np.unique(buckets, return_index=True)[1]
            slots = buckets[swap_idx], rng.integers(
                self._table.shape[1], size=len(swap_idx)
            )
            fingerprints[swap_idx], self._table[slots] = (
                self._table[slots],
                fingerprints[swap_idx],
            )
            buckets = _get_alternate_bucket(buckets, fingerprints)
            if eviction_round % _MAX_EVICTIONS == 0:
                self._widen()

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted hashes. Deleting any other hash may remove a colliding fingerprint."""
        self._exchange(
            *self._exchange(*_get_fingerprints_and_buckets(hashes), inserting=False),
            inserting=False
        )

    def _exchange(
        self, fingerprints: np.ndarray, buckets: np.ndarray, inserting: bool
    ) -> tuple[np.ndarray, ...]:
        """Insert or delete fingerprints in `buckets`. Return those that failed, with their alternate buckets."""
        old, new = (
            fingerprints * is_occupied for is_occupied in (not inserting, inserting)
        )
        pending, failed = np.arange(len(buckets)), np.ones(len(buckets), bool)
        while len(pending):
            matches = self._table[buckets[pending]] == old[pending, None]
            pending, slots = (
                column[matches.any(axis=1)]
                for column in (pending, matches.argmax(axis=1))
            )
            selected = np.unique(buckets[pending], return_index=True)[1]
            self._table[buckets[pending[selected]], slots[selected]] = new[
                pending[selected]
            ]
            failed[pending[selected]] = False
            pending = np.delete(pending, selected)
        return (
            fingerprints[failed],
            _get_alternate_bucket(buckets, fingerprints)[failed],
        )

    def _widen(self) -> None:
        self._table = np.pad(self._table, ((0, 0), (0, SLOTS)))


def _get_fingerprints_and_buckets(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 32) % 0xFFFF + 1, hashes % BUCKETS


def _get_alternate_bucket(buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    return buckets ^ (fingerprints * 0x5BD1E995 >> 15) % BUCKETS
