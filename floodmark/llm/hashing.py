"""Vectorized hashing and hash table lookups for 64-bit integers."""

import numpy as np


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer with full avalanche."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class HashTable:
    """Open-addressing hash table from unique 64-bit keys to 32-bit values other than `missing`."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        self._bits = (3 * len(keys) + 1).bit_length()
        self._missing = missing
        self._keys = np.zeros(1 << self._bits, np.int64)
        self._values = np.full(1 << self._bits, missing, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_free = self._values[slots] == missing
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or `missing` if the key is absent."""
        slots = self._home(keys)
        pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending := pending[self._values[slots[pending]] != self._missing]):
            slots[pending] = (slots[pending] + 1) % len(self._keys)
            pending = pending[self._keys[slots[pending]] != keys[pending]]
        return self._values[slots]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._bits)).astype(np.intp)
