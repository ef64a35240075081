"""Memoize expensive per-word computations, since a few frequent words make up most of any text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cupel.llm.texts import factorize

# Per-worker cache limits. Eviction only affects performance, never results.
MAX_CACHE_ENTRIES = 700_000
MAX_KEY_BYTES = 48

# Each call scans the whole cache, so pass about this much text per call to amortize the cost.
MEMO_BLOCK_BYTES = 1 << 22

_COMPUTE_BATCH_SIZE = 4096


class ColumnMemoizer:
    """Apply a string function to whole columns, caching the result for each distinct value."""

    def __init__(
        self,
        compute_fn: Callable[[list[str]], pa.Array],
        capacity: int = MAX_CACHE_ENTRIES,
    ):
        self._compute = compute_fn
        self._capacity = capacity
        self._keys = pa.array([], pa.large_binary())
        self._values = compute_fn([])
        self._uses = np.zeros(0, np.int64)

    def __call__(self, keys: pa.Array) -> pa.Array:
        codes, unique_keys = factorize(keys)
        cache_indices = self._places_of(unique_keys)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._keys) + np.arange(len(misses))
        self._learn(unique_keys.take(misses))
        results = self._values.take(cache_indices).take(codes)

        self._uses[cache_indices] += np.bincount(codes)
        if max(len(self._keys), self._keys.nbytes // MAX_KEY_BYTES) > self._capacity:
            self._forget_rare()
        return results

    def _places_of(self, unique_keys: pa.Array) -> np.ndarray:
        """Return each key's cache index, or -1. Builds a hash table of only the requested keys."""
        key_indices = pc.index_in(self._keys, unique_keys).fill_null(-1).to_numpy()
        hits = np.flatnonzero(key_indices >= 0)
        cache_indices = np.full(len(unique_keys), -1)
        cache_indices[key_indices[hits]] = hits
        return cache_indices

    def _learn(self, keys: pa.Array) -> None:
        values = [self._values]
        for start in range(0, len(keys), _COMPUTE_BATCH_SIZE):
            batch = keys[start : start + _COMPUTE_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            values.append(
                self._compute([key.decode(errors="replace") for key in batch])
            )
        self._keys, self._values = pa.concat_arrays(
            [self._keys, keys]
        ), pa.concat_arrays(values)
        self._uses = np.pad(self._uses, (0, len(keys)))

    def _forget_rare(self) -> None:
        eligible = np.flatnonzero(
            pc.binary_length(self._keys).to_numpy() <= MAX_KEY_BYTES
        )
        retained = eligible[
            np.argsort(self._uses[eligible], kind="stable")[
                -(self._capacity * 2 // 3) :
            ]
        ]
        self._keys, self._values = self._keys.take(retained), self._values.take(
            retained
        )
        self._uses = self._uses[retained]
