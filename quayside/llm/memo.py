"""Memory-bounded columnar cache of computed results for frequent words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordCache:
    """Memoize a per-word function so that it is computed only for cache misses.

    Word frequencies are highly skewed, so a small cache serves most lookups. When the cache exceeds
    ``max_bytes``, the least frequently used half is evicted.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 24 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute([])
        self._uses = np.zeros(0, np.int32)

    def __call__(self, words: pa.StringArray) -> pa.Array:
        """Return the result for each word. ``words`` must not contain duplicates."""
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        results = self._results.take(cache_indices)
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            self._forget_half()
        return results

    def _learn(self, words: pa.StringArray) -> None:
        results = self._compute(words.to_numpy(zero_copy_only=False).tolist())
        self._words = pa.concat_arrays([self._words, words])
        self._results = pa.concat_arrays([self._results, results])
        self._uses = np.concatenate([self._uses, np.ones(len(words), np.int32)])

    def _forget_half(self) -> None:
        keep_indices = np.sort(
            np.argsort(self._uses, kind="stable")[(len(self._uses) + 1) // 2 :]
        )
        self._words, self._results = self._words.take(keep_indices), self._results.take(
            keep_indices
        )
        self._uses = (self._uses[keep_indices] + 1) // 2
