"""Vectorised word splitting and shingling for batches of texts, backed by flat arrays."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to start offsets, with the total size as the last element."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length numeric rows, one per text: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def lists(self) -> list[np.ndarray]:
        return [
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        ]

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce integer ``values``, aligned with ``self.values``, per row. Empty rows return 0."""
        non_empty = self.sizes > 0
        result = np.zeros(len(non_empty), np.int64)
        result[non_empty] = operation.reduceat(
            values, self.bounds[:-1][non_empty], dtype=np.int64
        )
        return result

    def sum(self, values: np.ndarray) -> np.ndarray:
        return self.reduce(np.add, values)

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, with their counts."""
        sorted_rows = RaggedArray(self.values.copy(), self.bounds)
        for row in sorted_rows.lists():
            row.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        distinct = RaggedArray(
            sorted_rows.values[run_starts[:-1]],
            np.searchsorted(run_starts, self.bounds),
        )
        return distinct, np.diff(run_starts)

    def expand(self, lookup: pa.ListArray) -> RaggedArray:
        """Replace each value ``v`` with the elements of ``lookup[v]``, flattened within its row."""
        expanded = lookup.take(self.values)
        return RaggedArray(
            expanded.values.to_numpy(), expanded.offsets.to_numpy()[self.bounds]
        )


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Texts encoded as vocabulary indices, so each distinct word is processed only once."""

    vocabulary: pa.StringArray
    codes: RaggedArray

    @classmethod
    def of(cls, texts: pa.StringArray) -> DictionaryEncodedWords:
        """Split texts on ASCII whitespace (space and tab through CR) and encode the words."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
        bounds = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, RaggedArray(codes[is_word], bounds))

    def hashes(self) -> RaggedArray:
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        return RaggedArray(hashes[self.codes.values], self.codes.bounds)


def hash_shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash each ``width``-word shingle to 64 bits. Shorter non-empty texts produce one shingle."""
    sizes = word_hashes.sizes
    starts = word_hashes.bounds[:-1] + np.arange(len(sizes)) * (width - 1)
    padded = np.zeros(len(word_hashes.values) + len(sizes) * (width - 1), np.uint64)
    padded[concat_ranges(starts, sizes)] = word_hashes.values
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return RaggedArray(
        window_hashes(padded, width)[concat_ranges(starts, counts)],
        sizes_to_offsets(counts),
    )


def build_shingle_sets(
    texts: pa.StringArray, width: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct word shingle hashes and their counts, after ASCII lowercasing."""
    return hash_shingles(
        DictionaryEncodedWords.of(pc.ascii_lower(texts)).hashes(), width
    ).distinct()


def utf8_bytes(texts: pa.StringArray | pa.BinaryArray) -> RaggedArray:
    """Return a zero-copy view of each text's bytes."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4).astype(
        np.int64
    )
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )
