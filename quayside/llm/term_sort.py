"""Count terms by sorting pointers into a buffer, without allocating a string per term.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Once all other
bytes of an Arrow buffer are zeroed, a pointer to the start of a term is a C string. Pointers are
sorted with the multikey quicksort of Bentley and Sedgewick ("Fast Algorithms for Sorting and
Searching Strings", 1997), using eight-byte keys and partitioning all unsorted ranges at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.words import sizes_to_offsets, concat_ranges, utf8_bytes

_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
).lower()
_KEY_BYTES = 8
_PREFIX_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * n_bytes) for n_bytes in range(_KEY_BYTES + 1)], np.uint64
)
# Terms sharing a prefix of this length are rare and may be very long, so compare them directly.
_DIRECT_DEPTH = 64


class TermSpans:
    """The start offset and byte length of each term in a case-folded buffer."""

    def __init__(self, folded: bytes):
        self._buffer = folded + bytes(_KEY_BYTES)
        self._bytes = np.frombuffer(self._buffer, np.uint8)
        self._words = np.ndarray(len(folded) + 1, ">u8", self._buffer, strides=1)
        boundaries = np.flatnonzero(np.diff(self._bytes > 0, prepend=False))
        self.starts = boundaries[::2]
        self.sizes = boundaries[1::2] - boundaries[::2]

    def texts(self, terms: np.ndarray) -> pa.StringArray:
        sizes = self.sizes[terms]
        offsets = sizes_to_offsets(sizes).astype(np.int32)
        content = self._bytes[concat_ranges(self.starts[terms], sizes)]
        return pa.StringArray.from_buffers(
            len(terms), pa.py_buffer(offsets), pa.py_buffer(content)
        )

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Return term indices in stable bytewise order, and a mask of first occurrences."""
        count = len(self.starts)
        rng = np.random.default_rng(0)
        order = np.empty(count, np.int32)
        is_first = np.zeros(count, bool)
        # ``terms`` concatenates the unsorted ranges. Each range has an offset in the final order.
        terms = np.arange(count, dtype=np.int32)
        keys = self._keys(terms, 0)
        offsets, sizes, depths = np.array([[0], [count], [0]])
        while len(terms):
            bounds = sizes_to_offsets(sizes)
            samples = bounds[:-1] + (rng.random((3, len(sizes))) * sizes).astype(
                np.int64
            )
            pivots = np.sort(keys[samples], axis=0)[1]
            term_pivots = np.repeat(pivots, sizes)
            less, greater = np.flatnonzero(keys < term_pivots), np.flatnonzero(
                keys > term_pivots
            )
            equal = terms[np.flatnonzero(keys == term_pivots)]
            n_less, n_greater = (
                np.diff(np.searchsorted(side, bounds)) for side in (less, greater)
            )
            n_equal = sizes - n_less - n_greater
            equal_starts = offsets + n_less

            is_sorted = (pivots & 0xFF == 0) | (n_equal == 1)
            recurse = ~is_sorted & (depths < _DIRECT_DEPTH)
            is_pending = np.repeat(recurse, n_equal)
            order[concat_ranges(equal_starts[~recurse], n_equal[~recurse])] = equal[
                ~is_pending
            ]
            is_first[equal_starts] = True
            for i in np.flatnonzero(~is_sorted & ~recurse):
                span = slice(equal_starts[i], equal_starts[i] + n_equal[i])
                order[span], is_first[span] = self._sort_directly(order[span])

            pending = equal[is_pending]
            unequal = np.concatenate([less, greater])
            next_keys = self._keys(
                pending, np.repeat(depths + _KEY_BYTES, n_equal * recurse)
            )
            terms = np.append(terms[unequal], pending)
            keys = np.append(keys[unequal], next_keys)
            ranges = np.hstack(
                [
                    [offsets, n_less, depths],
                    [equal_starts + n_equal, n_greater, depths],
                    [equal_starts, n_equal * recurse, depths + _KEY_BYTES],
                ]
            )
            offsets, sizes, depths = ranges[:, ranges[1] > 0]
        return order, is_first

    def _keys(self, terms: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        """Read eight bytes at each depth as an integer sort key, zero-padded past the term."""
        masks = _PREFIX_MASKS[np.minimum(self.sizes[terms] - depths, _KEY_BYTES)]
        return self._words[self.starts[terms] + depths] & masks

    def _sort_directly(self, terms: np.ndarray) -> tuple[list[int], list[bool]]:
        def get_bytes(term: int) -> bytes:
            return self._buffer[
                self.starts[term] : self.starts[term] + self.sizes[term]
            ]

        order = sorted(terms.tolist(), key=get_bytes)
        return order, [
            i == 0 for _, run in groupby(order, get_bytes) for i, _ in enumerate(run)
        ]


def count_terms(texts: pa.StringArray, groups: np.ndarray) -> pa.Table:
    """Compute ``count`` and ``n_docs`` per ``term`` and ``group``. Groups must be contiguous."""
    delimited = utf8_bytes(pc.binary_join_element_wise(texts, " ", ""))
    spans = TermSpans(delimited.values.tobytes().translate(_CASE_FOLD_TABLE))
    order, is_first = spans.sort()
    terms_per_doc = np.diff(np.searchsorted(spans.starts, delimited.bounds))
    doc_ids = np.repeat(np.arange(len(texts), dtype=np.int32), terms_per_doc)[order]
    # The sort is stable, so each run of equal terms preserves document and group order.
    is_group_start = is_first | (np.diff(groups[doc_ids], prepend=0) != 0)
    is_doc_start = is_first | (np.diff(doc_ids, prepend=0) != 0)
    group_starts = np.flatnonzero(is_group_start)
    group_bounds = np.append(group_starts, len(order))
    columns = {
        "term": spans.texts(order[is_first]).take(
            np.cumsum(is_first[group_starts]) - 1
        ),
        "group": groups[doc_ids[group_starts]],
        "count": np.diff(group_bounds),
        "n_docs": np.diff(sizes_to_offsets(is_doc_start)[group_bounds]),
    }
    return pa.table(columns)


def count_terms_in_long_text(text: pa.StringScalar, piece_bytes: int) -> pa.Table:
    """Run ``count_terms`` on a single text as group 0, sorting one bounded chunk at a time."""
    counts = count_terms(pa.array([], pa.string()), np.zeros(0, np.int64))
    for chunk in _split_into_chunks(
        text.as_buffer().to_pybytes().translate(_CASE_FOLD_TABLE), piece_bytes
    ):
        chunk_counts = count_terms(
            pa.array([chunk]).cast(pa.string()), np.zeros(1, np.int64)
        )
        grouped = pa.concat_tables([counts, chunk_counts]).group_by(
            ["term", "group"], use_threads=False
        )
        counts = grouped.aggregate([("count", "sum"), ("n_docs", "max")])
        counts = counts.rename_columns({"count_sum": "count", "n_docs_max": "n_docs"})
    return counts


def _split_into_chunks(folded: bytes, piece_bytes: int) -> Iterator[bytes]:
    start = 0
    while start < len(folded):
        stop = folded.find(0, start + piece_bytes) + 1 or len(folded)
        yield folded[start:stop]
        start = stop
