"""An R-tree over count vectors that finds candidates for set similarity search.

Elements are hashed into buckets, and each set is represented by its vector of bucket counts. Within
a bucket, two sets' intersection is at most the smaller count and their union at least the larger.
Summing over buckets gives an upper bound on their Jaccard similarity, and the corners of a bounding
box give one for all points inside it (Zhang et al., "An Efficient Framework for Exact Set
Similarity Search Using Tree Structure Indexes", 2017).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from quayside.llm.words import RaggedArray

_FANOUT = 8


def count_vectors(sets: RaggedArray, bits: int) -> np.ndarray:
    """Return a count vector for each set of 64-bit hashes, bucketed by their top ``bits`` bits."""
    set_indices = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    flat_indices = (set_indices << bits) + (sets.values >> (64 - bits)).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(sets.sizes) << bits)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(-1, 1 << bits)


class CountTree:
    """A packed R-tree: each node bounds ``_FANOUT`` consecutive entries from the level below."""

    def __init__(self, points: np.ndarray):
        self._order = _packing_order(points, np.arange(len(points)))
        self._levels = [(points[self._order],) * 2]
        while len(self._levels[-1][0]) > _FANOUT:
            mins, maxs = self._levels[-1]
            self._levels.append(
                (_reduce_per_box(np.minimum, mins), _reduce_per_box(np.maximum, maxs))
            )

    def search(
        self, query: np.ndarray, threshold: Fraction, mask: np.ndarray
    ) -> np.ndarray:
        """Return indices of points in ``mask`` whose similarity to ``query`` may meet the threshold."""
        level_masks = [mask[self._order]]
        while len(level_masks) < len(self._levels):
            level_masks.append(_reduce_per_box(np.logical_or, level_masks[-1]))
        boxes = np.zeros(1, np.int64)
        for (mins, maxs), level_mask in zip(
            self._levels[::-1], level_masks[::-1], strict=True
        ):
            boxes = (boxes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            boxes = boxes[boxes < len(mins)]
            boxes = boxes[level_mask[boxes]]
            max_intersection = np.minimum(maxs[boxes], query).sum(
                axis=1, dtype=np.int64
            )
            min_union = np.maximum(mins[boxes], query).sum(axis=1, dtype=np.int64)
            boxes = boxes[meets_threshold(threshold, max_intersection, min_union)]
        return self._order[boxes]


def meets_threshold(
    threshold: Fraction, intersection: np.ndarray | int, union: np.ndarray | int
):
    """Check ``intersection / union >= threshold`` using exact integer arithmetic."""
    return intersection * threshold.denominator >= union * threshold.numerator


def _reduce_per_box(operation: np.ufunc, entries: np.ndarray) -> np.ndarray:
    return operation.reduceat(entries, np.arange(0, len(entries), _FANOUT))


def _packing_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order rows by recursively splitting them at a box boundary along the highest-variance axis."""
    if len(rows) <= _FANOUT:
        return rows
    axis = points[rows].var(axis=0, dtype=np.float32).argmax()
    rows = rows[np.argsort(points[rows, axis], kind="stable")]
    split = 1 << ((len(rows) - 1).bit_length() - 1)
    return np.concatenate(
        [_packing_order(points, rows[:split]), _packing_order(points, rows[split:])]
    )
