"""Compare hash bucket members within tasks, without materializing every candidate pair as a row.

A bucket's comparisons form a grid of probes by members. The grid is split into bounded tiles that
any task can process, so a skewed bucket does not need to be capped or collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tasks import Batches
from quayside.llm.words import sizes_to_offsets, concat_ranges
from quayside.operators.joins import lookup_join

TILE_SIZE = 256
_PAIR_BATCH_SIZE = 1 << 15


def drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Keep rows whose ``bucket`` has multiple members, adding its size as ``n_members``."""
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("n_members"))
    return lookup_join(members, bucket_sizes.filter("n_members > 1"), "bucket", "inner")


def deal_into_tiles(members: DataFrame, side: int = TILE_SIZE) -> DataFrame:
    """Replicate rows to their tiles, partitioned and sorted for ``align_batches_to_tiles``.

    Each row needs a ``bucket``, a ``node`` unique within that bucket, an ``is_probe`` flag, and the
    bucket's ``n_members`` and ``n_probes``. Two non-probe members are never compared.
    """
    grid = members.withColumns(
        {
            "height": F.ceil(F.col("n_probes") / side),
            "width": F.ceil(F.col("n_members") / side),
        }
    ).selectExpr(
        "*", "pmod(xxhash64(node), height) AS y", "pmod(xxhash64(node), width) AS x"
    )
    col_tiles = "sequence(x, height * width - 1, width)"
    row_tiles = "sequence(y * width, (y + 1) * width - 1)"
    tiles_expr = f"if(is_probe AND width > 1, array_union({col_tiles}, {row_tiles}), {col_tiles})"
    return (
        grid.selectExpr("*", f"explode({tiles_expr}) AS tile")
        .selectExpr(
            "*",
            "is_probe AND tile div width = y AS probes_here",
            "tile % width = x AS lives_here",
        )
        .drop("height", "width", "x", "y", "n_members", "n_probes")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
    )


def align_batches_to_tiles(batches: Batches) -> Batches:
    """Rebatch rows so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        tile_ids = _assign_tile_ids(combined)
        last_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_start:
            yield combined[:last_start]
        pending = [combined[last_start:]]
    yield from pending


def iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of (probe, member) candidate pairs in bounded chunks.

    Across all tiles of a bucket, each node pair with at least one probe is yielded exactly once.
    """
    node, is_probe, is_tile_probe, is_tile_member = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("node", "is_probe", "probes_here", "lives_here")
    )
    tile_ids = _assign_tile_ids(batch)
    probes = np.flatnonzero(is_tile_probe)
    members = np.flatnonzero(is_tile_member)
    tile_sizes = np.bincount(tile_ids[members], minlength=tile_ids[-1] + 1)
    starts = sizes_to_offsets(tile_sizes)[tile_ids[probes]]
    sizes = tile_sizes[tile_ids[probes]]
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // _PAIR_BATCH_SIZE, prepend=-1)
    )
    for start, stop in pairwise([*chunk_starts, len(probes)]):
        left = np.repeat(probes[start:stop], sizes[start:stop])
        right = members[concat_ranges(starts[start:stop], sizes[start:stop])]
        is_canonical = ~is_probe[right] | (node[left] < node[right])
        yield left[is_canonical], right[is_canonical]


def _assign_tile_ids(batch: pa.RecordBatch) -> np.ndarray:
    bucket = batch["bucket"].to_numpy()
    tile = batch["tile"].to_numpy()
    return sizes_to_offsets((bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1]))
