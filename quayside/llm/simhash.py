"""SimHash fingerprinting and all-pairs search within a Hamming radius.

Fingerprinting follows Charikar, "Similarity Estimation Techniques from Rounding Algorithms"
(2002). The search follows Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web
Crawling" (2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import contracted_component_roots, merge_components
from quayside.llm.frames import store
from quayside.llm.tasks import Batches, map_batches, with_text_fields
from quayside.llm.tiles import (
    TILE_SIZE,
    deal_into_tiles,
    drop_singleton_buckets,
    iter_tile_pairs,
    align_batches_to_tiles,
)
from quayside.llm.words import build_shingle_sets
from quayside.operators.joins import lookup_join

BITS = 64
# Lookup table mapping each byte value to its eight bits, as +1 (set) or -1 (unset).
_BIT_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


def with_simhash(
    docs: DataFrame,
    text_col: str = "text",
    out_col: str = "fingerprint",
    term_words: int = 2,
) -> DataFrame:
    """Add or replace the bigint column ``out_col`` with the 64-bit SimHash of the full text.

    Terms are ASCII-lowercased shingles of ``term_words`` words; a shorter text is a single term.
    Each term's hash contributes to every bit with weight ``1 + floor(log2(count))``. Ties give a 0
    bit, so a text that is null or has no words has fingerprint 0. All rows and other columns are
    preserved, including duplicates and rows with null ids. Empty input gives empty output.
    """
    return with_text_fields(
        docs, text_col, partial(_fingerprints, term_words), f"`{out_col}` long"
    )


def _fingerprints(term_words: int, texts: pa.StringArray) -> list:
    terms, counts = build_shingle_sets(texts, term_words)
    weights = np.frexp(counts)[1].astype(np.float64)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, terms.sizes)
    fingerprints = np.zeros(len(texts), np.uint64)
    for shift in range(0, BITS, 8):
        byte = (terms.values >> shift).astype(np.uint8)
        histogram = np.bincount(bin_offsets + byte, weights, len(texts) * 256).reshape(
            -1, 256
        )
        fingerprints |= (
            np.packbits(histogram @ _BIT_SIGNS > 0).astype(np.uint64) << shift
        )
    return [fingerprints.view(np.int64)]


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints, about 0.5 for unrelated texts."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def table_masks(radius: int, key_blocks: int) -> np.ndarray:
    """Return one bitmask per hash table, selecting its key (the prefix of its permutation).

    The bits are split into ``radius + key_blocks`` blocks, so fingerprints within the radius match
    on at least ``key_blocks`` of them. There is one table per combination of that many blocks.
    """
    count = radius + key_blocks
    if radius < 0 or key_blocks < 1 or count > BITS:
        raise ValueError(
            f"cannot search a radius of {radius} with keys of {key_blocks} blocks"
        )
    blocks = [
        (1 << (i + 1) * BITS // count) - (1 << i * BITS // count) for i in range(count)
    ]
    masks = [sum(subset) for subset in combinations(blocks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64)


def find_close_fingerprints(
    docs: DataFrame,
    radius: int = 3,
    key_blocks: int = 3,
    fingerprint_col: str = "fingerprint",
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return unique fingerprint pairs within the radius as ``one``, ``other`` and ``distance``.

    The search is exact. Fingerprints are deduplicated and nulls are dropped. The defaults produce
    20 tables with keys of about 32 bits, suitable for a few billion documents.
    """
    masks = table_masks(radius, key_blocks)

    def emit_pairs(batches: Batches) -> Batches:
        for batch in align_batches_to_tiles(batches):
            node = batch["node"].to_numpy()
            for left, right, distance in _find_close_pairs(batch, masks, radius):
                pairs = {"one": node[left], "other": node[right], "distance": distance}
                yield pa.record_batch(pairs)

    nodes = docs.select(F.col(fingerprint_col).alias("node")).dropna().distinct()
    tiles = _table_tiles(nodes, masks, tile_side)
    return map_batches(tiles, emit_pairs, "one long, other long, distance int")


def fingerprint_classes(
    docs: DataFrame,
    radius: int = 3,
    key_blocks: int = 3,
    id_col: str = "doc_id",
    fingerprint_col: str = "fingerprint",
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return ``class_id`` and ``n_links`` for each distinct ``fingerprint``.

    ``n_links`` counts the other rows within the radius, and ``class_id`` is the minimum document id
    in the connected component. Duplicate rows are all counted, and null ids are skipped when
    choosing ``class_id``. Null fingerprints and other columns are ignored. ``docs`` is scanned
    once, and pairs are never materialized as rows.
    """
    masks = table_masks(radius, key_blocks)

    def aggregate_edges(batches: Batches) -> Batches:
        for batch in align_batches_to_tiles(batches):
            node = batch["node"].to_numpy()
            n_docs = batch["n_docs"].to_numpy()
            roots = np.arange(len(batch))
            n_neighbors = np.zeros(len(batch), np.int64)
            for left, right, _ in _find_close_pairs(batch, masks, radius):
                edges = np.stack([left, right])
                np.add.at(n_neighbors, edges, n_docs[edges[::-1]])
                roots = merge_components(roots, edges)
            summary = pa.record_batch(
                {"node": node, "root": node[roots], "near": n_neighbors}
            )
            yield summary.filter(n_neighbors > 0)

    groups = docs.groupBy(F.col(fingerprint_col).alias("node"))
    groups = groups.agg(F.count("*").alias("n_docs"), F.min(id_col).alias("first_id"))
    groups = store(groups.filter("node IS NOT NULL"))
    tiles = _table_tiles(groups.drop("first_id"), masks, tile_side)
    partial_aggs = store(
        map_batches(tiles, aggregate_edges, "node long, root long, near long")
    )
    nodes = (
        groups.join(
            partial_aggs.groupBy("node").agg(F.sum("near").alias("near")),
            "node",
            "left",
        )
        .join(contracted_component_roots(partial_aggs.drop("near")), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    classes = nodes.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return lookup_join(nodes, classes, "root").selectExpr(
        "node AS fingerprint", "class_id", "n_docs - 1 + coalesce(near, 0) AS n_links"
    )


def _table_tiles(nodes: DataFrame, masks: np.ndarray, tile_side: int) -> DataFrame:
    """Bucket each distinct fingerprint (``node``) in every table and tile non-singleton buckets."""
    keys = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask))
        for mask in masks.tolist()
    ]
    # The rows are small but about to be exploded, so input size is a poor guide to parallelism.
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = nodes.repartition(n_partitions, "node").select(
        "*", F.posexplode(F.array(*keys)).alias("table", "bucket")
    )
    probe_exprs = "true AS is_probe", "n_members AS n_probes"
    return deal_into_tiles(
        drop_singleton_buckets(entries).selectExpr("*", *probe_exprs), tile_side
    )


def _find_close_pairs(
    batch: pa.RecordBatch, masks: np.ndarray, radius: int
) -> Iterator[tuple]:
    """Yield row indices and distances of close pairs, each only from its first matching table."""
    node = batch["node"].to_numpy()
    table = batch["table"].to_numpy()
    for left, right in iter_tile_pairs(batch):
        diff_bits = node[left] ^ node[right]
        distance = np.bitwise_count(diff_bits.view(np.uint64)).astype(np.int32)
        matches = np.flatnonzero(distance <= radius)
        first_table = (diff_bits[matches, None] & masks == 0).argmax(axis=1)
        matches = matches[first_table == table[left[matches]]]
        yield left[matches], right[matches], distance[matches]
