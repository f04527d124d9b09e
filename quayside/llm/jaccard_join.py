"""Exact Jaccard similarity join of word n-gram sets, using R-trees over their count vectors.

Candidate pairs come from an R-tree search and are then verified on the full sets. A single tree
over the corpus would prune poorly because the vectors have hundreds of dimensions. The hash groups
that define the vectors therefore also serve as blocking keys, with no loss of recall:

1. Identical sets are deduplicated into one *node*. Similar sets differ in at most ``tolerance``
   shingles, and so in at most that many groups. Every similar set must therefore match one of a
   set's ``tolerance + 1`` rarest groups exactly. Nodes that match on such a group form a *bucket*.
2. Buckets with the same most central node, their *anchor*, form one *neighbourhood*. It is split
   into blocks of bounded size, and each block is self-joined together with the anchor. This
   resolves small neighbourhoods, and any number of near duplicates of a single document.
3. Only connected components are needed. Where a multi-block neighbourhood is still disconnected,
   nodes that are neither connected nor compared elsewhere probe the trees of all other members,
   one tile at a time. If there are many such nodes, as with templated text, a prefix filter first
   splits them into small neighbourhoods.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quayside.llm.components import contracted_component_roots
from quayside.llm.count_tree import CountTree, count_vectors, meets_threshold
from quayside.llm.frames import identity, join_on_identity, store
from quayside.llm.prefix_filter import build_prefix_buckets
from quayside.llm.tasks import (
    Batches,
    map_batches,
    sanitize_text,
    text_slices,
    with_text_fields,
)
from quayside.llm.tiles import drop_singleton_buckets
from quayside.llm.words import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    build_shingle_sets,
)
from quayside.operators.joins import lookup_join
from quayside.sources.files import StoragePath
from quayside.sources.scratch import temporary_folder

BLOCK_CAPACITY = 128
# Maximum side length of a tile, in blocks.
_MAX_BLOCKS = 8
# With at least this many blocks of probes, counting shingles is cheaper than searching all trees.
_SKEW_THRESHOLD_BLOCKS = 4
# Block capacity used by a node: one unit, plus one per 4096 shingles.
_NODE_WEIGHT_SQL = "1 + n_shingles / 4096"
# Low bits of a group key that store its level: log2 of the number of groups in its set.
_LEVEL_BITS = 6
_MEMBER_COLUMNS = ("anchor", "node", "n_shingles", "party")
_TILE_COLUMNS = ("anchor", "tile", "node", "party", "probes", "resides")


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard index of ``shingle_words``-word shingle sets >= ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self):
        if not 0.5 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie in [0.5, 1], and a shingle needs a word"
            )

    @cached_property
    def exact(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def tolerance(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two similar sets, given the size of either."""
        return (
            sizes
            * (self.exact.denominator - self.exact.numerator)
            // self.exact.numerator
        )

    def links(self, one: np.ndarray, other: np.ndarray) -> bool:
        """Return whether the exact Jaccard index of two sorted sets meets the threshold."""
        overlap = np.count_nonzero(one[np.searchsorted(one, other) % len(one)] == other)
        return meets_threshold(self.exact, overlap, len(one) + len(other) - overlap)


def jaccard_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_places: int = BLOCK_CAPACITY,
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the component.

    Text is split on ASCII whitespace, with A to Z lowercased. Full sets of 64-bit shingle hashes
    are compared, with no probabilistic pruning. A text shorter than one shingle counts as a single
    shingle. Null texts and texts with no words match nothing.

    There is one output row per input row: duplicate rows share a component, and empty input gives
    empty output. ``component_id`` is null only if all ids in the component are null. Other columns
    are not read. ``block_places`` bounds per-task memory and never affects the result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    features = with_text_fields(
        texts.select(identity("doc_id", "text"), "text"),
        "text",
        lambda chunk: _compute_set_features(chunk, similarity),
        "n_shingles long, tolerance long, digest binary, group_keys array<long>",
    )
    with temporary_folder(docs.sparkSession) as work_dir:
        rows = features.drop("text").withColumn("node", F.monotonically_increasing_id())
        rows = store(rows, work_dir)
        non_empty = rows.filter("n_shingles > 0")
        nodes = non_empty.groupBy("digest", "n_shingles", "tolerance").agg(
            F.min("identity.doc_id").alias("least_id"),
            *[F.min(name).alias(name) for name in ("node", "identity")],
            F.first("group_keys").alias("group_keys"),
        )
        nodes = store(nodes, work_dir)
        roots = _class_roots(nodes, texts, similarity, block_places, work_dir)

        node_roots = nodes.join(roots, "node", "left").selectExpr(
            "digest", "least_id", "coalesce(root, node) AS root"
        )
        components = node_roots.groupBy("root").agg(
            F.min("least_id").alias("component_id")
        )
        clustered = lookup_join(
            non_empty, lookup_join(node_roots, components, "root"), "digest"
        )
        empty = rows.filter("n_shingles = 0").withColumn(
            "component_id", F.col("identity.doc_id")
        )
        output_cols = ["identity.doc_id", "n_shingles", "component_id"]
        return store(clustered.select(output_cols).union(empty.select(output_cols)))


def _compute_set_features(texts: pa.StringArray, similarity: Similarity) -> list:
    sets, _ = build_shingle_sets(texts, similarity.shingle_words)
    digests = [xxh3_128_digest(values) for values in sets.lists()]
    return [
        sets.sizes,
        similarity.tolerance(sets.sizes),
        digests,
        _group_keys(sets, similarity),
    ]


def _group_keys(sets: RaggedArray, similarity: Similarity) -> pa.ListArray:
    """Return a content hash for each group of each set, for use as a blocking key.

    A set has ``2**level`` groups, at least 25% more than it needs to search. Two sets are compared
    at the smaller one's level, so a set gets keys for every level down to that of its smallest
    possible match.
    """

    def get_level(sizes: np.ndarray) -> np.ndarray:
        return np.frexp((similarity.tolerance(sizes) + 1) * 5 // 4)[1].astype(np.int64)

    sizes, (numerator, denominator) = sets.sizes, similarity.exact.as_integer_ratio()
    min_levels = get_level(-(-sizes * numerator // denominator))
    n_levels = (get_level(sizes) - min_levels + 1) * (similarity.tolerance(sizes) > 0)
    set_ids = np.repeat(np.arange(len(sizes)), n_levels)
    levels = concat_ranges(min_levels, n_levels)
    sizes, offsets = sizes[set_ids], sizes_to_offsets(1 << levels)

    shingles = sets.values[concat_ranges(sets.bounds[set_ids], sizes)]
    groups = (shingles >> np.repeat(64 - levels, sizes).astype(np.uint64)).astype(
        np.int64
    )
    group_hashes = mix64(concat_ranges(1 << levels, 1 << levels).astype(np.uint64))
    np.add.at(group_hashes, np.repeat(offsets[:-1], sizes) + groups, shingles)
    keys = mix64(group_hashes).view(np.int64) << _LEVEL_BITS | np.repeat(
        levels, 1 << levels
    )
    return pa.ListArray.from_arrays(offsets[sizes_to_offsets(n_levels)], keys)


def _class_roots(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    places: int,
    work_dir: StoragePath,
) -> DataFrame:
    """Map each connected ``node`` to its component's minimum node, ``root``. Roots have no row."""
    members = store(_neighbourhoods(store(_rarest_groups(nodes), work_dir)), work_dir)
    candidates = store(
        nodes.join(members, "node", "left_semi").select("identity", "node"), work_dir
    )
    joined = join_on_identity(
        texts, candidates, "doc_id", "text", "inner"
    ).dropDuplicates(["node"])
    full = store(joined.select("node", sanitize_text("text").alias("text")), work_dir)

    widths = members.groupBy("anchor").agg(
        F.expr(f"ceil(sum({_NODE_WEIGHT_SQL}) / {places}) AS width")
    )
    assignments = lookup_join(members, widths, "anchor")
    assignments = store(
        assignments.selectExpr("*", "pmod(xxhash64(anchor, node), width) AS block"),
        work_dir,
    )
    edges = store(_search(_blocks(assignments), full, similarity), work_dir)
    roots = contracted_component_roots(edges)
    unresolved = store(
        _unresolved_members(
            _with_exclusion_groups(assignments.filter("width > 1"), roots)
        ),
        work_dir,
    )
    unresolved = _split_skewed_neighbourhoods(
        unresolved, full, similarity, places, work_dir
    )
    if unresolved.isEmpty():
        return roots
    tiles = store(_cross_block_tiles(unresolved, places), work_dir)
    return contracted_component_roots(
        store(roots.union(_search(tiles, full, similarity)), work_dir)
    )


def _rarest_groups(nodes: DataFrame) -> DataFrame:
    """Select each node's ``tolerance + 1`` rarest groups per level, omitting singletons.

    Boilerplate shared by many texts produces frequent groups, which rank last and form no buckets.
    """
    groups = nodes.selectExpr("node", "explode(group_keys) AS bucket")
    shared = drop_singleton_buckets(groups).join(
        nodes.select("node", "n_shingles", "tolerance"), "node"
    )
    level = f"int(bucket & {(1 << _LEVEL_BITS) - 1})"
    window = f"PARTITION BY node, {level}"
    frequency_rank = f"row_number() OVER ({window} ORDER BY n_members DESC, bucket)"
    ranked = shared.selectExpr(
        "bucket",
        "node",
        "n_shingles",
        f"sum(n_members) OVER ({window}) AS centrality",
        f"{frequency_rank} >= shiftleft(1L, {level}) - tolerance AS is_rare",
    )
    return ranked.filter("is_rare").drop("is_rare")


def _neighbourhoods(rare_groups: DataFrame) -> DataFrame:
    """Pair each ``anchor`` with every ``node`` in its buckets, deduplicated across buckets."""
    buckets = rare_groups.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("anchor"),
        F.count("*").alias("count"),
    )
    members = lookup_join(rare_groups, buckets.filter("count > 1"), "bucket", "inner")
    return members.select("anchor", "node", "n_shingles").distinct()


def _blocks(assignments: DataFrame) -> DataFrame:
    """Build one self-join tile per block, containing the block's nodes and the anchor."""
    with_anchors = assignments.selectExpr(
        "anchor", "block", "explode(array(node, anchor)) AS node"
    )
    tiles = with_anchors.distinct().selectExpr("*", "node", "true", "true")
    return tiles.toDF(*_TILE_COLUMNS)


def _with_exclusion_groups(assignments: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each member's exclusion groups (``circles``), within which no comparison is needed.

    Nodes in the same component (``party``) are already connected. Nodes that share another
    neighbourhood as their largest one (``home``) are compared there instead.
    """
    primary_anchors = assignments.groupBy("node").agg(
        F.max(F.struct("width", "anchor"))["anchor"].alias("home")
    )
    members = assignments.join(primary_anchors, "node").join(roots, "node", "left")
    groups = F.array(
        _exclusion_group("party", "party"),
        _exclusion_group("home", "home", "home != anchor"),
    )
    return members.withColumn("party", F.coalesce("root", "node")).select(
        *_MEMBER_COLUMNS, F.array_compact(groups).alias("circles")
    )


def _exclusion_group(kind: str, name: str = "0L", condition: str = "true") -> Column:
    return F.expr(f"if({condition}, struct('{kind}' AS kind, {name} AS id), NULL)")


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods that no single exclusion group covers.

    Members outside the largest group are flagged as probes. ``total`` is the weight of the whole
    neighbourhood, and ``open`` is the weight of its probes.
    """
    weights = (
        members.selectExpr(
            "anchor", f"{_NODE_WEIGHT_SQL} AS places", "explode(circles) AS circle"
        )
        .groupBy("anchor", "circle")
        .agg(F.sum("places").alias("places"))
        .groupBy("anchor")
        .agg(
            F.expr("max(struct(places, circle)) AS settled"),
            F.expr("sum(places) FILTER (WHERE circle.kind = 'party') AS total"),
        )
        .withColumn("open", F.expr("total - settled.places"))
    )
    unresolved = lookup_join(members, weights.filter("open > 0"), "anchor", "inner")
    return unresolved.selectExpr(
        "*", "NOT array_contains(circles, settled.circle) AS is_probe"
    )


def _split_skewed_neighbourhoods(
    members: DataFrame,
    full: DataFrame,
    similarity: Similarity,
    places: int,
    work_dir: StoragePath,
) -> DataFrame:
    """Bucket the sparse nodes of skewed neighbourhoods into small new ones by their rare shingles.

    The sparse nodes then form an exclusion group in all the original neighbourhoods.
    """
    skewed = members.filter(F.col("open") >= _SKEW_THRESHOLD_BLOCKS * places)
    if skewed.isEmpty():
        return members
    node_costs = skewed.groupBy("node").agg(
        F.expr("sum(if(is_probe, total, open)) AS n_rivals")
    )
    sparse_nodes, buckets = build_prefix_buckets(
        node_costs, full, similarity.exact, similarity.shingle_words, places, work_dir
    )
    flagged = members.join(
        sparse_nodes.withColumn("is_sparse", F.lit(True)), "node", "left"
    )
    old = flagged.withColumn(
        "circles",
        F.array_append("circles", _exclusion_group("sparse", condition="is_sparse")),
    )
    components = members.select("node", "n_shingles", "party").distinct()
    new = buckets.withColumnRenamed("bucket", "anchor").join(components, "node")
    new = new.withColumn(
        "circles",
        F.array(
            _exclusion_group("party", "party"),
            _exclusion_group("late", condition="NOT is_probe"),
        ),
    )
    columns = [*_MEMBER_COLUMNS, F.array_compact("circles").alias("circles")]
    return store(
        _unresolved_members(
            store(old.select(columns).union(new.select(columns)), work_dir)
        ),
        work_dir,
    )


def _cross_block_tiles(members: DataFrame, places: int) -> DataFrame:
    """Build a tile grid per unresolved neighbourhood, pairing its probes with all its members."""
    # Larger tiles replicate each text less, so grow them as long as every task still gets one.
    n_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_size = f"least(greatest(sqrt(open * total / {n_tasks}), {places}), {_MAX_BLOCKS * places})"
    rows = members.selectExpr(
        "*",
        f"ceil(open / {tile_size}) AS height",
        f"ceil(total / {tile_size}) AS width",
    )
    column_tiles = (
        "explode(sequence(pmod(xxhash64(node), width), height * width - 1, width))"
    )
    row_start = "pmod(xxhash64(node), height) * width"
    row_tiles = f"explode(sequence({row_start}, {row_start} + width - 1))"
    build_side = rows.selectExpr(
        "anchor", column_tiles, "node", "party", "false", "true"
    )
    probe_side = rows.filter("is_probe").selectExpr(
        "anchor", row_tiles, "node", "party", "true", "false"
    )
    return build_side.union(probe_side).toDF(*_TILE_COLUMNS)


def _search(tiles: DataFrame, full: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the edges needed to connect the similar nodes within each tile."""
    # Tile sizes are skewed. Range partitioning balances rows; hashing could co-locate large tiles.
    rows = (
        lookup_join(tiles, full, "node", "inner")
        .repartitionByRange("anchor", "tile")
        .sortWithinPartitions("anchor", "tile", F.col("node") != F.col("anchor"))
    )

    def iter_rows(batches: Batches) -> Iterator[tuple]:
        for chunk in (
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        ):
            sets, _ = build_shingle_sets(
                chunk["text"].cast(pa.string()), similarity.shingle_words
            )
            columns = [chunk[name].to_pylist() for name in _TILE_COLUMNS]
            yield from zip(*columns, sets.lists(), strict=True)

    def search_tiles(batches: Batches) -> Batches:
        rows_by_tile = groupby(iter_rows(batches), itemgetter(0, 1))
        edges = (
            edge
            for _, tile in rows_by_tile
            for edge in _tile_links(list(tile), similarity)
        )
        while edge_batch := list(islice(edges, 10_000)):
            yield pa.record_batch(
                list(zip(*edge_batch, strict=True)), ["node", "partner"]
            )

    return map_batches(rows, search_tiles, "node long, partner long")


def _tile_links(tile: list[tuple], similarity: Similarity) -> Iterator[tuple[int, int]]:
    """Index the build side, probe it and yield verified edges, skipping already connected pairs."""
    _, _, nodes, components, is_probe, is_build, sets = zip(*tile, strict=True)
    components = np.array(components)
    build_indices = np.flatnonzero(is_build)
    sizes = [len(values) for values in sets]
    vectors = count_vectors(
        RaggedArray(np.concatenate(sets), sizes_to_offsets(sizes)),
        max(sizes).bit_length(),
    )
    tree = CountTree(vectors[build_indices])
    has_probed = np.zeros(len(tile), bool)
    for probe in np.flatnonzero(is_probe):
        has_probed[probe] = True
        is_candidate = ((components != components[probe]) & ~has_probed)[build_indices]
        if not is_candidate.any():
            continue
        for hit in build_indices[
            tree.search(vectors[probe], similarity.exact, is_candidate)
        ]:
            if components[hit] != components[probe] and similarity.links(
                sets[probe], sets[hit]
            ):
                components[components == components[hit]] = components[probe]
                yield nodes[probe], nodes[hit]
