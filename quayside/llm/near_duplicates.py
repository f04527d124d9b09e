"""Near-duplicate detection with MinHash LSH, Bayesian pruning and exact verification.

Documents with the same shingle set collapse into one *node*, and nodes that share an LSH band are
candidates. Only connected components are needed, so pairs that are already connected are skipped:

1. Each node is compared with one *leader*, the most central node of its buckets. This resolves a
   cluster of near duplicates in linear time, regardless of its size. A leader and its verified
   followers form a *party*.
2. In buckets that still contain several parties, nodes outside the largest party are compared with
   all members of other parties, tile by tile, so no candidate link is missed. Skewed buckets, such
   as those caused by boilerplate, first drop nodes with too many unique shingles to match. If a
   bucket is still skewed, as with templated text, a prefix filter pairs its nodes by rare shingles.

Both passes compare signatures first and compare full shingle sets only for the remaining pairs. For
verification, a leader's followers are partitioned into *blocks* of bounded size, and each text is
shuffled once per block that contains its candidates rather than once per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quayside.llm.components import contracted_component_roots
from quayside.llm.frames import identity, join_on_identity, store
from quayside.llm.minhash import MinHash
from quayside.llm.prefix_filter import COMPARISON_COUNT_SQL, build_prefix_buckets
from quayside.llm.tasks import (
    Batches,
    map_batches,
    sanitize_text,
    text_slices,
    with_text_fields,
)
from quayside.llm.tiles import (
    TILE_SIZE,
    deal_into_tiles,
    drop_singleton_buckets,
    iter_tile_pairs,
    align_batches_to_tiles,
)
from quayside.llm.words import RaggedArray, sizes_to_offsets, build_shingle_sets
from quayside.operators.joins import lookup_join
from quayside.sources.files import StoragePath
from quayside.sources.scratch import temporary_folder

# A node's weight in its block is one unit, plus one for every this many shingles.
_SHINGLES_PER_WEIGHT_UNIT = 1024
# With at least this many probes, counting a bucket's shingles is cheaper than comparing its members.
_CROWDED_PROBES = 32
# Sentinel band for prefix filter buckets, whose pairs are candidates if they share any band.
_ANY_BAND = -1
# A block is replicated once per this many requests, so that no single task receives them all.
_PROBE_BATCH_SIZE = 128
_REQUEST_SCHEMA = "block long, node long, partners array<long>"


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are linked if their sets of ASCII-lowercased word shingles meet the similarity
    threshold of ``minhash``. Full sets are compared using 64-bit shingle hashes. A text shorter
    than the shingle length forms a single shingle. ``component_id`` is the minimum id in the
    connected component, and ``kept`` marks its one representative row, which has that id.

    Texts that are null or have no words are never linked and always kept. Each row is a separate
    document, so one of any duplicate rows is kept; null ids sort last. Other columns are not read,
    and empty input returns no rows. ``tile_side`` bounds task memory and does not affect the result.
    """
    components = _find_components(docs, minhash, id_col, text_col, tile_side)
    return components.select("identity.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    components = _find_components(docs, minhash, id_col, text_col, TILE_SIZE)
    keep_flags = components.groupBy("identity").agg(
        F.max("kept").alias("one"), F.min("kept").alias("all")
    )
    duplicates = store(keep_flags.filter("NOT all"))
    unique_docs = join_on_identity(
        docs, duplicates.select("identity"), id_col, text_col, "left_anti"
    )
    # Rows with the same id and text share a join key, so drop them all and then add one back.
    restore_keys = duplicates.filter("one").select("identity")
    repeated_docs = join_on_identity(docs, restore_keys, id_col, text_col, "left_semi")
    return unique_docs.union(repeated_docs.dropDuplicates([id_col, text_col]))


def _find_components(
    docs: DataFrame, minhash: MinHash, id_col: str, text_col: str, tile_side: int
) -> DataFrame:
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketched = with_text_fields(
        texts.select(identity("doc_id", "text"), "text"),
        "text",
        partial(_sketch, minhash),
        "n_shingles long, digest binary, signature binary",
        slice_bytes=1 << 19,
    )
    with temporary_folder(docs.sparkSession) as work:
        rows = store(
            sketched.drop("text").withColumn("row", F.monotonically_increasing_id()),
            work,
        )
        rows = rows.withColumn(
            "rank", F.expr("struct(identity.doc_id IS NULL, identity, row)")
        )
        non_empty = rows.filter("n_shingles > 0")
        nodes = non_empty.groupBy("digest", "n_shingles").agg(
            F.min("rank").alias("rank"), F.first("signature").alias("signature")
        )
        nodes = store(nodes.withColumn("node", F.col("rank.row")), work)
        roots = contracted_component_roots(
            _find_verified_links(nodes, texts, minhash, tile_side, work)
        )

        node_roots = nodes.join(roots, "node", "left").selectExpr(
            "digest", "rank", "coalesce(root, node) AS root"
        )
        representatives = node_roots.groupBy("root").agg(F.min("rank").alias("first"))
        digest_lookup = lookup_join(
            node_roots.drop("rank"), representatives, "root"
        ).drop("root")
        base_cols = ["identity", "row", "n_shingles"]
        assigned = lookup_join(
            non_empty.select(*base_cols, "digest"), digest_lookup, "digest"
        ).drop("digest")
        empty = rows.filter("n_shingles = 0").select(
            *base_cols, F.col("rank").alias("first")
        )
        result_exprs = (
            "first.identity.doc_id AS component_id",
            "first.row = row AS kept",
        )
        return store(
            assigned.unionByName(empty).selectExpr(
                "identity", "n_shingles", *result_exprs
            )
        )


def _sketch(minhash: MinHash, texts: pa.StringArray) -> list:
    sets, _ = build_shingle_sets(texts, minhash.shingle_words)
    digests = [xxh3_128_digest(values) for values in sets.lists()]
    return [sets.sizes, digests, [row.tobytes() for row in minhash.signatures(sets)]]


def _find_verified_links(
    nodes: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    tile_side: int,
    work: StoragePath,
) -> DataFrame:
    """Return enough verified links between nodes to connect all similar candidates."""
    bands = F.posexplode(minhash.buckets("signature")).alias("band", "bucket")
    members = store(drop_singleton_buckets(nodes.select("node", bands)), work)
    nodes_with_leader = store(
        nodes.join(_assign_leaders(members), "node").drop("digest"), work
    )
    candidates = store(_with_blocks(nodes_with_leader, places=tile_side / 2), work)

    candidate_keys = candidates.select("rank.identity", "node", "block")
    raw_texts = join_on_identity(
        texts, candidate_keys, "doc_id", "text", "inner"
    ).dropDuplicates(["node"])
    full_texts = store(
        raw_texts.select("block", "node", sanitize_text("text").alias("text")), work
    )

    requests = store(_leader_requests(candidates, minhash), work)
    leader_links = store(_verify(requests, full_texts, minhash), work)
    parties = candidates.join(
        leader_links.toDF("party", "node"), "node", "left"
    ).selectExpr(
        "node", "block", "signature", "n_shingles", "coalesce(party, node) AS party"
    )
    parties = store(parties, work)
    members = members.join(parties.select("node", "party", "n_shingles"), "node")
    unresolved = store(_multi_party_bucket_members(members), work)
    skewed = unresolved.filter(F.col("n_probes") >= _CROWDED_PROBES)
    if not skewed.isEmpty():
        unmatchable = _unmatchable_members(skewed, full_texts, minhash)
        matchable = store(
            unresolved.join(unmatchable, ["bucket", "node"], "left_anti"), work
        )
        unresolved = _split_skewed_buckets(
            store(_multi_party_bucket_members(matchable), work),
            full_texts,
            minhash,
            work,
        )
    requests = _cross_party_requests(unresolved, parties, minhash, tile_side)
    return leader_links.union(
        store(_verify(store(requests, work), full_texts, minhash), work)
    )


def _assign_leaders(members: DataFrame) -> DataFrame:
    """Assign each node a leader by a weighted vote for the most central node of each of its buckets.

    The original of many edited copies appears in the most buckets, and in the largest ones. Buckets
    are weighted by log size so that a small cluster is not assigned to a much larger neighbour.
    """
    weighted = members.selectExpr("bucket", "node", "ceil(log2(n_members)) AS weight")
    centrality = weighted.groupBy("node").agg(F.sum("weight").alias("centrality"))
    bucket_leaders = (
        weighted.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("centrality", "node")).alias("head"))
    )
    return (
        lookup_join(weighted, bucket_leaders, "bucket")
        .groupBy("node", "head")
        .agg(F.sum("weight").alias("votes"))
        .groupBy("node")
        .agg(F.max(F.struct("votes", "head"))["head"]["node"].alias("leader"))
    )


def _with_blocks(nodes: DataFrame, places: float) -> DataFrame:
    total_weight = (
        F.sum(F.col("n_shingles") + _SHINGLES_PER_WEIGHT_UNIT)
        / _SHINGLES_PER_WEIGHT_UNIT
    )
    block_counts = nodes.groupBy("leader").agg(
        F.ceil(total_weight / places).alias("n_blocks")
    )
    block = F.xxhash64("leader", F.pmod(F.xxhash64("node"), "n_blocks"))
    return lookup_join(nodes, block_counts, "leader").withColumn("block", block)


def _leader_requests(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each block's leader with the followers that pass signature pruning."""
    leaders = candidates.selectExpr("node AS leader", "signature AS leader_signature")
    followers = candidates.filter("node != leader").select(
        "block", "leader", "node", "signature"
    )

    def prune_pairs(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            signatures = pa.concat_arrays(
                [batch["signature"], batch["leader_signature"]]
            )
            indices = np.arange(len(batch))
            passed = minhash.survivors(
                minhash.matrix(signatures), indices, indices + len(batch)
            )
            yield batch.select(["block", "leader", "node"]).take(passed)

    pairs = lookup_join(followers, leaders, "leader", "inner")
    filtered_pairs = map_batches(
        pairs, prune_pairs, "block long, leader long, node long"
    )
    requests = filtered_pairs.groupBy("block", "leader").agg(
        F.collect_list("node").alias("partners")
    )
    return requests.withColumnRenamed("leader", "node")


def _multi_party_bucket_members(members: DataFrame) -> DataFrame:
    """Return members of multi-party buckets, marking those outside the largest party as probes."""
    bucket_stats = (
        members.groupBy("bucket", "party")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "party"))["party"].alias("largest"),
            F.sum("count").alias("n_members"),
            (F.sum("count") - F.max("count")).alias("n_probes"),
        )
        .filter("n_probes > 0")
    )
    rows = lookup_join(
        members.drop("n_members", "n_probes"), bucket_stats, "bucket", "inner"
    )
    return rows.withColumn("is_probe", F.col("party") != F.col("largest")).drop(
        "largest"
    )


def _unmatchable_members(
    members: DataFrame, full: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``bucket`` and ``node`` of members that cannot match any other in their bucket.

    A shingle unique to one of these nodes cannot be in any intersection. If the node's remaining
    shingles cannot meet the threshold against the bucket's smallest set, they cannot against any.
    """

    def count_shingles(batches: Batches) -> Batches:
        for chunk, sets in _with_shingle_sets(batches, minhash):
            nodes = np.repeat(chunk["node"].to_numpy(), sets.sizes)
            shingles, first_idx, counts = np.unique(
                sets.values, return_index=True, return_counts=True
            )
            columns = {
                "shingle": shingles.view(np.int64),
                "node": nodes[first_idx],
                "holders": counts,
            }
            yield pa.record_batch(columns)

    texts = full.join(members.select("node").distinct(), "node", "left_semi")
    unique_counts = (
        map_batches(texts, count_shingles, "shingle long, node long, holders long")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.sum("holders").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_private"))
    )
    min_sizes = members.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    max_overlap = F.expr("n_shingles - n_private")
    min_union = F.expr("smallest + n_private")
    member_stats = lookup_join(members.join(unique_counts, "node"), min_sizes, "bucket")
    return member_stats.filter(~minhash.is_similar(max_overlap, min_union)).select(
        "bucket", "node"
    )


def _split_skewed_buckets(
    members: DataFrame, full: DataFrame, minhash: MinHash, work: StoragePath
) -> DataFrame:
    """Return the LSH buckets plus prefix filter buckets for the sparse nodes of skewed ones.

    An LSH bucket then needs only its dense nodes as probes, and uses them if that means fewer probes.
    """
    skewed = members.filter(F.col("n_probes") >= _CROWDED_PROBES)
    if skewed.isEmpty():
        return members
    comparison_counts = skewed.groupBy("node").agg(
        F.expr(f"sum({COMPARISON_COUNT_SQL}) AS n_rivals")
    )
    sparse_nodes, prefix_buckets = build_prefix_buckets(
        comparison_counts,
        full,
        minhash.exact_threshold,
        minhash.shingle_words,
        _CROWDED_PROBES,
        work,
    )
    flagged = members.join(
        sparse_nodes.withColumn("is_dense", F.lit(False)), "node", "left"
    )
    flagged = flagged.fillna({"is_dense": True})
    dense_counts = (
        flagged.filter("is_dense").groupBy("bucket").agg(F.count("*").alias("n_dense"))
    )
    lsh_buckets = lookup_join(flagged, dense_counts, "bucket", "inner").selectExpr(
        *("bucket", "band", "node", "n_members"),
        "if(n_dense < n_probes, is_dense, is_probe) AS is_probe",
        "least(n_dense, n_probes) AS n_probes",
    )
    return lsh_buckets.unionByName(prefix_buckets.withColumn("band", F.lit(_ANY_BAND)))


def _cross_party_requests(
    members: DataFrame, parties: DataFrame, minhash: MinHash, tile_side: int
) -> DataFrame:
    """Return each node's candidates from other parties that pass pruning, grouped by block."""
    rows = members.drop("party", "n_shingles").join(parties.drop("n_shingles"), "node")
    requests = map_batches(
        deal_into_tiles(rows, tile_side),
        partial(_prune_tiles, minhash),
        _REQUEST_SCHEMA,
    )
    partners = F.array_distinct(F.flatten(F.collect_list("partners")))
    return requests.groupBy("block", "node").agg(partners.alias("partners"))


def _prune_tiles(minhash: MinHash, batches: Batches) -> Batches:
    for rows in align_batches_to_tiles(batches):
        node, block, party, band = (
            rows[n].to_numpy() for n in ("node", "block", "party", "band")
        )
        signatures = minhash.matrix(rows["signature"])
        bands = minhash.band_values(signatures)
        for left, right in iter_tile_pairs(rows):
            # A pair that shares several bands is evaluated only in the first one.
            band_matches = bands[left] == bands[right]
            is_first_band = band_matches.argmax(axis=1) == band[left]
            is_candidate = np.where(
                band[left] == _ANY_BAND, band_matches.any(axis=1), is_first_band
            )
            needs_check = is_candidate & (party[left] != party[right])
            left = left[needs_check]
            right = right[needs_check]
            passed = minhash.survivors(signatures, left, right)
            left, right = left[passed], right[passed]
            # A pair can occur in several prefix buckets. Put the lower id first so duplicates merge.
            swap = (band[left] == _ANY_BAND) & (node[left] > node[right])
            left, right = np.where(swap, right, left), np.where(swap, left, right)
            pairs = pa.table(
                {"block": block[right], "node": node[left], "partner": node[right]}
            )
            grouped = pairs.group_by(["block", "node"], use_threads=False).aggregate(
                [("partner", "list")]
            )
            yield from grouped.rename_columns({"partner_list": "partners"}).to_batches()


def _verify(requests: DataFrame, full: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the requested pairs that are similar, omitting those already connected in the block."""
    replica_counts = requests.groupBy("block").agg(
        F.ceil(F.count("*") / _PROBE_BATCH_SIZE).alias("copies")
    )
    build_side = lookup_join(full, replica_counts, "block", "inner")
    build_side = build_side.withColumn(
        "copy", F.expr("explode(sequence(0L, copies - 1))")
    )
    probe_side = lookup_join(
        lookup_join(requests, replica_counts, "block"),
        full.drop("block"),
        "node",
        "inner",
    )
    probe_side = probe_side.withColumn("copy", F.pmod(F.xxhash64("node"), "copies"))
    rows = (
        build_side.unionByName(probe_side, allowMissingColumns=True)
        .select(F.xxhash64("block", "copy").alias("block"), "node", "partners", "text")
        .repartitionByRange("block")
        .sortWithinPartitions("block", F.col("partners").isNotNull())
    )

    def iter_rows(batches: Batches) -> Iterator[tuple]:
        for chunk, sets in _with_shingle_sets(batches, minhash):
            partners = chunk["partners"].to_numpy(zero_copy_only=False)
            blocks = chunk["block"].to_pylist()
            nodes = chunk["node"].to_pylist()
            yield from zip(blocks, nodes, partners, sets.lists(), strict=True)

    def verify_blocks(batches: Batches) -> Batches:
        blocks = groupby(iter_rows(batches), itemgetter(0))
        links = (
            link for _, block in blocks for link in _spanning_links(block, minhash)
        )
        while link_batch := list(islice(links, 10_000)):
            yield pa.record_batch(
                list(zip(*link_batch, strict=True)), ["node", "partner"]
            )

    return map_batches(rows, verify_blocks, "node long, partner long")


def _with_shingle_sets(
    batches: Batches, minhash: MinHash
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    for chunk in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        yield chunk, build_shingle_sets(
            chunk["text"].cast(pa.string()), minhash.shingle_words
        )[0]


def _spanning_links(
    rows: Iterable[tuple], minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Buffer a block's build-side rows, which must come first, then stream its probes against them."""
    build_sets, block = {}, None
    for _, node, partners, shingles in rows:
        if partners is None:
            build_sets[node] = shingles
        else:
            block = block or _Block(build_sets, minhash)
            yield from (
                (node, partner) for partner in block.link(shingles, partners.tolist())
            )


class _Block:
    """A block's build-side shingle sets, with a union-find of the nodes connected by probes."""

    def __init__(self, sets: dict[int, np.ndarray], minhash: MinHash):
        self._minhash = minhash
        self._shingles, codes = np.unique(
            np.concatenate(list(sets.values())), return_inverse=True
        )
        encoded_sets = RaggedArray(
            codes, sizes_to_offsets([len(values) for values in sets.values()])
        )
        self._codes = dict(zip(sets, encoded_sets.lists(), strict=True))
        self._parent = {node: node for node in sets}

    def link(self, shingles: np.ndarray, partners: list[int]) -> Iterator[int]:
        """Yield one similar partner from each component that has one, and merge those components."""
        indices = np.searchsorted(self._shingles, shingles) % len(self._shingles)
        in_probe = np.zeros(len(self._shingles), bool)
        in_probe[indices[self._shingles[indices] == shingles]] = True
        probe_root = None
        for partner in partners:
            root = self._root(partner)
            if root == probe_root:
                continue
            codes = self._codes[partner]
            overlap = np.count_nonzero(in_probe[codes])
            if self._minhash.is_similar(overlap, len(shingles) + len(codes) - overlap):
                probe_root = root if probe_root is None else probe_root
                self._parent[root] = probe_root
                yield partner

    def _root(self, node: int) -> int:
        parent = self._parent
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node
