"""Build a trie of shared conversation prefixes and count the words that prefix sharing saves.

Training on a trie, or serving with a prefix cache, computes each shared turn once. Each turn is
hashed to a 128-bit id and each conversation is encoded as a *path* of ids, to avoid shuffling text.
Paths are range-partitioned into *shards* of bounded size, splitting runs of identical paths if
needed, and each shard builds a local trie. Only nodes on a shard's first and last paths can span
adjacent shards, and these few boundary nodes are merged afterwards.
"""

from __future__ import annotations

import hashlib
import math
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import broadcast_if_small, store
from quayside.llm.mixing import word_count
from quayside.llm.tasks import Batches, map_batches, ship_library
from quayside.llm.trie_matrix import NODE_SCHEMA, TURN_ID_BYTES, build_shard_nodes
from quayside.operators.joins import lookup_join
from quayside.sources.files import StoragePath
from quayside.sources.scratch import temporary_folder

# A task needs a few hundred bytes of memory per turn in its shard.
SHARD_TURNS = 1 << 19
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
) -> DataFrame:
    """Return one row per distinct prefix in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node's members are the conversations that start with its prefix; the root contains them all.
    Each ``conv_id`` in ``conversations`` is counted even if it has no turns. The output columns are:

    - ``conv_id`` (the minimum member id) and ``depth``: together identify the node and its last turn;
    - ``parent_conv_id``: the parent's ``conv_id``, or null for the root;
    - ``n_convs``, ``n_children`` and ``n_leaves``: counts of members, children and subtree leaves;
    - ``saved_tokens``: the sum of ``n_words * (n_convs - 1)`` over the subtree;
    - ``ends_sha256``: the hash of the ascending, comma-separated ids of members that end here;
    - ``n_words``: the number of words in the last turn's text, split on ASCII whitespace.

    A null ``turn`` sorts first, and ties are broken by role, then text. Null roles and texts are
    treated as empty, and texts are compared in full regardless of length. Duplicate rows count as
    separate turns, and rows with a null ``conv_id`` are ignored. Other columns are not read, and
    empty input returns no rows. Each conversation is held in a single row, at 20 bytes per turn.
    ``shard_turns`` does not affect the result.
    """
    ship_library(turns.sparkSession)

    def build_trie(shard: pa.Table) -> pa.Table:
        return build_shard_nodes(shard, most_cells=2 * shard_turns)

    with temporary_folder(turns.sparkSession) as work:
        paths = store(_conversation_paths(turns, conversations, work), work)
        unsharded = paths.withColumn("shard", F.array().cast("array<int>"))
        shards = _range_shards(unsharded, shard_turns, work).groupBy("shard")
        shard_nodes = store(shards.applyInArrow(build_trie, NODE_SCHEMA), work)
        boundary_nodes = store(
            _merge_boundary_nodes(shard_nodes.filter("key IS NOT NULL")), work
        )
        local_nodes = shard_nodes.filter("key IS NULL").withColumn(
            "ends_sha256", F.sha2("ends", 256)
        )
        parents = boundary_nodes.selectExpr(
            "key AS parent_key", "conv_id AS least_of_parent"
        )
        nodes = local_nodes.select(boundary_nodes.columns).union(boundary_nodes)
        return store(
            lookup_join(nodes, broadcast_if_small(parents), "parent_key").selectExpr(
                "conv_id",
                "depth",
                "coalesce(least_of_parent, parent_conv_id) AS parent_conv_id",
                *_SUM_COLUMNS,
                "ends_sha256",
                "n_words",
            )
        )


def _conversation_paths(
    turns: DataFrame, conversations: DataFrame | None, work: StoragePath
) -> DataFrame:
    """Return the concatenated turn ids (``path``) and word counts (``words``) per ``conv_id``."""
    turns = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    # Shuffle text only for conversations that need it as a tiebreaker.
    ties = turns.groupBy("conv_id", "turn").count().filter("count > 1")
    convs_with_ties = store(
        ties.selectExpr("conv_id", "true AS has_tie").distinct(), work
    )
    turn_id_sql = f"left(sha2(octet_length(role) || ':' || role || text, 256), {2 * TURN_ID_BYTES})"
    entry = F.struct(
        "turn",
        F.expr("if(has_tie, struct(role, text), NULL) AS tie"),
        F.expr(f"{turn_id_sql} AS id"),
        word_count("text").cast("int").alias("words"),
    )
    entries = turns.join(broadcast_if_small(convs_with_ties), "conv_id", "left")
    entries = entries.select("conv_id", entry.alias("entry"))
    if conversations is not None:
        entries = entries.union(conversations.selectExpr("bigint(conv_id)", "NULL"))
    return (
        entries.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .selectExpr(
            "conv_id", "unhex(array_join(entries.id, '')) AS path", "entries.words"
        )
    )


def _range_shards(paths: DataFrame, shard_turns: int, work: StoragePath) -> DataFrame:
    """Range-partition the paths and append each row's partition id to its ``shard``.

    Spark balances ranges by row count, so shards with many long conversations are split recursively.
    """
    size = F.sum(F.size("words") + 1)
    total_size = paths.agg(size).first()[0] or 0
    n_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = paths.repartitionByRange(
        max(math.ceil(2 * total_size / shard_turns), n_partitions), "path", "conv_id"
    )
    sharded = store(
        partitioned.withColumn(
            "shard", F.array_append("shard", F.spark_partition_id())
        ),
        work,
    )
    shard_sizes = sharded.groupBy("shard").agg(
        size.alias("size"), F.count("*").alias("count")
    )
    oversized = shard_sizes.filter((F.col("size") > shard_turns) & (F.col("count") > 1))
    if oversized.isEmpty():
        return sharded
    resharded = _range_shards(
        sharded.join(oversized, "shard", "left_semi"), shard_turns, work
    )
    return sharded.join(oversized, "shard", "left_anti").unionByName(resharded)


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the per-shard partial aggregates of boundary nodes into one row per ``key``.

    A shard's nodes that also occur in an earlier shard form a single path. Each one's first member
    is already counted, so its words are saved once more and its parent must not count it as a new
    child. Nodes that continue into a later shard also form a path, and a leaf at its end is counted
    in the later shard.
    """
    flagged = partial_nodes.drop("ends").selectExpr(
        "*",
        "shard > min(shard) OVER (PARTITION BY key) AS was_begun",
        "shard < max(shard) OVER (PARTITION BY key) AS goes_on",
    )
    bottom_up_window = "OVER (PARTITION BY shard ORDER BY depth DESC)"
    extra_savings = f"sum(if(was_begun, n_words, 0)) {bottom_up_window}"
    overcounted_children = (
        f"int(max(if(was_begun, depth, 0)) {bottom_up_window} > depth)"
    )
    overcounted_leaves = f"count_if(goes_on AND n_children = 0) {bottom_up_window}"
    corrected = flagged.withColumns(
        {
            "saved_tokens": F.expr(f"saved_tokens + if(was_begun, {extra_savings}, 0)"),
            "n_children": F.expr(
                f"n_children - if(was_begun, {overcounted_children}, 0)"
            ),
            "n_leaves": F.expr(f"n_leaves - if(goes_on, {overcounted_leaves}, 0)"),
        }
    )
    nodes = corrected.groupBy("key", "parent_key", "depth", "n_words").agg(
        *[F.min(name).alias(name) for name in ("conv_id", "parent_conv_id")],
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
    )
    ends = partial_nodes.filter("ends != ''").select("key", "shard", "ends")
    sorted_ends = (
        ends.repartition("key").sortWithinPartitions("key", "shard").drop("shard")
    )
    digests = map_batches(
        sorted_ends, _digest_boundary_nodes, "key binary, ends_sha256 string"
    )
    return nodes.join(digests, "key", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _digest_boundary_nodes(batches: Batches) -> Batches:
    """Hash each node's ``ends`` ids incrementally in shard order, as SHA-256 is order-dependent."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, shard_rows in groupby(rows, itemgetter("key")):
        digest = hashlib.sha256()
        for index, shard_row in enumerate(shard_rows):
            digest.update((b"," if index else b"") + shard_row["ends"].encode())
        yield pa.record_batch({"key": [key], "ends_sha256": [digest.hexdigest()]})
