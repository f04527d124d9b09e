"""Exact prefix filtering for large groups of overlapping but non-matching texts, such as templates.

With shingles sorted by ascending frequency, the first shingle that two similar sets share lies in a
short prefix of both, and in an even shorter prefix of the smaller set (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). A document therefore only needs comparing
with those that share a rare value, rather than with every document built from the same template.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import store
from quayside.llm.tasks import Batches, map_batches, text_slices
from quayside.llm.words import mix64, build_shingle_sets
from quayside.operators.joins import lookup_join
from quayside.sources.files import StoragePath

# Number of comparisons for a bucket member, given that every pair must include a probe.
COMPARISON_COUNT_SQL = "if(is_probe, n_members - 1, n_probes)"


class PrefixBuckets(NamedTuple):
    """The nodes selected for prefix filtering (``sparse``) and their prefix buckets (``cells``).

    Any two similar sparse nodes share a bucket in which at least one of them is a probe.
    ``cells`` has the columns ``bucket``, ``node``, ``is_probe``, ``n_members`` and ``n_probes``.
    """

    sparse: DataFrame
    cells: DataFrame


def build_prefix_buckets(
    nodes: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    shuffle_cost: int,
    work: StoragePath,
) -> PrefixBuckets:
    """Assign nodes to prefix buckets where doing so lowers their comparison cost.

    ``nodes`` has one row per ``node`` with its unfiltered comparison count, ``n_rivals``, and
    ``texts`` has each node's ``text``. Shuffling a node to a bucket counts as ``shuffle_cost``
    comparisons. Nodes that would not benefit are not sparse, and the caller must handle their pairs.
    """
    nodes = store(nodes, work)
    node_texts = texts.select("node", "text").join(nodes, "node", "left_semi")
    schema = "shingle long, nodes array<long>, mark long"
    postings = store(
        map_batches(node_texts, partial(_shingle_postings, shingle_words), schema), work
    )
    prefixes = store(_prefixes(postings, threshold), work)

    cost = F.sum(F.expr(COMPARISON_COUNT_SQL) + shuffle_cost).alias("cost")
    node_costs = nodes.join(
        _filter_comparable_buckets(prefixes).groupBy("node").agg(cost), "node", "left"
    )
    sparse_nodes = store(
        node_costs.filter("coalesce(cost, 0) < n_rivals").select("node"), work
    )
    return PrefixBuckets(
        sparse_nodes,
        _filter_comparable_buckets(prefixes.join(sparse_nodes, "node", "left_semi")),
    )


def _shingle_postings(shingle_words: int, batches: Batches) -> Batches:
    """Yield each shingle's posting list and the XOR of its node hashes, per chunk of texts."""
    for chunk in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        sets, _ = build_shingle_sets(chunk["text"].cast(pa.string()), shingle_words)
        order = np.argsort(sets.values)
        nodes = np.repeat(chunk["node"].to_numpy(), sets.sizes)[order]
        shingles, offsets = np.unique(sets.values[order], return_index=True)
        fingerprints = np.bitwise_xor.reduceat(mix64(~nodes.view(np.uint64)), offsets)
        postings = pa.ListArray.from_arrays(np.append(offsets, len(nodes)), nodes)
        columns = [shingles.view(np.int64), postings, fingerprints.view(np.int64)]
        yield pa.record_batch(columns, ["shingle", "nodes", "mark"])


def _prefixes(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each node's prefix: the buckets from which enough shingles remain to reach a match.

    A node is a probe where enough remain to match a set of equal or greater size. Shingles with the
    same posting list, such as those around one template value, sort together and form one bucket.
    """
    shingle_buckets = postings.groupBy("shingle").agg(
        F.sum(F.size("nodes")).alias("holders"), F.bit_xor("mark").alias("bucket")
    )
    shingle_counts = (
        lookup_join(
            postings.drop("mark"), shingle_buckets.filter("holders > 1"), "shingle"
        )
        .selectExpr("explode(nodes) AS node", "holders", "bucket")
        .groupBy("node", "holders", "bucket")
        .count()
    )
    suffix_sizes = shingle_counts.selectExpr(
        "bucket",
        "node",
        "sum(count) OVER (PARTITION BY node) AS size",
        "sum(count) OVER (PARTITION BY node ORDER BY holders DESC NULLS LAST, bucket) AS rest",
    )
    numerator, denominator = threshold.as_integer_ratio()
    return suffix_sizes.filter(
        f"bucket IS NOT NULL AND rest * {denominator} >= size * {numerator}"
    ).selectExpr(
        "bucket",
        "node",
        f"rest * {denominator} >= (2 * size - rest) * {numerator} AS is_probe",
    )


def _filter_comparable_buckets(prefixes: DataFrame) -> DataFrame:
    sizes = prefixes.groupBy("bucket").agg(
        F.count("*").alias("n_members"), F.count_if("is_probe").alias("n_probes")
    )
    return lookup_join(
        prefixes, sizes.filter("n_members > 1 AND n_probes > 0"), "bucket", "inner"
    )
