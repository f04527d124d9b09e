"""Connected components for similarity graphs in which most edges are redundant."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.tasks import Batches, map_batches
from quayside.operators.graph import find_connected_components

LINKS_PER_BATCH = 250_000


def contracted_component_roots(
    stored_edges: DataFrame, batch_size: int = LINKS_PER_BATCH
) -> DataFrame:
    """Run ``find_connected_components`` on bigint edges after contracting them within each task.

    Replacing any subset of edges with star graphs that have the same components preserves the full
    graph's components (Lattanzi et al., "Filtering", 2011) and greatly reduces the distributed work.
    """

    def contract_partition(batches: Batches) -> Batches:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += len(batch)
            if edge_count >= batch_size:
                yield _to_star_edges(pa.concat_batches(buffer))
                buffer, edge_count = [], 0
        if buffer:
            yield _to_star_edges(pa.concat_batches(buffer))

    coalesced = stored_edges.coalesce(
        max(math.ceil(stored_edges.count() / batch_size), 1)
    )
    return find_connected_components(
        map_batches(coalesced, contract_partition, "node long, root long")
    )


def merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge components along ``edges`` (2 x N) and return each node's smallest connected node."""
    roots, edges = roots.copy(), roots[edges]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    roots = merge_components(np.arange(len(nodes)), endpoints.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
