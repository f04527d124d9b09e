"""Build the prefix trie for one shard of conversations from matrices of turn ids.

Each matrix has one row per depth and one zero-padded column per conversation. After sorting the
columns lexicographically, a node's members are contiguous, and a new node starts wherever a column
differs from the previous one at that depth or a shallower one. A single ``reduceat`` over the
flattened matrix then aggregates the nodes at all depths.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.words import RaggedArray, sizes_to_offsets, utf8_bytes

TURN_ID_BYTES = 16
NODE_SCHEMA = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long,
    n_leaves long, saved_tokens long, n_words long, ends string, key binary, parent_key binary,
    shard array<int>"""

# ``lexsort`` allocates a few kilobytes per matrix row.
_MAX_MATRIX_ROWS = 4096


class _Conversations(NamedTuple):
    """Conversations sorted by id. ``edges`` is 1 or 2 for a shard's first or last path, else 0."""

    ids: np.ndarray
    turns: RaggedArray
    words: np.ndarray
    edges: np.ndarray


def build_shard_nodes(shard: pa.Table, most_cells: int) -> pa.Table:
    """Build shard-local trie nodes from rows of ``conv_id``, ``path`` and ``words``.

    Only nodes on the shard's first or last path can have members in other shards. These get a
    ``key`` that is consistent across shards. ``ends`` lists the conversations that end at a node.
    """
    shard = shard.sort_by("conv_id")
    paths = shard["path"].cast(pa.binary()).combine_chunks()
    content = utf8_bytes(paths)
    n_turns = len(content.values) // TURN_ID_BYTES
    buffers = [None, pa.py_buffer(content.values)]
    turn_ids = pa.Array.from_buffers(pa.binary(TURN_ID_BYTES), n_turns, buffers)
    codes = turn_ids.dictionary_encode().indices.to_numpy() + 1
    min_path, max_path = pc.min_max(paths).as_py().values()
    boundary_flags = np.zeros(len(shard), np.int8)
    boundary_flags[[paths.index(min_path).as_py(), paths.index(max_path).as_py()]] = (
        1,
        2,
    )
    conversations = _Conversations(
        shard["conv_id"].to_numpy(),
        RaggedArray(codes, content.bounds // TURN_ID_BYTES),
        pc.list_flatten(shard["words"]).to_numpy().astype(np.int64),
        boundary_flags,
    )

    nodes = _build_trie_nodes(conversations, most_cells)
    keys = _prefix_keys(min_path)
    key_offsets = np.array([0, 0, len(keys)])
    keys = pa.array(keys + _prefix_keys(max_path))
    depths = nodes["depth"].to_numpy()
    for flag_col, key_col, depth in (
        ("edge", "key", depths),
        ("parent_edge", "parent_key", depths - 1),
    ):
        boundary_flags = nodes[flag_col].to_numpy()
        node_keys = keys.take(
            pa.array(
                key_offsets[boundary_flags] + depth,
                mask=(boundary_flags == 0) | (depth < 0),
            )
        )
        nodes = nodes.drop_columns(flag_col).append_column(key_col, node_keys)
    return nodes.append_column("shard", pa.repeat(shard["shard"][0], len(nodes)))


def _prefix_keys(path: bytes) -> list[bytes]:
    hasher = hashlib.blake2b(digest_size=TURN_ID_BYTES)
    keys = []
    for start in range(0, len(path) + 1, TURN_ID_BYTES):
        keys.append(hasher.digest())
        hasher.update(path[start : start + TURN_ID_BYTES])
    return keys


def _build_trie_nodes(conversations: _Conversations, most_cells: int) -> pa.Table:
    """Sort the depth bands top-down, then aggregate their nodes bottom-up."""
    members = np.arange(len(conversations.ids))
    bands = [_DepthBand(conversations, members, np.zeros_like(members), 0, most_cells)]
    while next_band := bands[-1].next_band(most_cells):
        bands.append(next_band)
    roots, tables = None, []
    while bands:
        roots, descendants = bands.pop().nodes(below=roots)
        tables.append(descendants)
    return pa.concat_tables([roots, *tables])


class _DepthBand:
    """A range of trie depths that fits in one matrix, for the conversations that reach it.

    Banding avoids padding every conversation to the length of the longest one. The first matrix
    row holds the id of each conversation's root node within the band.
    """

    def __init__(
        self,
        conversations: _Conversations,
        members: np.ndarray,
        root_ids: np.ndarray,
        depth: int,
        most_cells: int,
    ):
        self._all = conversations
        self._members = members
        self._depth = depth
        bounds = conversations.turns.bounds
        self._lengths = bounds[members + 1] - bounds[members] - depth
        self._height = min(
            self._lengths.max(), max(most_cells // len(members), 1), _MAX_MATRIX_ROWS
        )
        self._lines = np.arange(self._height + 1)[:, None]

        matrix = self._padded(conversations.turns.values)
        matrix[0] = root_ids
        order = np.lexsort(matrix[::-1])
        matrix = matrix[:, order]
        self._members, self._lengths = members[order], self._lengths[order]
        self._starts = np.ones(matrix.shape, bool)
        self._starts[:, 1:] = np.logical_or.accumulate(matrix[:, 1:] != matrix[:, :-1])

    def next_band(self, most_cells: int) -> _DepthBand | None:
        has_more_turns = self._lengths > self._height
        if not has_more_turns.any():
            return None
        root_ids = np.cumsum(self._starts[-1])[has_more_turns]
        depth = self._depth + self._height
        return _DepthBand(
            self._all, self._members[has_more_turns], root_ids, depth, most_cells
        )

    def nodes(self, below: pa.Table | None) -> tuple[pa.Table, pa.Table]:
        """Return the band's roots and their descendants. ``below`` holds the next band's roots."""
        is_start, width = self._starts, len(self._members)
        node_starts = np.flatnonzero(is_start)
        is_turn = self._lines <= self._lengths

        def reduce_by_node(ufunc: np.ufunc, cells: np.ndarray) -> np.ndarray:
            flat = np.broadcast_to(cells, is_start.shape).ravel()
            return ufunc.reduceat(flat, node_starts, dtype=np.int64)

        def sum_by_subtree(cells: np.ndarray) -> np.ndarray:
            return reduce_by_node(np.add, cells[::-1].cumsum(axis=0)[::-1])

        # A node's words count as saved for every member after the first.
        words = self._padded(self._all.words)
        saved = words * ~is_start
        children = np.zeros_like(words)
        leaves = np.zeros_like(words)
        children[:-1] = (is_start & is_turn)[1:]
        if below:
            last_row_starts = np.flatnonzero(is_start[-1])
            parents = last_row_starts[
                np.maximum.reduceat(self._lengths, last_row_starts) > self._height
            ]
            children[-1, parents] = below["n_children"].to_numpy()
            leaves[-1, parents] = below["n_leaves"].to_numpy()
            saved[-1, parents] = below["saved_tokens"].to_numpy()
        n_children = reduce_by_node(np.add, children)
        is_node = is_turn.flat[node_starts]
        leaves.flat[node_starts] += is_node & (n_children == 0)

        ids = self._all.ids[self._members]
        boundary_flags = self._all.edges[self._members]
        min_ids = reduce_by_node(np.minimum, ids)
        boundary_flags = reduce_by_node(np.maximum, boundary_flags)
        parent_indices = (
            np.searchsorted(node_starts, node_starts - width, side="right") - 1
        )
        is_terminal = self._lines == self._lengths
        terminal_ids = pa.array(np.broadcast_to(ids, is_start.shape)[is_terminal]).cast(
            pa.string()
        )
        ends = pa.ListArray.from_arrays(
            sizes_to_offsets(reduce_by_node(np.add, is_terminal)), terminal_ids
        )
        columns = {
            "conv_id": min_ids,
            "depth": node_starts // width + self._depth,
            "parent_conv_id": pa.array(
                min_ids[parent_indices], mask=parent_indices < 0
            ),
            "n_convs": np.diff(node_starts, append=is_start.size),
            "n_children": n_children,
            "n_leaves": sum_by_subtree(leaves),
            "saved_tokens": sum_by_subtree(saved),
            "n_words": words.flat[node_starts],
            "ends": pc.binary_join(ends, ","),
            "edge": boundary_flags,
            "parent_edge": boundary_flags[parent_indices],
        }
        nodes = pa.table(columns).filter(is_node)
        n_roots = np.count_nonzero(is_start[0])
        return nodes[:n_roots], nodes[n_roots:]

    def _padded(self, values: np.ndarray) -> np.ndarray:
        """Arrange per-turn values in a zero-padded matrix, leaving the first row as zeros."""
        is_turn = (self._lines > 0) & (self._lines <= self._lengths)
        turn_indices = (
            self._all.turns.bounds[self._members] + self._depth - 1 + self._lines
        )
        matrix = np.zeros(is_turn.shape, values.dtype)
        matrix[is_turn] = values[turn_indices[is_turn]]
        return matrix
