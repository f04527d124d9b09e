"""Count WordPiece tokens in a single pass over each word, without materialising them.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021): a vocabulary trie with a
failure link on every node. The paper stores the list of failure pops for each link; this
implementation stores only their count.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from quayside.llm.memo import WordCache
from quayside.llm.tasks import SLICE_BYTES, with_text_fields
from quayside.llm.words import DictionaryEncodedWords

CONTINUATION_PREFIX = "##"
_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1
# Treat each punctuation mark or ASCII symbol as a separate word, as BERT does.
_WORD_PATTERN = regex.compile(r"[^\s\p{P}!-/:-@\[-`{-~]+|\S")


def read_vocabulary(path: str) -> list[str]:
    """Load pieces in ``##`` format from a text file (one per line) or SentencePiece ``.model``."""
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    reserved_checks = model.is_control, model.is_unknown, model.is_byte
    ids = (
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in reserved_checks)
    )
    pieces = map(model.id_to_piece, ids)
    return [
        p[1:] if p[0] == "▁" else CONTINUATION_PREFIX + p
        for p in pieces
        if p.strip("▁")
    ]


class PieceAutomaton:
    """Counts the pieces in a word under greedy longest-match-first tokenization."""

    def __init__(self, vocabulary: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure = [_NOWHERE] * len(self._children)
        self._popped = [0] * len(self._children)
        # Failure links point to shallower nodes, so BFS resolves each target before it is needed.
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for char, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _INSIDE_WORD, 1
                else:
                    self._inherit_link(node, parent, char)

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a word, or None if greedy tokenization fails."""
        children = self._children
        failure_links = self._failure
        pop_counts = self._popped
        node, n_pieces = _WORD_START, 0
        for char in word:
            while char not in children[node]:
                node, n_pieces = failure_links[node], n_pieces + pop_counts[node]
                if node == _NOWHERE:
                    return None
            node = children[node][char]
        while node > _INSIDE_WORD:
            node, n_pieces = failure_links[node], n_pieces + pop_counts[node]
        return None if node == _NOWHERE else n_pieces

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for char in piece[len(CONTINUATION_PREFIX) :] if is_continuation else piece:
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _inherit_link(self, node: int, parent: int, char: str) -> None:
        fallback = self._failure[parent]
        pop_count = self._popped[parent]
        while fallback != _NOWHERE and char not in self._children[fallback]:
            fallback, pop_count = (
                self._failure[fallback],
                pop_count + self._popped[fallback],
            )
        if fallback != _NOWHERE:
            self._failure[node], self._popped[node] = (
                self._children[fallback][char],
                pop_count,
            )


def with_token_counts(
    docs: DataFrame, vocabulary: Iterable[str], text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_words``, ``n_tokens`` and ``n_unknown``, computed over the full text.

    Text is split on whitespace, with each punctuation mark counted as a word. Matching is
    case-sensitive. A word that cannot be tokenized counts as one unknown token, and there is no
    maximum word length. Null or empty text gets zero counts. All rows and other columns are
    preserved, including duplicate rows and rows without an ID. Empty input is supported.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        frozenset(vocabulary)
    )

    def count_tokens(texts: pa.StringArray) -> list:
        chunks = DictionaryEncodedWords.of(texts)
        counts = (
            _get_chunk_counter(broadcast_vocabulary.value)(chunks.vocabulary)
            .flatten()
            .to_numpy()
            .reshape(-1, 3)
        )
        return [chunks.codes.sum(column[chunks.codes.values]) for column in counts.T]

    fields = "n_words long, n_tokens long, n_unknown long"
    return with_text_fields(docs, text_col, count_tokens, fields, 2 * SLICE_BYTES)


@lru_cache(maxsize=1)
def _get_chunk_counter(vocabulary: frozenset[str]) -> WordCache:
    """Return a cached counter of words, tokens and unknown words per chunk.

    Chunks are delimited by ASCII whitespace. The counter is built once per Python worker.
    """
    automaton = PieceAutomaton(vocabulary)

    def count_chunk_tokens(chunks: list[str]) -> pa.Array:
        counts = []
        for chunk in chunks:
            piece_counts = list(
                map(
                    automaton.count,
                    [chunk] if chunk.isalpha() else _WORD_PATTERN.findall(chunk),
                )
            )
            n_unknown = piece_counts.count(None)
            counts += (
                len(piece_counts),
                sum(filter(None, piece_counts)) + n_unknown,
                n_unknown,
            )
        return pa.FixedSizeListArray.from_arrays(np.array(counts, np.int32), 3)

    return WordCache(count_chunk_tokens, max_bytes=12 << 20)
