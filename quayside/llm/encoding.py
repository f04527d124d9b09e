"""Encode texts as token ids with the ``tokenizers`` library, caching repeated pieces.

A byte-level tokenizer pre-tokenizes text with a fixed regex and never merges across those splits.
Texts can therefore be split at any guaranteed regex boundary, and each distinct piece encoded once.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from quayside.llm.memo import WordCache
from quayside.llm.words import RaggedArray, sizes_to_offsets, utf8_bytes

_PIECES_PER_CALL = 4096


def _build_split_table() -> np.ndarray:
    """Build a table of bit flags per byte pair: 1 = split before the pair, 2 = split within it."""
    byte = np.arange(256)
    is_letter = (byte | 0x20 >= ord("a")) & (byte | 0x20 <= ord("z"))
    is_space = np.isin(byte, list(b" \t\n\r"))
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    is_visible = (byte > 0x20) & ~np.isin(byte, [0xC2, 0xE1, 0xE2, 0xE3])
    ends_whitespace = np.outer(is_space, is_visible)
    is_standalone = ends_whitespace & (byte != 0x20)[:, None]
    ends_word = np.outer(is_letter, (byte < 0x80) & ~is_letter)
    return (ends_whitespace + 2 * (is_standalone | ends_word)).astype(np.uint8).ravel()


_SPLIT_TABLE = _build_split_table()


class Encoder:
    """Encodes texts without truncation. Special tokens are read as plain text and never added."""

    def __init__(self, definition: str):
        # Each task has one core, so leave parallelism to Spark.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = (
            WordCache(self._encode_each) if self._splits_predictably() else None
        )

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.StringArray) -> RaggedArray:
        if self._memo is None:
            ids = self._encode_each(texts.to_pylist())
            return RaggedArray(ids.values.to_numpy(), ids.offsets.to_numpy())
        utf8 = utf8_bytes(texts)
        split_flags = _SPLIT_TABLE[
            utf8.values[:-1].astype(np.uint16) << 8 | utf8.values[1:]
        ]
        is_start = np.zeros(len(utf8.values) + 1, bool)
        is_start[utf8.bounds] = True
        # Ignore byte pairs that span two texts, so each text is split independently of the next.
        split_flags[is_start[1:-1]] = 0
        is_start[: len(split_flags)] |= split_flags & 1 > 0
        is_start[1:-1] |= split_flags > 1
        starts = np.flatnonzero(is_start).astype(np.int32)
        buffers = pa.py_buffer(starts), pa.py_buffer(utf8.values)
        pieces = pa.StringArray.from_buffers(
            len(starts) - 1, *buffers
        ).dictionary_encode()
        codes = RaggedArray(
            pieces.indices.to_numpy(), np.searchsorted(starts, utf8.bounds)
        )
        return codes.expand(self._memo(pieces.dictionary))

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        ids = []
        for start in range(0, len(texts), _PIECES_PER_CALL):
            batch = texts[start : start + _PIECES_PER_CALL]
            encoded = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            ids += [encoding.ids for encoding in encoded]
        values = np.fromiter(chain.from_iterable(ids), np.uint32)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, ids))).astype(np.int32), values
        )

    def _splits_predictably(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and not getattr(self._tokenizer.model, "dropout", None)
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one cached encoder per Python worker, so its tasks reuse already encoded pieces."""
    return Encoder(definition)
