"""Document-level features that separate prose from noise in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.words import DictionaryEncodedWords, hash_shingles, utf8_bytes

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t\r\v\f",
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "brackets_and_quotes": "()[]{}<>\"'",
    "symbols": "#$%&*+-/=@\\^_`|~",
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "mean_word_length",
    "short_words",
    "long_words",
    "plain_words",
    "shouted_words",
    "words_without_letters",
    "words_repeated_at_once",
    "distinct_words",
    "most_frequent_word",
    "distinct_word_triples",
    "most_frequent_triple",
)


def text_features(texts: pa.StringArray) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Most are byte or word ratios (0 if empty)."""
    return np.column_stack(
        [*_byte_shares(texts), *_word_features(DictionaryEncodedWords.of(texts))]
    )


def _byte_shares(texts: pa.StringArray) -> list[np.ndarray]:
    text_bytes = utf8_bytes(texts)
    counts = np.array(
        [np.bincount(values, minlength=256) for values in text_bytes.lists()]
    )
    sizes = np.maximum(text_bytes.sizes, 1)
    return [
        counts[:, list(chars.encode())].sum(axis=1) / sizes
        for chars in _BYTE_CLASSES.values()
    ]


def _word_features(words: DictionaryEncodedWords) -> list[np.ndarray]:
    vocabulary, codes = words.vocabulary, words.codes
    lengths = pc.utf8_length(vocabulary).to_numpy()
    masks = (
        pc.utf8_is_alpha(vocabulary),
        pc.utf8_is_upper(vocabulary),
        pc.invert(pc.match_substring_regex(vocabulary, r"[A-Za-z]|[^\x00-\x7F]")),
    )
    per_word = [
        lengths,
        lengths <= 3,
        lengths >= 15,
        *(np.asarray(mask) for mask in masks),
    ]
    features = [np.log1p(codes.sizes)]
    n_words = np.maximum(codes.sizes, 1)
    features += [codes.sum(values[codes.values]) / n_words for values in per_word]
    repeats_previous = np.zeros(len(codes.values) + 1, bool)
    repeats_previous[1:-1] = codes.values[1:] == codes.values[:-1]
    repeats_previous[codes.bounds] = False
    features.append(codes.sum(repeats_previous) / n_words)
    for terms in (codes, hash_shingles(words.hashes(), 3)):
        distinct, counts = terms.distinct()
        n_terms = np.maximum(terms.sizes, 1)
        features += [
            distinct.sizes / n_terms,
            distinct.reduce(np.maximum, counts - 1) / n_terms,
        ]
    return features
