"""Tests comparing WordPiece counts with a greedy reference and the ``tokenizers`` library."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from quayside.llm.queries import word_piece_counts
from quayside.llm.wordpiece import PieceAutomaton, read_vocabulary, with_token_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=5)
)
WORDS = st.lists(st.text("abc", max_size=14), max_size=20)


def count_greedy_pieces(vocabulary, word):
    n_pieces = start = 0
    while start < len(word):
        prefix = "##" if start else ""
        match_ends = [
            n
            for n in range(start + 1, len(word) + 1)
            if prefix + word[start:n] in vocabulary
        ]
        if not match_ends:
            return None
        n_pieces, start = n_pieces + 1, max(match_ends)
    return n_pieces


@settings(max_examples=400, deadline=None, database=None)
@given(st.sets(PIECES, max_size=30), WORDS, st.booleans())
def test_automaton_counts_match_greedy_reference(vocabulary, words, has_all_letters):
    vocabulary |= {"a", "b", "c", "##a", "##b", "##c"} if has_all_letters else set()
    automaton = PieceAutomaton(vocabulary)
    assert [automaton.count(w) for w in words] == [
        count_greedy_pieces(vocabulary, w) for w in words
    ]


def test_failed_long_match_emits_multiple_pieces():
    automaton = PieceAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [automaton.count(word) for word in ("abcdz", "abcdx", "abcd", "abc")] == [
        4,
        1,
        None,
        3,
    ]


def test_counts_match_wordpiece_tokenizer(spark, tmp_path, tokenizer_dir):
    vocabulary = read_vocabulary(str(tokenizer_dir / "piece_bpe_32k.model"))
    piece_to_id = {piece: i for i, piece in enumerate(["[UNK]", *vocabulary])}
    tokenizer = Tokenizer(
        models.WordPiece(piece_to_id, unk_token="[UNK]", max_input_chars_per_word=1000)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    rng = random.Random(0)
    texts = [
        generate_text(rng, 80) for generate_text in (prose, junk) for _ in range(30)
    ]
    texts += ["«Don't» pay $3.50\u00a0— 工房\U0001fae8x", ""]

    expected = [
        (doc_id, len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0))
        for doc_id, encoded in enumerate(tokenizer.encode_batch(texts))
    ]
    corpus_dir = write_corpus(
        tmp_path, [(doc_id, text, "s") for doc_id, text in enumerate(texts)]
    )
    assert collect_sorted_rows(word_piece_counts(spark, corpus_dir)) == expected
    assert any(n_unknown for *_, n_unknown in expected)


def test_edge_case_rows_are_counted_independently(spark, tmp_path):
    pieces = ["x", "##x", "##xxx", "one", "w", *[f"##{digit}" for digit in range(10)]]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces))
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    counts_df = with_token_counts(docs_df, vocabulary)
    assert counts_df.columns == [*docs_df.columns, "n_unknown"]

    long_doc_token_count = len(EDGE_CASE_ROWS[5][1].replace(" ", ""))
    assert Counter(
        collect_sorted_rows(counts_df, "doc_id", "n_words", "n_tokens", "n_unknown")
    ) == Counter(
        [(1, 0, 0, 0), (2, 0, 0, 0), (3, 0, 0, 0), (4, 1, 1, 0), (5, 5, 5, 5)]
        + [
            (6, 150_000, long_doc_token_count, 0),
            (7, 1, 1 + 9999 + 2, 0),
            (8, 6, 6, 6),
            (8, 6, 6, 6),
        ]
        + [(9, 2, 2, 2), (9, 3, 3, 2), (None, 5, 5, 5), (None, 0, 0, 0)]
    )
    assert with_token_counts(documents(spark, []), vocabulary).isEmpty()


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    invalid_utf8_df = spark.sql("SELECT string(X'6120FF') AS text")
    assert collect_sorted_rows(
        with_token_counts(invalid_utf8_df, ["a"]).drop("text")
    ) == [(2, 2, 1)]
