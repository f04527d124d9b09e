"""Test term counts and source divergence against a Python reference. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.divergence import _share, source_divergence, term_counts
from quayside.llm.queries import source_divergences
from quayside.llm.statements import SOURCE_DIVERGENCES
from quayside.llm.term_sort import TermSpans, count_terms
from quayside.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_matches_query, collect_sorted_rows

STEMS = ["", "a", "abcdefg", "abcdefgh", "abcdefgh" * 9, "é", "工房"]


def extract_terms(text):
    terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower().decode() for term in terms]


def labelled(spark, rows):
    return create_small_df(spark, rows, "lang string, source string, text string")


def reference_term_counts(rows):
    term_freqs, doc_freqs = Counter(), Counter()
    for lang, source, text in rows:
        keys = [(lang or "", source or "", term) for term in extract_terms(text)]
        term_freqs.update(keys)
        doc_freqs.update(set(keys))
    return sorted((*key, term_freqs[key], doc_freqs[key]) for key in term_freqs)


def reference_divergence(rows, least_documents, top_terms):
    source_counts = {(lang or "", source or ""): Counter() for lang, source, _ in rows}
    lang_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, term, count, n_docs in reference_term_counts(rows):
        source_counts[lang, source][term] = count
        lang_counts[lang][term] += count
        doc_freqs[lang][term] += n_docs

    def compute_distribution(lang, counts):
        vocabulary = [
            term
            for term, n_docs in doc_freqs[lang].items()
            if n_docs >= least_documents
        ]
        smoothed_total = sum(counts[term] + 1 for term in vocabulary)
        return {
            term: 1 + 10**9 * (counts[term] + 1) // smoothed_total
            for term in vocabulary
        }

    result = []
    for (lang, source), counts in source_counts.items():
        p, q = compute_distribution(lang, counts), compute_distribution(
            lang, lang_counts[lang]
        )
        pair_scores = {
            other_source: sum(
                (p[t] - prob) ** 2 // prob
                for t, prob in compute_distribution(lang, other_counts).items()
            )
            for (other_lang, other_source), other_counts in source_counts.items()
            if other_lang == lang and other_source != source
        }
        term_scores = {
            t: (p[t] - q[t]) ** 2 // q[t] for t in p if counts[t] and p[t] > q[t]
        }
        for part, scores, limit in (
            ("pair", pair_scores, None),
            ("term", term_scores, top_terms),
        ):
            ranked_items = sorted(
                scores, key=lambda item: (-scores[item], item.encode())
            )[:limit]
            result += [
                (lang, source, part, i, scores[i], rank)
                for rank, i in enumerate(ranked_items, 1)
            ]
    return sorted(result)


def make_mixed_corpus():
    rng = random.Random(0)
    sources = ["web"] * 5 + ["books", "￮", "\U0001f4e6", "", None]
    rows = [(rng.choice("ab"), rng.choice(sources), prose(rng, 80)) for _ in range(300)]
    rows += [("a", "books", f"Thou ART {n}x_é—so {prose(rng, 9)}") for n in range(9)]
    return (
        rows
        + [("a", "digits", "1 2 3"), (None, "only", "same"), ("", "only", "same")] * 2
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(STEMS), st.text("abé", max_size=3)), max_size=120
    )
)
def test_term_span_sort_is_lexicographic_and_stable(parts):
    terms = [term.encode() for term in map("".join, parts) if term]
    order, is_new_term = TermSpans(b"\0".join(terms)).sort()
    assert order.tolist() == sorted(range(len(terms)), key=terms.__getitem__)
    assert [terms[index] for index in order[is_new_term]] == sorted(set(terms))


@settings(deadline=None)
@given(st.lists(st.text("aAzZ@[`{0 \0\x7f\x80É工", max_size=12), max_size=20))
def test_counts_terms_per_group_without_crossing_text_boundaries(texts):
    group_ids = np.arange(len(texts)) // 3
    counts = count_terms(pa.array(["skipped", *texts])[1:], group_ids).to_pylist()
    actual = [
        ("", str(row["group"]), row["term"], row["count"], row["n_docs"])
        for row in counts
    ]
    assert sorted(actual) == reference_term_counts(
        [("", str(n // 3), text) for n, text in enumerate(texts)]
    )


@pytest.mark.parametrize("sorted_bytes", [300, 5000])
def test_term_counts_are_independent_of_batching_and_chunking(
    spark, many_small_tasks, sorted_bytes
):
    rows = make_mixed_corpus()
    counts_df = term_counts(labelled(spark, rows), sorted_bytes=sorted_bytes)
    assert collect_sorted_rows(counts_df) == reference_term_counts(rows)


def test_divergence_query_matches_python_and_sql_references(spark, tmp_path):
    rows = make_mixed_corpus()
    string_type = pa.string()
    data_dir = write_table(
        tmp_path,
        "documents",
        rows,
        lang=string_type,
        source=string_type,
        text=string_type,
    )
    result_df = source_divergences(spark, data_dir)
    assert collect_sorted_rows(result_df) == reference_divergence(
        rows, least_documents=3, top_terms=200
    )
    assert assert_matches_query(result_df, SOURCE_DIVERGENCES, data_dir) > 1000
    top_terms_df = result_df.filter(
        "lang = 'a' AND source = 'books' AND part = 'term' AND rank <= 4"
    )
    assert collect_sorted_rows(top_terms_df, "rank", "item") == [
        (1, "art"),
        (2, "thou"),
        (3, "x"),
        (4, "é—so"),
    ]


def test_handles_edge_case_rows_and_language_with_empty_vocabulary(spark):
    rows = [
        ("odd", str(doc_id) if doc_id else None, text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    rows += [("bare", "one", "rare words"), ("bare", "other", None)]
    docs_df = with_conflicting_columns(labelled(spark, rows)).selectExpr(
        "*", "1 AS term", "2 AS count"
    )
    result = collect_sorted_rows(
        source_divergence(docs_df, least_documents=2, top_terms=3)
    )
    assert result == reference_divergence(rows, least_documents=2, top_terms=3)
    assert result[0] == ("bare", "one", "pair", "other", 0, 1)
    assert source_divergence(labelled(spark, [])).isEmpty()


def test_scaled_probabilities_are_exact_for_counts_in_the_trillions(spark):
    counts = [0, 9_223_372_034, 9_223_372_035, 9_223_372_036, 7 * 10**12 + 1]
    total = 3 * 10**13 + 7
    counts_df = create_small_df(
        spark, [(count, total) for count in counts], "count long, mass long"
    )
    probabilities_df = counts_df.selectExpr("count", f"{_share('count', 'mass')} AS p")
    assert collect_sorted_rows(probabilities_df) == [
        (count, 1 + 10**9 * (count + 1) // total) for count in counts
    ]
