"""Tests for the quality ranker on held-out documents. The low-quality texts are synthetic."""

import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.quality import (
    classify_quality,
    drop_low_quality_documents,
    fit_ranker,
    preferences_from_labels,
    strength_quantile,
)
from quayside.llm.quality_features import text_features
from quayside.llm.queries import quality_scores, read_table
from quayside.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text, quality) rows with IDs starting at 100. Every fifth is low quality."""
    rng = random.Random(0)
    generators = [junk, prose, prose, prose, prose]
    return [
        (n, generators[n % 5](rng, rng.randint(20, 200)), int(n % 5 > 0))
        for n in range(100, 700)
    ]


def test_ranker_recovers_strengths_from_graded_preferences(spark):
    rng = random.Random(0)
    noise_rates = [rng.random() for _ in range(400)]
    texts = [
        " ".join("#" if rng.random() < rate else "word" for _ in range(300))
        for rate in noise_rates
    ]
    pairs = []
    for _ in range(4000):
        left, right = rng.sample(range(300), 2)
        left_wins = rng.random() < 1 / (
            1 + np.exp(6 * (noise_rates[left] - noise_rates[right]))
        )
        pairs.append((left, right) if left_wins else (right, left))
    preferences = create_small_df(
        spark, [*pairs, (None, 1), (1, 999)], "winner long, loser long"
    )

    docs = documents(spark, enumerate(texts))
    scored_rows = collect_sorted_rows(
        fit_ranker(docs, preferences).with_strength(docs), "doc_id", "strength"
    )
    held_out_strengths = [strength for _, strength in scored_rows[300:]]
    assert np.corrcoef(noise_rates[300:], held_out_strengths)[0, 1] < -0.95
    assert np.polyfit(noise_rates[300:], held_out_strengths, 1)[0] == pytest.approx(
        -6, abs=1
    )


def test_strengths_match_reference_gradient_descent(spark, corpus):
    rng = random.Random(1)
    texts = [text for _, text, _ in corpus[:80]]
    pairs = [(doc_id, doc_id - 1) for doc_id in range(1, 80)]
    pairs += [
        sorted(rng.sample(range(80), 2), key=lambda n: -(n % 5)) for _ in range(300)
    ]
    docs = documents(spark, enumerate(texts))
    ranker = fit_ranker(
        docs, create_small_df(spark, pairs, "winner long, loser long"), penalty=2.0
    )

    ramps = []
    for values in text_features(pa.array(texts)).T:
        knots = np.unique(np.quantile(values, [0, 0.1, 0.3, 0.5, 0.7, 0.9, 1]))
        ramps += [np.interp(values, interval, [0, 1]) for interval in pairwise(knots)]
    features = np.transpose(ramps)
    weights = np.zeros(len(ramps))
    feature_diffs = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    step_size = 1 / (np.linalg.norm(feature_diffs, 2) ** 2 / 4 + 2)
    for _ in range(10_000):
        weights += step_size * (
            feature_diffs.T @ (1 / (1 + np.exp(feature_diffs @ weights))) - 2 * weights
        )
    strengths = [
        value
        for _, value in collect_sorted_rows(
            ranker.with_strength(docs), "doc_id", "strength"
        )
    ]
    assert strengths == pytest.approx(features @ weights, abs=0.003)


def test_ignores_labels_and_preferences_for_unknown_documents(spark, corpus):
    docs = documents(spark, [row[:2] for row in corpus])
    labels = create_small_df(
        spark, [(doc_id, quality) for doc_id, _, quality in corpus], LABEL_SCHEMA
    )
    unknown_ids_df = spark.range(1000, 501_000)
    expected = collect_sorted_rows(classify_quality(docs, labels))
    extended_labels = labels.union(unknown_ids_df.selectExpr("id", "int(id % 2)"))
    assert collect_sorted_rows(classify_quality(docs, extended_labels)) == expected
    assert sum(not accepted for *_, accepted in expected) == 120

    base_pairs = preferences_from_labels(labels, max_pairs=200)
    extended_pairs = base_pairs.union(unknown_ids_df.selectExpr("id", "id % 700"))
    base_heights, extended_heights = (
        np.hstack(fit_ranker(docs, pairs, 200).heights)
        for pairs in (base_pairs, extended_pairs)
    )
    assert base_heights.any() and (base_heights == extended_heights).all()


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, tmp_path_factory, corpus
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    def compute_scores(tampered):
        docs = [
            (doc_id, text, str(quality * tampered)) for doc_id, text, quality in corpus
        ]
        labels = [
            (doc_id, quality ^ (tampered and is_held_out(doc_id)))
            for doc_id, _, quality in corpus
        ]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("labelled"), [*docs, (1, None, None)], labels
        )
        return collect_sorted_rows(
            quality_scores(spark, corpus_dir),
            "doc_id",
            "held_out",
            "score",
            "predicted",
        )

    baseline_rows = compute_scores(tampered=False)
    assert compute_scores(tampered=True) == baseline_rows
    for doc_id, held_out, score, predicted in baseline_rows:
        assert (held_out, predicted) == (
            is_held_out(doc_id),
            score >= 0.3,
        ) and 0 <= score <= 1
    rows_with_labels = zip(baseline_rows[1:], corpus, strict=True)
    assert (
        np.mean(
            [row[3] == quality for row, (*_, quality) in rows_with_labels if row[1]]
        )
        > 0.97
    )


def test_held_out_accuracy_on_the_sample_tables(spark, sample_data):
    labels = read_table(spark, sample_data, "labels")
    scored_df = quality_scores(spark, sample_data).join(labels, "doc_id")
    assert (
        scored_df.filter("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.96
    )


@pytest.mark.parametrize(
    ("share", "below"), [(0, 0), (0.1, 1), (0.3, 1), (0.5, 7), (0.8, 8), (1, 10)]
)
def test_quantile_does_not_split_tied_strengths(spark, share, below):
    strengths = [-3.0, *[0.0] * 6, 1.0, 2.0, 2.0]
    threshold = strength_quantile(
        create_small_df(spark, zip(strengths), "strength double"), share
    )
    assert (
        sum(strength < threshold for strength in strengths) == below
        and threshold not in strengths
    )


def test_rejects_requested_fraction_of_full_corpus(spark, corpus):
    docs = documents(spark, [row[:2] for row in corpus])
    labels = create_small_df(
        spark, [(doc_id, quality) for doc_id, _, quality in corpus[:200]], LABEL_SCHEMA
    )
    assert preferences_from_labels(labels, max_pairs=300).distinct().count() == 300
    classified_df = classify_quality(docs, labels, reject_share=0.5, max_pairs=300)
    assert classified_df.filter("accepted").count() == pytest.approx(300, abs=3)


def test_handles_edge_cases_and_filters_duplicate_texts_consistently(spark, corpus):
    low_quality_text = corpus[0][1]
    high_quality_text = corpus[1][1]
    rows = [row[:2] for row in corpus] + EDGE_CASE_ROWS
    rows += [
        (None, low_quality_text),
        (None, high_quality_text),
        (50, low_quality_text),
        (50, high_quality_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    edge_case_labels = [(None, 1), (8, 0), (8, 1), (9, None), (4, 7), (-5, 1), (101, 1)]
    labels = create_small_df(
        spark,
        [(doc_id, quality) for doc_id, _, quality in corpus] + edge_case_labels,
        LABEL_SCHEMA,
    )
    filtered_df = drop_low_quality_documents(docs, labels)
    assert filtered_df.columns == docs.columns
    texts = [text for (text,) in collect_sorted_rows(filtered_df, "text")]
    assert (texts.count(high_quality_text), texts.count(low_quality_text)) == (3, 0)


def test_missing_label_class_accepts_all_documents_with_warning(spark, caplog):
    labels = create_small_df(spark, [(4, 1)], LABEL_SCHEMA)
    classified_df = classify_quality(documents(spark, EDGE_CASE_ROWS), labels)
    assert collect_sorted_rows(classified_df, "strength", "accepted") == [
        (0.0, True)
    ] * len(EDGE_CASE_ROWS)
    assert "all of them rank alike" in caplog.text
    assert classify_quality(documents(spark, []), labels.limit(0)).isEmpty()
