"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from quayside.llm import near_duplicates
from quayside.llm.minhash import BATCH_HASHES, MinHash
from quayside.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from quayside.llm.queries import near_duplicate_components
from quayside.llm.words import RaggedArray
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    find_connected_components,
    documents,
    apply_random_edits,
    generate_templated_texts,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(texts, threshold):
    shingles = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if len(shingles[a] & shingles[b])
        >= threshold * len(shingles[a] | shingles[b])
        > 0
    ]
    components = find_connected_components(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


@pytest.fixture(scope="module")
def texts():
    """Return texts by ID: near-threshold clusters, a transitive chain, a shared passage and edge cases."""
    rng = random.Random(0)
    texts = [prose(rng, rng.randrange(1, 90)) for _ in range(60)]
    for cluster_size, num_words in ((90, 150), (25, 60), (3, 400)):
        original = prose(rng, num_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 4))
            for _ in range(cluster_size)
        ]
    chain_words = prose(rng, 300).split()
    passage = prose(rng, 70)
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 190, 7)]
    texts += [f"{passage} {prose(rng, rng.randrange(3, 25))}" for _ in range(50)]
    texts += [
        None,
        "",
        " ",
        "So Short",
        "so\tshort\n",
        "short so",
        "É",
        "é",
        *texts[:5] * 3,
    ]
    return dict(zip(rng.sample(range(-999, 999), len(texts)), texts, strict=True))


def test_components_match_brute_force(spark, tmp_path, texts):
    words = [f"w{n}" for n in range(24)]
    boundary_texts = {
        1000: " ".join(words),
        1001: " ".join(words[:21]),
        1002: " ".join(words[4:]),
    }
    texts = texts | boundary_texts
    corpus_dir = write_corpus(
        tmp_path, [(doc_id, text, "s") for doc_id, text in texts.items()]
    )
    actual = collect_sorted_rows(near_duplicate_components(spark, corpus_dir))
    assert actual == brute_force_clusters(texts, Fraction(85, 100))
    assert [row[2] for row in actual[-3:]] == [1000, 1000, 1002]


def test_small_tiles_and_blocks_match_brute_force(
    spark, texts, many_small_tasks, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_CROWDED_PROBES", 3)
    result_df = find_near_duplicates(
        documents(spark, texts.items()), MinHash(0.8), tile_side=7
    )
    assert collect_sorted_rows(result_df) == brute_force_clusters(texts, Fraction(4, 5))


def test_comparison_count_is_linear_for_large_clusters_and_shared_passages(
    spark, monkeypatch
):
    rng = random.Random(1)
    comparison_counts = []
    original_verify = near_duplicates._verify
    words = prose(rng, 200).split()
    passage = prose(rng, 200)

    def make_variant(variant_id, edits):
        positions = rng.sample(range(5, 195, 5), edits)
        return " ".join(
            f"e{variant_id}" if n in positions else word for n, word in enumerate(words)
        )

    # The three-edit variants match the original but not each other. The rest fall just below the threshold.
    texts = [make_variant(variant_id, edits=3) for variant_id in range(1000)] + [
        " ".join(words)
    ]
    texts += [make_variant(variant_id, edits=4) for variant_id in range(1000, 1500)]
    texts += [f"{passage} {prose(rng, 20)}" for _ in range(500)]

    def spy_verify(requests, *args):
        comparison_counts.append(
            requests.selectExpr("sum(size(partners))").first()[0] or 0
        )
        return original_verify(requests, *args)

    monkeypatch.setattr(near_duplicates, "_verify", spy_verify)
    result_df = find_near_duplicates(documents(spark, enumerate(texts)), MinHash(0.85))
    assert [
        component_id
        for (component_id,) in collect_sorted_rows(result_df, "component_id")
    ] == [0] * 1001 + [*range(1001, 2001)]
    assert sum(comparison_counts) < 10 * len(texts)


def test_templated_texts_match_brute_force_with_few_candidate_pairs(spark, monkeypatch):
    original_tiling = near_duplicates.deal_into_tiles
    original_verify = near_duplicates._verify
    candidate_counts = []
    checked_pairs = []
    # A few texts fill the same template from a small set of values, so they match in multiple ways.
    texts = generate_templated_texts(random.Random(2), 900, slots=5, values=250)
    texts += generate_templated_texts(random.Random(2), 30, slots=5, values=4)

    def spy_tiling(members, side):
        candidate_counts.append(
            members.filter("is_probe").selectExpr("sum(n_members - 1)").first()[0]
        )
        return original_tiling(members, side)

    def spy_verify(requests, *args):
        checked_pairs[:] = map(
            frozenset,
            collect_sorted_rows(requests.selectExpr("node", "explode(partners)")),
        )
        return original_verify(requests, *args)

    monkeypatch.setattr(near_duplicates, "deal_into_tiles", spy_tiling)
    monkeypatch.setattr(near_duplicates, "_verify", spy_verify)
    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, enumerate(texts)), MinHash(0.85))
    )
    assert actual == brute_force_clusters(dict(enumerate(texts)), Fraction(85, 100))
    assert 700 < sum(is_representative for *_, is_representative in actual) < 880
    assert sum(candidate_counts) < 40 * len(texts)
    assert 0 < len(checked_pairs) == len(set(checked_pairs))


def compute_pair_signatures(minhash, intersection_size, num_pairs):
    """Return signatures and left/right indices for set pairs with the given overlap and a union of 100."""
    elements = np.random.default_rng(intersection_size).integers(
        0, 2**64, (num_pairs, 100), np.uint64
    )
    set_size = (100 + intersection_size) // 2
    sets = np.concatenate([elements[:, :set_size], elements[:, -set_size:]])
    signatures = minhash.signatures(
        RaggedArray(sets.ravel(), np.arange(2 * num_pairs + 1) * set_size)
    )
    return signatures, np.arange(num_pairs), np.arange(num_pairs) + num_pairs


def test_false_negative_rate_at_threshold_is_within_miss_probability():
    minhash = MinHash(0.8, miss_probability=0.04)
    signatures, left, right = compute_pair_signatures(minhash, 80, 3000)
    assert (signatures[left] == signatures[right]).mean() == pytest.approx(
        0.8, abs=0.005
    )
    bands = minhash.band_values(signatures)
    shares_band = (bands[left] == bands[right]).any(axis=1)
    assert (
        len(minhash.survivors(signatures, left[shares_band], right[shares_band]))
        >= 3000 * 0.96
    )


def test_dissimilar_candidates_are_pruned():
    minhash = MinHash(0.85)
    assert len(minhash.survivors(*compute_pair_signatures(minhash, 60, 1000))) == 0
    assert len(minhash.survivors(*compute_pair_signatures(minhash, 86, 1000))) == 1000


def test_posterior_matches_numerical_integration():
    rates = np.linspace(0, 1, 200_001)
    for matches in (10, 24, 31):
        density = rates**matches * (1 - rates) ** (BATCH_HASHES - matches)
        expected = density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()
        assert MinHash(0.8).posterior(BATCH_HASHES)[matches] == pytest.approx(
            expected, rel=1e-3
        )


def test_deduplication_keeps_one_row_per_cluster_regardless_of_ids(spark):
    extra_rows = [
        (10, f"{LONG_TEXT} and more"),
        (11, LONG_TEXT[:50_000]),
        (None, "ONE"),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    deduplicated_df = drop_near_duplicates(docs)
    expected_df = documents(spark, [*dict.fromkeys(EDGE_CASE_ROWS), extra_rows[1]])
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text"
    ) == collect_sorted_rows(expected_df)


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert collect_sorted_rows(find_near_duplicates(documents(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        MinHash(threshold=0.1)
