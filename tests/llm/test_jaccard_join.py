"""Test the Jaccard join against a brute-force all-pairs comparison. All texts are synthetic."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import jaccard_join
from quayside.llm.count_tree import CountTree, count_vectors
from quayside.llm.jaccard_join import Similarity, jaccard_classes
from quayside.llm.queries import trigram_classes
from quayside.llm.statements import TRIGRAM_CLASSES
from quayside.llm.words import build_shingle_sets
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
from tests.support import assert_matches_query, collect_sorted_rows


def reference_shingles(text, shingle_size):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def reference_clusters(texts, similarity):
    shingle_sets = [
        reference_shingles(text, similarity.shingle_words) for text in texts
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(str(similarity.threshold))
    ]
    component_ids = find_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in range(len(texts))
    ]


def generate_similar_texts(rng):
    """Generate edited copies, edit chains and prefixes, with many pairs near any threshold."""
    texts = []
    for num_words in (12, 30, 60, 110, 250, 700):
        original = prose(rng, num_words)
        edit_limit = 2 + num_words // 25
        texts += [
            apply_random_edits(rng, original, rng.randrange(edit_limit))
            for _ in range(25)
        ]
        texts += [
            " ".join(original.split()[: rng.randint(1, num_words)]) for _ in range(12)
        ]
        current_text = prose(rng, num_words)
        texts += [
            current_text := apply_random_edits(rng, current_text, 1 + num_words // 80)
            for _ in range(12)
        ]
    rng.shuffle(texts)
    return texts


def test_tree_search_matches_linear_scan_with_no_false_negatives():
    texts = generate_similar_texts(random.Random(0))
    threshold = Fraction(9, 10)
    vectors = count_vectors(build_shingle_sets(pa.array(texts), 3)[0], bits=8)
    shingle_sets = [reference_shingles(text, 3) for text in texts]
    eligible_mask = np.arange(len(texts)) % 5 > 0
    assert vectors.sum(axis=1).tolist() == list(map(len, shingle_sets))

    tree, num_candidates = CountTree(vectors), 0
    for vector, shingles in zip(vectors, shingle_sets, strict=True):
        candidates = set(tree.search(vector, threshold, eligible_mask))
        max_overlap = np.minimum(vectors, vector).sum(axis=1)
        is_candidate = 10 * max_overlap >= 9 * (
            vectors.sum(axis=1) + len(shingles) - max_overlap
        )
        assert candidates == set(np.flatnonzero(is_candidate & eligible_mask))
        pruned_sets = [
            shingle_sets[index]
            for index in np.flatnonzero(eligible_mask)
            if index not in candidates
        ]
        assert all(
            Fraction(len(shingles & other), len(shingles | other)) < threshold
            for other in pruned_sets
        )
        num_candidates += len(candidates)
    assert len(texts) < num_candidates < len(texts) ** 2 / 20


@pytest.mark.parametrize(
    ("similarity", "block_places"),
    [(Similarity(0.9, 3), 4), (Similarity(), 128), (Similarity(0.5, 1), 9)],
    ids=["tiny blocks", "defaults", "loose"],
)
def test_clusters_match_all_pairs_reference(
    spark, many_small_tasks, similarity, block_places
):
    texts = generate_similar_texts(random.Random(block_places))
    docs_df = documents(spark, enumerate(texts))
    expected = reference_clusters(texts, similarity)
    assert (
        collect_sorted_rows(
            jaccard_classes(docs_df, similarity, block_places=block_places)
        )
        == expected
    )
    assert 10 < len({component for *_, component in expected}) < len(texts) - 50


def test_threshold_is_inclusive_at_every_set_size(spark, tmp_path):
    texts = []
    for scale in range(1, 60):
        words = [f"t{scale}w{index}" for index in range(10 * scale + 2)]
        other_words = [f"u{scale}w{index}" for index in range(10 * scale + 3)]
        texts += [
            " ".join(part)
            for part in (words, words[scale:], other_words, other_words[scale + 1 :])
        ]
    data_dir = write_corpus(
        tmp_path, [(doc_id, text, "s") for doc_id, text in enumerate(texts)]
    )
    result_df = trigram_classes(spark, data_dir)
    duplicates = collect_sorted_rows(
        result_df.filter("doc_id != component_id"), "doc_id", "component_id"
    )
    assert duplicates == [(doc_id + 1, doc_id) for doc_id in range(0, len(texts), 4)]
    assert assert_matches_query(result_df, TRIGRAM_CLASSES, data_dir)


def test_near_duplicates_and_shared_passage_have_bounded_fanout(spark, monkeypatch):
    rng = random.Random(1)
    original_search = jaccard_join._search
    tile_sizes = []
    original = prose(rng, 200)
    passage = prose(rng, 120)
    texts = [
        original,
        *[
            f"{apply_random_edits(rng, original, 1)} copy{index}"
            for index in range(1500)
        ],
    ]
    texts += [f"{passage} {prose(rng, 60)}" for _ in range(1500)] + [passage] * 500

    def record_tile_sizes(tiles_df, *args):
        tile_sizes.extend(
            count for *_, count in tiles_df.groupBy("anchor", "tile").count().collect()
        )
        return original_search(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_search", record_tile_sizes)
    result_df = jaccard_classes(documents(spark, enumerate(texts)), Similarity(0.9, 3))
    component_ids = [
        component
        for _, component in collect_sorted_rows(result_df, "doc_id", "component_id")
    ]
    assert component_ids == [0] * 1501 + list(range(1501, 3001)) + [3001] * 500
    assert max(tile_sizes) < 170 and sum(tile_sizes) < 8 * 1501


def test_templated_texts_with_overlapping_neighbourhoods_cluster_correctly(spark):
    rng = random.Random(2)
    parts = [prose(rng, 16) for _ in range(9)]
    texts = [
        " ".join(f"{part} v{rng.randrange(5)}" for part in parts) for _ in range(500)
    ]
    docs_df = documents(spark, enumerate(texts))
    similarity = Similarity(0.9, 3)
    expected = reference_clusters(texts, similarity)
    assert (
        collect_sorted_rows(jaccard_classes(docs_df, similarity, block_places=8))
        == expected
    )
    assert 200 < len({component for *_, component in expected}) < 480


def test_templated_texts_cluster_correctly_with_bounded_candidate_pairs(
    spark, monkeypatch
):
    original_search = jaccard_join._search
    pair_counts = []
    similarity = Similarity(0.9, 3)
    texts = generate_templated_texts(random.Random(3), 900, slots=5, values=250)
    texts += generate_templated_texts(random.Random(3), 30, slots=5, values=4)

    def record_pair_counts(tiles_df, *args):
        pair_counts_df = tiles_df.groupBy("anchor", "tile").agg(
            F.count_if("probes") * F.count_if("resides")
        )
        pair_counts.extend(num_pairs for *_, num_pairs in pair_counts_df.collect())
        return original_search(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_search", record_pair_counts)
    docs_df = documents(spark, enumerate(texts))
    actual = collect_sorted_rows(jaccard_classes(docs_df, similarity, block_places=8))
    assert actual == reference_clusters(texts, similarity)
    assert 700 < len({component for *_, component in actual}) < 880
    assert sum(pair_counts) < 200 * len(texts)


def test_edge_case_rows_get_expected_clusters(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{LONG_TEXT} more"),
        (21, "ONE"),
        (22, "A text\twithout an id"),
    ]
    result_df = jaccard_classes(
        with_conflicting_columns(documents(spark, rows)), Similarity(0.9, 3)
    )
    num_shingles = len(reference_shingles(LONG_TEXT, 3))
    assert collect_sorted_rows(result_df) == [
        *[
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 2, 5),
            (6, num_shingles, 6),
            (7, 1, 7),
        ],
        *[
            (8, 4, 8),
            (8, 4, 8),
            (9, 1, 9),
            (9, 1, 9),
            (20, num_shingles + 1, 6),
            (21, 1, 4),
            (22, 3, 22),
        ],
        *[(None, 0, None), (None, 3, 22)],
    ]


def test_empty_input_returns_no_rows_and_low_threshold_is_rejected(spark):
    assert jaccard_classes(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        Similarity(threshold=0.1)
