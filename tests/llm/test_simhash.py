"""Tests for SimHash against a reference implementation and Hamming radius search against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.simhash import (
    find_close_fingerprints,
    fingerprint_classes,
    table_masks,
    with_simhash,
)
from quayside.llm.words import build_shingle_sets
from quayside.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    find_connected_components,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def compute_fingerprints(spark, texts):
    rows = collect_sorted_rows(
        with_simhash(documents(spark, enumerate(texts))), "doc_id", "fingerprint"
    )
    return [fingerprint for _, fingerprint in rows]


def test_fingerprints_match_weighted_simhash_reference(spark):
    def reference_simhash(text):
        words = text.lower().split()
        terms = [" ".join(words[n : n + 2]) for n in range(max(len(words) - 1, 1))]
        votes = np.zeros(64)
        for term in set(terms):
            term_hash = int(build_shingle_sets(pa.array([term]), 2)[0].values[0])
            signs = np.array([1 if term_hash >> bit & 1 else -1 for bit in range(64)])
            votes += terms.count(term).bit_length() * signs
        return to_signed_int64(sum(1 << bit for bit in range(64) if votes[bit] > 0))

    rng = random.Random(0)
    texts = ["one", "A b c", "a b " * 9 + "c d e", *[prose(rng, 60) for _ in range(5)]]
    assert compute_fingerprints(spark, texts) == list(map(reference_simhash, texts))


def test_hamming_distance_separates_small_edits_from_unrelated_texts(spark):
    rng = random.Random(0)
    texts = [prose(rng, 600) for _ in range(60)]
    fingerprints = compute_fingerprints(
        spark, texts + [apply_random_edits(rng, text, 2) for text in texts]
    )
    assert (
        np.mean([distance(fingerprints[n], fingerprints[n + 60]) for n in range(60)])
        < 3
    )
    assert (
        29
        <= np.mean([distance(fingerprints[n], fingerprints[n + 1]) for n in range(59)])
        <= 35
    )


@pytest.fixture(scope="module")
def clustered():
    """Return one dense and two sparse clusters, plus fingerprints sharing only their upper 32 bits."""
    rng, fingerprints = random.Random(0), []
    for cluster_size, num_variable_bits in ((150, 10), (40, 64), (40, 64)):
        centre = rng.getrandbits(64)
        flips = (
            rng.sample(range(num_variable_bits), rng.randrange(5))
            for _ in range(cluster_size)
        )
        fingerprints += [centre ^ sum(1 << 63 - bit for bit in bits) for bits in flips]
    return [
        to_signed_int64(value)
        for value in fingerprints + [rng.getrandbits(32) for _ in range(60)]
    ]


@pytest.mark.parametrize(
    ("radius", "key_blocks", "side"), [(3, 3, 1024), (3, 1, 9), (5, 2, 16)]
)
def test_finds_each_pair_within_radius_exactly_once(
    spark, clustered, many_small_tasks, radius, key_blocks, side
):
    docs = create_small_df(spark, enumerate([*clustered, None]), FINGERPRINT_SCHEMA)
    pairs = ((a, b, distance(a, b)) for a, b in combinations(sorted(set(clustered)), 2))
    result_df = find_close_fingerprints(docs, radius, key_blocks, tile_side=side)
    assert collect_sorted_rows(result_df) == [
        pair for pair in pairs if pair[2] <= radius
    ]


@pytest.mark.parametrize("side", [9, 1024])
def test_classes_and_edge_counts_match_brute_force(
    spark, clustered, many_small_tasks, side
):
    doc_ids = range(len(clustered))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if distance(clustered[a], clustered[b]) <= 3
    ]
    components = find_connected_components(doc_ids, edges)
    expected = {
        (clustered[doc_id], components[doc_id], sum(doc_id in edge for edge in edges))
        for doc_id in doc_ids
    }

    rows_with_nulls = [(None, 2**62), (None, 2**62), (-1, None)]
    docs = create_small_df(
        spark, [*enumerate(clustered), *rows_with_nulls], FINGERPRINT_SCHEMA
    ).selectExpr("*", "1 AS node")
    actual = collect_sorted_rows(fingerprint_classes(docs, tile_side=side))
    assert len(actual) == len(set(actual)) and set(actual) == expected | {
        (2**62, None, 1)
    }


def test_defaults_produce_20_tables_with_roughly_32_bit_keys():
    key_widths = np.bitwise_count(table_masks(3, 3).view(np.uint64))
    assert len(key_widths) == 20 and 30 <= key_widths.min() <= key_widths.max() <= 33


def test_edge_case_rows_are_fingerprinted_independently(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    fingerprinted_df = with_simhash(docs)
    actual = collect_sorted_rows(fingerprinted_df, "doc_id", "fingerprint")
    assert fingerprinted_df.columns == docs.columns and len(actual) == len(
        EDGE_CASE_ROWS
    )
    assert [doc_id for doc_id, fingerprint in actual if fingerprint == 0] == [
        1,
        2,
        3,
        None,
    ]
    assert len(set(actual)) == len(actual) - 1
    assert fingerprint_classes(with_simhash(documents(spark, []))).isEmpty()
