"""Tests for the prefix filter against a brute-force pairwise comparison. All texts are synthetic."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from quayside.llm.prefix_filter import build_prefix_buckets
from quayside.sources.files import StoragePath
from tests.llm.corpus import documents, generate_templated_texts
from tests.support import collect_sorted_rows


def collect_sparse_nodes_and_pairs(
    spark, work_dir, texts, threshold, shingle_words, n_rivals="1000000"
):
    nodes_df = documents(spark, enumerate(texts)).toDF("node", "text")
    candidate_counts_df = nodes_df.selectExpr("node", f"{n_rivals} AS n_rivals")
    work_path = StoragePath(spark, str(work_dir))
    sparse_df, buckets_df = build_prefix_buckets(
        candidate_counts_df, nodes_df, threshold, shingle_words, 1, work_path
    )
    bucket_members = defaultdict(dict)
    for bucket, node, is_probe in collect_sorted_rows(
        buckets_df, "bucket", "node", "is_probe"
    ):
        bucket_members[bucket][node] = is_probe
    pairs = {
        (a, b)
        for probe_flags in bucket_members.values()
        for a, b in combinations(sorted(probe_flags), 2)
        if probe_flags[a] or probe_flags[b]
    }
    return {node for (node,) in collect_sorted_rows(sparse_df)}, pairs


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)], ids=str
)
def test_candidates_include_all_similar_sparse_pairs(
    spark, tmp_path, many_small_tasks, threshold
):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(24)]
    weights = [1 / rank for rank in range(1, 25)]
    word_sets = [
        set(rng.choices(words, weights, k=rng.randint(1, 30))) for _ in range(400)
    ]
    texts = [" ".join(sorted(word_set)) for word_set in word_sets]
    candidate_count_expr = "if(node % 10 = 0, 0, 1000000)"
    sparse_nodes, pairs = collect_sparse_nodes_and_pairs(
        spark, tmp_path, texts, threshold, 1, candidate_count_expr
    )
    assert sparse_nodes == {node for node in range(400) if node % 10}

    jaccard = {
        (a, b): Fraction(
            len(word_sets[a] & word_sets[b]), len(word_sets[a] | word_sets[b])
        )
        for a, b in combinations(sorted(sparse_nodes), 2)
    }
    assert threshold in jaccard.values()
    assert (
        {pair for pair in jaccard if jaccard[pair] >= threshold} < pairs < set(jaccard)
    )


def test_candidate_pairs_scale_linearly_for_templated_texts(spark, tmp_path):
    for num_texts in (400, 3200):
        texts = generate_templated_texts(
            random.Random(1), num_texts, slots=6, values=num_texts // 4
        )
        sparse_nodes, pairs = collect_sparse_nodes_and_pairs(
            spark, tmp_path, texts, Fraction(85, 100), 5
        )
        assert len(sparse_nodes) == num_texts < len(pairs) < 12 * num_texts


def test_skips_near_duplicates_that_do_not_benefit_from_filtering(spark, tmp_path):
    variants = generate_templated_texts(random.Random(2), 100, slots=1, values=10**9)
    actual = collect_sparse_nodes_and_pairs(
        spark, tmp_path, variants, Fraction(4, 5), 5, n_rivals="99"
    )
    assert actual == (set(), set())


def test_empty_input_returns_no_nodes_or_pairs(spark, tmp_path):
    assert collect_sparse_nodes_and_pairs(spark, tmp_path, [], Fraction(4, 5), 5) == (
        set(),
        set(),
    )
