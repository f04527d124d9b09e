"""Tests for source mixing against a pure-Python reference implementation."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from quayside.llm.mixing import mix_documents, plan_mix
from quayside.llm.queries import source_mix
from quayside.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"


def make_weights_df(spark, *rows):
    return create_small_df(spark, rows, "source string, weight double")


def reference_targets(sizes, weights, total, max_epochs=3):
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        scale = Fraction(
            total - sum(targets.values()), sum(weights[s] for s in uncapped_sources)
        )
        capped_sources = {
            s for s in uncapped_sources if scale * weights[s] > max_epochs * sizes[s]
        }
        if not capped_sources:
            return targets | {s: scale * weights[s] for s in uncapped_sources}
        targets |= {s: max_epochs * sizes[s] for s in capped_sources}
        uncapped_sources -= capped_sources
    return targets


def test_each_source_meets_its_redistributed_target(spark, tmp_path, many_small_tasks):
    rng = random.Random(0)
    counts = {"B": 400, "a": 2, "b": 30, "é": 60, "\U0001f4e6": 1, "Ｋ": 45, None: 90}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, prose(rng, rng.randrange(30)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, None, "a"), (-2, " \n", "c")]
    mix_rows = source_mix(spark, write_corpus(tmp_path, rows)).collect()

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    sorted_sources = [*sorted(filter(None, sizes)), None]
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = reference_targets(sizes, weights, sum(sizes.values()))
    assert sorted(row.doc_id for row in mix_rows) == sorted(row[0] for row in rows)

    for source in sizes:
        source_rows = sorted(
            (row for row in mix_rows if row.source == source),
            key=lambda r: (r.offset, r.size),
        )
        assert [(row.source_size, row.target) for row in source_rows] == [
            (sizes[source], pytest.approx(float(targets[source])))
        ] * len(source_rows)
        remaining = math.floor(targets[source] + Fraction(1, 2))
        expected_taken = Counter()
        for row in source_rows * 3:
            expected_taken[row.doc_id] += min(remaining, row.size)
            remaining -= min(remaining, row.size)
        assert {row.doc_id: row.taken for row in source_rows} == dict(expected_taken)


def test_sampling_order_is_random_and_depends_only_on_seed(spark, configure):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'s' AS source", "10 AS size")

    def sample_doc_ids(df, seed):
        plan = plan_mix(df, make_weights_df(spark, ("s", 1.0)), total=5000, seed=seed)
        return [
            doc_id
            for (doc_id,) in collect_sorted_rows(plan.filter("taken > 0"), "doc_id")
        ]

    baseline_ids = sample_doc_ids(docs, seed=1)
    assert len(baseline_ids) == 500 and sum(baseline_ids) / 500 == pytest.approx(
        1000, abs=100
    )
    configure({"spark.sql.shuffle.partitions": 29})
    assert (
        sample_doc_ids(docs.repartition(7), seed=1)
        == baseline_ids
        != sample_doc_ids(docs, seed=2)
    )


def test_offsets_are_exact_with_heavily_duplicated_row(spark, many_small_tasks):
    docs = spark.range(0, 4000, 1, 8).selectExpr(
        "if(id % 4 = 0, id, 7) AS doc_id", "'s' AS source", "doc_id % 5 + 1 AS size"
    )
    plan = collect_sorted_rows(
        plan_mix(docs, make_weights_df(spark, ("s", 1.0)), 6001),
        "offset",
        "size",
        "taken",
    )
    offsets, sizes, taken = zip(*plan, strict=True)
    assert (
        list(offsets) == list(accumulate(sizes[:-1], initial=0)) and len(plan) == 4000
    )
    assert sum(taken) == 6001


def test_plan_skips_unweighted_sources_and_respects_max_epochs(spark):
    docs = [
        (1, "a", 5),
        (1, "a", 5),
        (None, None, 4),
        (2, "a", None),
        (3, "a", -7),
        (4, "b", 9),
    ]
    weights = make_weights_df(
        spark, ("a", 1.0), (None, 0.5), (None, 0.5), ("absent", 9.0), ("b", None)
    )
    plan = plan_mix(
        create_small_df(spark, docs, DOC_SIZE_SCHEMA), weights, total=1000, max_epochs=2
    )
    assert collect_sorted_rows(plan, "doc_id", "taken") == [
        (1, 10),
        (1, 10),
        (2, 0),
        (3, 0),
        (4, 0),
        (None, 8),
    ]


def test_mix_repeats_full_texts_and_truncates_one_at_budget(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "source", F.lit("s")
    )
    words_by_text = {
        text: text.encode().split()
        for _, text in EDGE_CASE_ROWS
        if text and text.strip()
    }
    total_words = sum(len(words_by_text.get(text, [])) for _, text in EDGE_CASE_ROWS)
    mixed_df = mix_documents(
        docs, make_weights_df(spark, ("s", 1.0)), total=total_words + 70_000
    )
    assert mixed_df.columns == docs.columns

    texts_by_epoch = defaultdict(list)
    for epoch, text in collect_sorted_rows(
        mixed_df.filter("taken = 'theirs'"), "epoch", "text"
    ):
        texts_by_epoch[epoch].append(text)
    assert sorted(texts_by_epoch[0]) == sorted(
        text for _, text in EDGE_CASE_ROWS if text in words_by_text
    )
    assert sum(len(text.encode().split()) for text in texts_by_epoch[1]) == 70_000
    (truncated_text,) = set(texts_by_epoch[1]) - set(words_by_text)
    assert EDGE_CASE_ROWS[5][1].startswith(f"{truncated_text} ")


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(
        create_small_df(spark, [], DOC_SIZE_SCHEMA), make_weights_df(spark, ("s", 1.0))
    ).isEmpty()
