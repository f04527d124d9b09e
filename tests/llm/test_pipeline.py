"""Tests for the corpus pipeline on cases with known outcomes. All texts are synthetic."""

import random
from collections import Counter
from itertools import pairwise

import corpus_pipeline
from quayside.llm.frames import store
from quayside.llm.queries import read_table
from quayside.sources.scratch import session_folder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    junk,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows


def write_synthetic_corpus(output_dir):
    rng = random.Random(0)
    benchmark_text = prose(rng, 30)
    texts = {doc_id: prose(rng, rng.randint(100, 200)) for doc_id in range(100, 300)}
    labels = [(doc_id, 1) for doc_id in texts] + [
        (doc_id, 0) for doc_id in range(300, 330)
    ]
    texts |= {doc_id: junk(rng, 150) for doc_id in range(300, 340)}
    texts |= {
        400: texts[100],
        401: apply_random_edits(rng, texts[101], 1),
        500: f"{prose(rng, 120)} {benchmark_text}",
    }
    docs = [
        (doc_id, text, "large" if doc_id % 4 else "small")
        for doc_id, text in texts.items()
    ]
    return write_corpus(output_dir, docs, labels, [(1, benchmark_text)]), texts


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    corpus_dir, texts = write_synthetic_corpus(tmp_path)
    docs = read_table(spark, corpus_dir, "documents")
    schema, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = store(stage(spark, docs, corpus_dir))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ]

    clean_ids = list(range(100, 300))
    assert ids_by_stage["quality"] == [*clean_ids, 400, 401, 500]
    assert ids_by_stage["near_duplicates"] == [*clean_ids, 500]
    assert ids_by_stage["decontamination"] == clean_ids
    assert (
        max(Counter(ids_by_stage["mixing"]).values()) == 3
        and ids_by_stage["sharding"] == ids_by_stage["mixing"]
    )

    total_words = sum(len(texts[doc_id].split()) for doc_id in clean_ids)
    word_counts = Counter()
    for source, text, n_chars in collect_sorted_rows(docs, "source", "text", "n_chars"):
        word_counts[source] += len(text.split())
        assert n_chars == len(text)
    assert word_counts == {
        "large": round(total_words / 3),
        "small": round(total_words * 2 / 3),
    }
    assert docs.select("shard", "slot").distinct().count() == len(
        ids_by_stage["sharding"]
    )


def test_epochs_are_shuffled_within_shards_independently_of_partitioning(
    spark, tmp_path
):
    texts = ["a whole text", "a whole text", "a whole"]
    corpus_dir = write_corpus(
        tmp_path, [(doc_id, text, "s") for doc_id in range(2000) for text in texts]
    )
    docs = read_table(spark, corpus_dir, "documents")
    sharded_dfs = [
        corpus_pipeline.place_in_shards(spark, docs.repartition(n), corpus_dir)
        for n in (1, 7)
    ]
    baseline_rows, repartitioned_rows = (
        collect_sorted_rows(df, "shard", "slot", *docs.columns) for df in sharded_dfs
    )
    assert baseline_rows == repartitioned_rows and len(baseline_rows) == 6000
    # In a random order, about two rows per shard are followed by another row with the same doc_id.
    assert (
        sum(row[2] == next_row[2] for row, next_row in pairwise(baseline_rows))
        < 1.5 * 2 * 40
    )


def test_each_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, tmp_path_factory
):
    corpus_dir, _ = write_synthetic_corpus(tmp_path_factory.mktemp("planted"))
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("odd"), [(*row, None) for row in EDGE_CASE_ROWS]
    )
    docs = with_conflicting_columns(read_table(spark, edge_case_dir, "documents"))
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = store(stage(spark, docs, corpus_dir))
        assert result_df.columns == docs.columns
        counts[name] = result_df.filter("epoch = 'theirs' AND size = 'theirs'").count()
    assert list(counts.values()) == [13, 12, 13, 9, 13]


def test_empty_input_returns_empty_corpus_and_intermediate_outputs_are_deleted(
    spark, tmp_path, monkeypatch
):
    stage_dirs = [session_folder(spark) for _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "session_folder",
        lambda _, dir_iter=iter(stage_dirs): next(dir_iter),
    )
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert [stage_dir.exists() for stage_dir in stage_dirs] == [False] * 4 + [True]
    assert result_df.columns[-2:] == ["shard", "slot"] and result_df.isEmpty()
