"""Tests for shared operator helpers and for queries that have a SQL equivalent."""

import random

import pytest

from quayside.llm import frames, queries, statements
from quayside.llm.components import contracted_component_roots
from quayside.operators.frames import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, find_connected_components, documents
from tests.support import assert_matches_query, get_physical_plan, collect_sorted_rows


def test_small_row_count_is_not_broadcast_when_ids_exceed_byte_limit(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 5000)
    for repeats, is_broadcast in ((1, True), (100, False)):
        ids_df = spark.range(100).selectExpr(
            f"struct(repeat(string(id), {repeats})) AS identity"
        )
        joined_df = ids_df.join(frames.broadcast_if_small(ids_df), "identity")
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("links_at_once", [40, 10_000])
def test_edge_contraction_preserves_connected_components(
    spark, many_small_tasks, links_at_once
):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 0), 100)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += zip(chain, chain[1:])
    rng.shuffle(edges)
    roots_df = contracted_component_roots(
        create_small_df(spark, edges, "one long, other long"), links_at_once
    )
    expected_roots = find_connected_components(range(-100, 300), edges)
    assert collect_sorted_rows(roots_df) == [
        (node, root) for node, root in expected_roots.items() if node != root
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(100, True), (1, False)])
def test_join_on_identity_matches_documents_with_and_without_broadcast(
    spark, configure, monkeypatch, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(frames, "BROADCAST_ROWS", limit)
    expected = [(9, "two texts"), (None, None)]
    join_keys_df = documents(spark, expected).select(frames.identity("doc_id", "text"))
    docs_df = documents(spark, EDGE_CASE_ROWS)
    matched_df = frames.join_on_identity(
        docs_df, join_keys_df, "doc_id", "text", "left_semi"
    )
    assert ("Broadcast" in get_physical_plan(matched_df)) == is_broadcast
    assert collect_sorted_rows(matched_df) == expected


def test_store_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert frames.store(spark.range(9).repartition(3)).count() == 9
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_components, statements.NEAR_DUPLICATE_COMPONENTS),
        (queries.archived_pages, statements.ARCHIVED_PAGES),
    ],
    ids=["near duplicates", "archived pages"],
)
def test_query_matches_sql_on_sample_tables(spark, sample_data, query, statement):
    assert assert_matches_query(query(spark, sample_data), statement, sample_data) > 0
