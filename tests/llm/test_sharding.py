"""Tests for rendezvous sharding: key distribution, rebalancing and slot assignment."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayside.llm.queries import shard_placement
from quayside.llm.sharding import assign_shards, rendezvous_shard
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_physical_plan, collect_sorted_rows

NUM_KEYS = 40_000


def count_shard_moves(spark, old_weights, new_weights):
    shard_cols = [
        rendezvous_shard(F.col("id"), weights) for weights in (old_weights, new_weights)
    ]
    return {
        (old, new): n
        for old, new, n in spark.range(NUM_KEYS).groupBy(*shard_cols).count().collect()
    }


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_shard_assignment_matches_python_reference(spark):
    def hash_fields(*fields):
        digest = 42
        for field in fields:
            digest = xxh64_intdigest(field, digest)
        return digest

    def reference_shard(key):
        key_hash = hash_fields((7).to_bytes(4, "little"), str(key).encode()).to_bytes(
            8, "little"
        )
        uniform_hashes = [
            (hash_fields(key_hash, n.to_bytes(4, "little")) // 4096 + 0.5) / 2**52
            for n in range(5)
        ]
        return max(
            range(5),
            key=lambda shard: weights[shard] / -math.log(uniform_hashes[shard]),
        )

    weights = [1, 0, 2.5, 4, 1]
    sharded_df = assign_shards(spark.range(-100, 3000), weights, key_col="id", seed=7)
    assert collect_sorted_rows(sharded_df, "id", "shard") == [
        (key, reference_shard(key)) for key in range(-100, 3000)
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    fractions = {
        old: n / NUM_KEYS
        for (old, _), n in count_shard_moves(spark, [1, 0, 2, 5], [1]).items()
    }
    assert fractions == pytest.approx({0: 1 / 8, 2: 2 / 8, 3: 5 / 8}, abs=0.01)


def test_adding_shard_moves_only_its_share_of_keys(spark):
    counts = count_shard_moves(spark, [1, 2, 3], [1, 2, 3, 2])
    moved = {(old, new): n for (old, new), n in counts.items() if old != new}
    assert {new for _, new in moved} == {3}
    assert sum(moved.values()) / NUM_KEYS == pytest.approx(2 / 8, abs=0.01)


def test_removing_shard_moves_only_its_keys(spark):
    assert {
        old for old, new in count_shard_moves(spark, [1, 1, 1], [1, 0, 1]) if old != new
    } == {1}


def test_assignment_is_independent_of_partitioning_and_other_records(spark, configure):
    records = spark.range(3000).toDF("doc_id")
    sharded_df = assign_shards(records, [8, 1, 1])
    expected = collect_sorted_rows(sharded_df)
    assert_contiguous_slots(sharded_df)

    configure({"spark.sql.shuffle.partitions": 37})
    assert (
        collect_sorted_rows(assign_shards(records.repartition(11), [8, 1, 1]))
        == expected
    )
    string_keys_df = records.filter("doc_id < 100").selectExpr(
        "doc_id", "string(doc_id) AS name"
    )
    shards = collect_sorted_rows(
        assign_shards(string_keys_df, [8, 1, 1], "name"), "doc_id", "shard"
    )
    assert shards == [row[:2] for row in expected[:100]]


@pytest.mark.parametrize("tie_cols", [["n"], []])
def test_hot_key_slot_assignment_is_distributed_across_tasks(
    spark, many_small_tasks, configure, tie_cols
):
    configure({"spark.sql.shuffle.partitions": 16})
    records = spark.range(0, 6000, 1, 16).selectExpr(
        "id AS n", "if(id % 3 = 0, id, NULL) AS host"
    )
    sharded_df = assign_shards(
        with_conflicting_columns(records), [1] * 4, "host", tie_cols
    )
    assert collect_sorted_rows(sharded_df, "n", "host") == collect_sorted_rows(records)
    assert_contiguous_slots(sharded_df)
    task_rows = sharded_df.select(
        "slot", F.spark_partition_id().alias("task")
    ).collect()
    assert max(Counter(row.task for row in task_rows).values()) < 0.3 * 6000


def test_assigns_slot_to_each_edge_case_row(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    sharded_df = assign_shards(docs, [1, 1])
    assert sharded_df.columns == docs.columns
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard", "slot")
    )
    assert sharded_df.select("doc_id", "shard").distinct().count() == len(
        dict(EDGE_CASE_ROWS)
    )
    assert_contiguous_slots(sharded_df)
    assert assign_shards(documents(spark, []), [1]).isEmpty()


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.lit(1), weights)


def test_placement_report_runs_without_python_workers(spark, tmp_path):
    rows = [
        (0, None, "s"),
        (1, "é", "s"),
        *[(doc_id, "same", "s") for doc_id in range(2, 2000)],
    ]
    report = shard_placement(spark, write_corpus(tmp_path, rows))
    assert not re.search("Python|Arrow|RDD|SinglePartition", get_physical_plan(report))
    assert collect_sorted_rows(report, "doc_id", "size", "text_crc32")[:2] == [
        (0, 16, 0),
        (1, 18, 235179326),
    ]
    assert set(
        collect_sorted_rows(report.filter("grown_shard != shard"), "grown_shard")
    ) == {(40,)}
    assert_contiguous_slots(report)
