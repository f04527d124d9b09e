"""Tests for the generic operators against plain Python implementations and under data skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.operators.frames import create_small_df
from quayside.operators.graph import find_connected_components
from quayside.operators.joins import as_of_join, lookup_join
from quayside.operators.recurrence import with_recurrence
from quayside.operators.running import RangePartitionedRows
from quayside.reports import discover_queries
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows


def test_running_totals_continue_across_partitions_of_skewed_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 4 + ["a", None]), n, rng.randint(-9, 9))
        for n in range(2000)
    ]
    partitioned = RangePartitionedRows.of(
        create_small_df(spark, rows, "g string, n int, x int"), "g", "n"
    )
    result = (
        partitioned.with_sums({"total": "x"}, by=["g"])
        .with_earlier_max({"previous": "n"}, by=["g"])
        .with_sums({"position": "1"})
    )

    expected, totals, previous = [], Counter(), {}
    for position, (group, n, x) in enumerate(
        sorted(rows, key=lambda row: row[0] or ""), 1
    ):
        totals[group] += x
        expected.append((n, totals[group], previous.get(group), position))
        previous[group] = n
    assert collect_sorted_rows(
        result.rows, "n", "total", "previous", "position"
    ) == sorted(expected)

    partition_sizes = partitioned.rows.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < len(rows) / 4


@pytest.mark.parametrize(
    "name",
    [
        "supplier_ranking",
        "sku_defect_ranking",
        "abc_reclassification",
        "event_stock_ledger",
        "fifo_stock_age",
        "supplier_catalog_history",
    ],
)
def test_rankings_and_ledgers_match_sql_with_many_partitions(
    spark, configure, unruly_data, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert (
        assert_matches_sql(
            discover_queries()[name](spark, unruly_data), name, unruly_data
        )
        > 0
    )


def test_lookup_join_enables_aqe_skew_join_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    lookup_df = spark.range(5000).groupBy(F.expr("id % 1000 AS key")).count()

    def uses_skew_join(joined_df):
        result_df = joined_df.groupBy("key").agg(F.sum("id"), F.sum("count"))
        assert sum(row[2] for row in result_df.collect()) == 5 * 90_000
        return "skew=true" in get_physical_plan(result_df)

    assert uses_skew_join(lookup_join(skewed_df, lookup_df, "key"))
    assert not uses_skew_join(skewed_df.join(lookup_df, "key", "left"))


def test_as_of_join_matches_latest_row_on_or_before_date(spark):
    left_df = create_small_df(
        spark, [("a", 1), ("a", 2), ("a", 4), ("a", 6), ("b", 9)], "k string, d int"
    )
    right_rows = [("a", 2, 20), ("a", 5, None), ("c", 1, 1)]
    joined_df = as_of_join(
        left_df, create_small_df(spark, right_rows, "k string, d int, v int"), "k", "d"
    )
    assert [v for _, _, v in collect_sorted_rows(joined_df)] == [
        None,
        20,
        20,
        None,
        None,
    ]


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(100), 100)
    star = [(500, leaf) for leaf in range(400, 450)]
    edges_df = create_small_df(
        spark, [*zip(chain, chain[1:]), *star, *star, (900, 900)], "a int, b int"
    )
    assert collect_sorted_rows(find_connected_components(edges_df), "node", "root") == [
        *[(node, 0) for node in range(1, 100)],
        *[(node, 400) for node in [*range(401, 450), 500]],
    ]


def test_recurrence_continues_across_arrow_batches_and_resets_per_group(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(0)
    rows = [
        (g, n, rng.choice([0.0, 0.5, 0.99]), rng.random())
        for g in "abc"
        for n in range(40)
    ]
    df = create_small_df(spark, rows[::-1], "g string, n int, a double, b double")
    result_df = with_recurrence(
        df, "y", by="g", order="n", first="100", factor="a", offset="b"
    )

    expected = []
    for _, n, factor, offset in rows:
        expected.append(factor * expected[-1] + offset if n else 100)
    assert [
        y for _, _, y in collect_sorted_rows(result_df, "g", "n", "y")
    ] == pytest.approx(expected)
