"""Weighted rendezvous hashing, in built-in functions only.

Every shard draws a number for a key, and the best draw wins (Thaler and Ravishankar, 1998; weights
as in Schindelhauer and Schomaker, 2005). A draw depends on nothing but the key and that shard. So a
new shard takes records only into itself, and a changed weight moves only that shard's records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.prefix_sums import RandomOrder


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """The shard of a key, as an index into ``weights``.

    Shards get keys in proportion to their weights, and a weight of 0 retires a shard without
    renumbering the others. Keys count as text, so their type may change. Null is one more key.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be above 0"
        )
    key_hash = F.xxhash64(F.lit(seed), key.cast("string"))

    def draw(weight: Column, shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12) + 0.5
        ) / 2.0**52
        return F.struct((weight / -F.ln(uniform)).alias("score"), shard.alias("shard"))

    return F.array_max(F.transform(F.lit([float(weight) for weight in weights]), draw))[
        "shard"
    ]


def number_repeats(
    records: DataFrame, name: str, key_col: str = "doc_id", tie_cols: Sequence[str] = ()
) -> DataFrame:
    """Number the records of each key from 0 as ``name``, in an order that ``tie_cols`` decide.

    As a tie column of ``assign_shards``, that number spreads a key's repeats over its shard.
    """
    order = RandomOrder(records, key_col, [key_col, *tie_cols], F.lit(1), seed=0)
    return order.with_sum_before(name)


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key_col: str = "doc_id",
    tie_cols: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each record's ``shard``, and its ``slot`` there: gapless from 0, in a random order.

    Slots are counted by many tasks, however large a shard or frequent a key is. Records with the
    same key, null included, share a shard and get a slot each; name ``tie_cols`` that tell them
    apart to have the same slots in every run. Other columns, texts included, pass through unread,
    except that namesakes of the two new ones are replaced. No records give no rows.
    """
    placed = records.withColumn(
        "shard", rendezvous_shard(F.col(key_col), weights, seed)
    )
    order = RandomOrder(placed, "shard", [key_col, *tie_cols], F.lit(1), seed)
    return order.with_sum_before("slot")
