"""Tests for the prefix trie against a dictionary of prefixes. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from quayside.llm import prefix_trie as module
from quayside.llm.prefix_trie import build_prefix_trie
from quayside.operators.frames import create_small_df
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_turns_df(spark, rows):
    return create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def digest(*ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_trie(rows, turnless=()):
    paths = dict.fromkeys(turnless, ())
    normalized_rows = [
        (c, turn is not None, turn, role or "", text or "")
        for c, turn, role, text in rows
    ]
    for conv_id, *_, role, text in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        paths[conv_id] = (*paths.get(conv_id, ()), (role, text))
    ids_by_prefix = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)

    def count_words(node):
        return len(re.findall(r"[^ \t-\r]+", node[-1][1])) if node else 0

    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_words = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_words[node[:depth]] += (len(ids) - 1) * count_words(node)
    return sorted(
        (
            min(ids),
            len(node),
            min(ids_by_prefix[node[:-1]]) if node else None,
            len(ids),
            child_counts[node],
        )
        + (
            leaf_counts[node],
            saved_words[node],
            digest(*[c for c in ids if paths[c] == node]),
            count_words(node),
        )
        for node, ids in ids_by_prefix.items()
    )


def generate_branching_chats(rng):
    """Generate short chats from a few distinct turns (a third identical) and long chats that diverge late."""
    turn_pool = [("user", "hi"), ("bot", "hi"), ("user", "tell me\nmore"), ("bot", "")]
    paths = [
        rng.choices(turn_pool, [6, 1, 2, 1], k=rng.randint(1, 6)) for _ in range(300)
    ]
    paths += [turn_pool[:3]] * 150
    shared_prefix = rng.choices(turn_pool, k=150)
    paths += [
        shared_prefix[: rng.randint(90, 150)] + rng.choices(turn_pool, k=2)
        for _ in range(12)
    ]
    ids = rng.sample(range(-50, 100_000), len(paths))
    chats = zip(ids, paths, strict=True)
    rows = [(c, 10 * n, *turn) for c, path in chats for n, turn in enumerate(path)]
    rng.shuffle(rows)
    return rows


def test_small_trie_matches_hand_computed_result(spark):
    chats = {
        7: ["be brief", "why"],
        30: ["be brief"],
        4: ["be brief", "how so"],
        10: ["be brief"],
    }
    rows = [
        (c, n, "user", text)
        for c, texts in chats.items()
        for n, text in enumerate(texts)
    ]
    assert collect_sorted_rows(build_prefix_trie(make_turns_df(spark, rows))) == [
        (4, 0, None, 4, 1, 2, 6, digest(), 0),
        (4, 1, 4, 4, 2, 2, 6, hashlib.sha256(b"10,30").hexdigest(), 2),
        (4, 2, 4, 1, 0, 1, 0, digest(4), 2),
        (7, 2, 4, 1, 0, 1, 0, digest(7), 1),
    ]


@pytest.mark.parametrize(
    ("tasks", "shard_turns"), [(1, 10**6), (1, 8000), (5, 600), (5, 100)]
)
def test_trie_is_independent_of_sharding(
    spark, configure, monkeypatch, tasks, shard_turns
):
    configure({"spark.sql.shuffle.partitions": tasks})
    rows = generate_branching_chats(random.Random(shard_turns))
    original_range_shards = module._range_shards
    shard_sizes = []

    def spy_range_shards(*args):
        shards = original_range_shards(*args)
        totals = (
            shards.selectExpr("shard", "size(words) AS size")
            .groupBy("shard")
            .sum("size")
        )
        shard_sizes[:] = [size for _, size in totals.collect()]
        return shards

    monkeypatch.setattr(module, "_range_shards", spy_range_shards)
    assert collect_sorted_rows(
        build_prefix_trie(make_turns_df(spark, rows), shard_turns=shard_turns)
    ) == reference_trie(rows)
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) <= max(shard_turns, 152)


def test_very_long_conversation_forms_single_branch(spark):
    long_chats_df = spark.range(20_000).selectExpr(
        "id % 2 AS conv_id", "id div 2 AS turn"
    )
    short_chats_df = spark.range(2, 5000).selectExpr("id AS conv_id", "0 AS turn")
    trie = build_prefix_trie(
        long_chats_df.union(short_chats_df).selectExpr(
            "*", "'user' AS role", "'go on' AS text"
        )
    )
    assert trie.count() == 10_001
    assert collect_sorted_rows(
        trie.filter("depth IN (1, 2, 10000)").drop("conv_id", "parent_conv_id")
    ) == [
        (1, 5000, 1, 1, 2 * (4999 + 9999), digest(*range(2, 5000)), 2),
        (2, 2, 1, 1, 2 * 9999, digest(), 2),
        (10_000, 2, 0, 1, 2, digest(0, 1), 2),
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        *[
            (1, None, None, None),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 0, "bot", "z"),
        ],
        *[
            (2, -5, "", ""),
            (2, 1, "bot", "z"),
            (2, 2, "user", "a"),
            (2, 3, "user", "b"),
        ],
        *[(3, 0, "user", "twice"), (3, 0, "user", "twice"), (4, 0, "user", "twice")],
        *[(5, 0, "ab", "c"), (6, 0, "a", "bc"), (None, 0, "user", "nobody's")],
        *[(7, 0, "u", LONG_TEXT), (8, 0, "u", LONG_TEXT), (9, 0, "u", f"{LONG_TEXT}!")],
    ]
    turns_df = with_conflicting_columns(make_turns_df(spark, rows)).selectExpr(
        "*", "1 AS path", "2 AS depth"
    )
    conversations_df = create_small_df(
        spark, [(1,), (50,), (50,), (-2,), (None,)], "conv_id long"
    )
    trie = collect_sorted_rows(build_prefix_trie(turns_df, conversations_df))
    assert trie == reference_trie(rows, turnless=[50, -2])
    assert (1, 4, 1, 2, 0, 1, 1, digest(1, 2), 1) in trie and trie[0][-2] == digest(
        -2, 50
    )


def test_empty_turns_return_root_only_if_conversations_exist(spark):
    assert build_prefix_trie(make_turns_df(spark, [])).isEmpty()
    root = build_prefix_trie(make_turns_df(spark, []), spark.range(3).toDF("conv_id"))
    assert collect_sorted_rows(root) == [(0, 0, None, 3, 0, 1, 0, digest(0, 1, 2), 0)]
