"""Round-trip tests for the token store, using the tokenizer itself as the reference."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import perfect_hash
from quayside.llm.encoding import Encoder
from quayside.llm.memo import WordCache
from quayside.llm.queries import token_store_checksums
from quayside.llm.token_store import TokenStore, write_token_store
from quayside.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    count_rows_per_task,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

EDGE_CASE_CHARS = [*" \n\t\r\v\x1c\x85\u00a0\u2003\u3000aZ7.,'é工\U0001f4e6"]
EDGE_CASE_CHARS += ["'s", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return str(tokenizer_dir / "byte_bpe_50k.json")


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(tokenizer_dir, name):
    encoder = Encoder((tokenizer_dir / name).read_text(encoding="utf-8"))
    encode = load_reference_encoder(tokenizer_dir / name)

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=20).map("".join)
            | st.text()
        )
    )
    @example(["a\n\n", "", "b  ", "c"])
    def assert_matches_reference(texts):
        encoded = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        assert [ids.tolist() for ids in encoded.lists()] == list(map(encode, texts))

    assert_matches_reference()


def test_full_cache_evicts_rare_words_and_returns_correct_values():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, max_bytes=400)
    for i in range(100):
        words = [f"rare {i}", "frequent"]
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    cache(pa.array(["rare 0"]))
    assert (cache_misses.count("frequent"), cache_misses.count("rare 0")) == (1, 2)


@pytest.mark.parametrize("n_keys", [1, 2, 3, 10, 1000, 100_000])
def test_perfect_hash_fills_every_slot_exactly_once(n_keys):
    buckets, hashes = np.random.default_rng(n_keys).integers(
        0, 2**64, (2, n_keys), np.uint64
    )
    pilots = perfect_hash.find_pilots(buckets, hashes)
    slots = perfect_hash.slot_indices(
        hashes, pilots[perfect_hash.bucket_indices(buckets, n_keys)], n_keys
    )
    assert sorted(slots) == list(range(n_keys))


def test_shards_store_raw_token_ids_in_key_order_and_support_key_lookup(
    spark, tmp_path, tokenizer_file, many_small_tasks
):
    rng = random.Random(0)
    encode = load_reference_encoder(tokenizer_file)
    texts = {
        key: prose(rng, rng.randrange(40)) for key in rng.sample(range(-500, 500), 300)
    }
    store_dir = tmp_path / "token store [1]"
    docs_df = documents(spark, texts.items())
    written_store = write_token_store(
        docs_df, str(store_dir), tokenizer_file, 0, keys_per_part=20
    )

    expected = {key: [*encode(texts[key]), 0] for key in sorted(texts)}
    shards = [
        np.fromfile(file, "<u2") for file in sorted((store_dir / "shards").iterdir())
    ]
    token_stream = np.concatenate(shards).tolist()
    assert len(shards) == 5 and token_stream == [
        token for ids in expected.values() for token in ids
    ]

    store = TokenStore.open(written_store.uri)
    assert {key: store.get(key).tolist() for key in texts} == expected
    assert all(store.get(key) is None for key in range(500, 700))

    lookup_keys_df = spark.range(-700, 700).union(spark.range(-700, 700))
    fetched_rows = store.fetch(lookup_keys_df, "id").collect()
    assert sorted(row.key for row in fetched_rows) == sorted([*texts, *texts])
    for row in fetched_rows:
        assert (
            row.ids
            == expected[row.key]
            == token_stream[row.start : row.start + row.n_tokens]
        )


def test_writes_all_edge_case_rows_and_returns_first_row_per_key(
    spark, tmp_path, tokenizer_file
):
    encode = load_reference_encoder(tokenizer_file)
    eos_id = 70_000
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    store = write_token_store(docs_df, str(tmp_path), tokenizer_file, eos_id)
    assert store.id_type == "<u4"
    assert sum(store.shard_sizes) == sum(
        len(encode(text)) + 1 for _, text in EDGE_CASE_ROWS
    )
    assert store.keys(spark).count() == len(EDGE_CASE_ROWS)
    for key, text in dict(reversed(EDGE_CASE_ROWS[:-2])).items():
        assert store.get(key).tolist() == [*encode(text), eos_id]
    assert store.fetch(docs_df, "doc_id").count() == len(EDGE_CASE_ROWS) - 2
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path), tokenizer_file, eos_id)


def test_duplicate_rows_are_distributed_across_shards(
    spark, tmp_path, tokenizer_file, many_small_tasks
):
    docs_df = documents(spark, [(1, "hello")] * 1000).repartition(10)
    store = write_token_store(docs_df, str(tmp_path), tokenizer_file, 0)
    assert sum(store.shard_sizes) == 2000 and max(store.shard_sizes) <= 800
    assert store.get(1).tolist() == [31373, 0]


def test_hot_key_lookups_are_distributed_across_tasks(spark, tmp_path, tokenizer_file):
    store = write_token_store(
        documents(spark, [(1, "hello")]), str(tmp_path), tokenizer_file, 0
    )
    rows_per_task = count_rows_per_task(
        store.locate(spark.range(50_001).selectExpr("1L AS key"))
    )
    assert sum(rows_per_task) == 50_001 and max(rows_per_task) < 25_000


def test_supports_string_keys_and_empty_input(spark, tmp_path, tokenizer_file):
    docs_df = create_small_df(spark, [("é/1", "hello")], "url string, body string")
    store = write_token_store(
        docs_df, str(tmp_path / "one"), tokenizer_file, 0, "url", "body"
    )
    assert (
        store.get("é/1").tolist()
        == store.fetch(docs_df, "url").first().ids
        == [31373, 0]
    )

    empty_store = write_token_store(
        documents(spark, []), str(tmp_path / "none"), tokenizer_file, 0
    )
    assert (
        empty_store.get(1) is None and empty_store.fetch(spark.range(3), "id").isEmpty()
    )
    assert Path(tmp_path, "none", "manifest.json").exists()


def test_stored_token_checksums_match_reference_encoding(
    spark, tmp_path, tokenizer_file
):
    rows = [
        (-2, None, "s"),
        (3, "a", "s"),
        (3, "a", "s"),
        (3, "another", "s"),
        (7, "b  c\n", "s"),
    ]
    rows += [(None, None, "s"), (None, "without an id", "s")]
    encode = load_reference_encoder(tokenizer_file)
    expected = []
    offset = 0
    for key, text, _ in rows:
        ids = np.array([*encode(text), 0], "<u4")
        expected.append((key, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    checksums_df = token_store_checksums(spark, write_corpus(tmp_path, rows[::-1]))
    assert (
        collect_sorted_rows(checksums_df, "doc_id", "start", "n_tokens", "ids_crc32")
        == expected
    )
