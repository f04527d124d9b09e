"""End-to-end queries over the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables.

Each query takes a session and the directory containing those tables as Parquet. Output files are
written to the session's checkpoint directory. Tokenizers are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.decontamination import find_leaks
from quayside.llm.divergence import source_divergence
from quayside.llm.frames import store
from quayside.llm.jaccard_join import Similarity, jaccard_classes
from quayside.llm.licenses import active_detections, with_licenses
from quayside.llm.minhash import MinHash
from quayside.llm.mixing import plan_mix, word_count
from quayside.llm.near_duplicates import find_near_duplicates
from quayside.llm.quality import classify_quality
from quayside.llm.sharding import assign_shards, rendezvous_shard
from quayside.llm.tasks import Batches, map_batches
from quayside.llm.token_store import TokenStore, write_token_store
from quayside.llm.warc_reader import build_capture_index, read_warc
from quayside.llm.warc_writer import write_warc
from quayside.llm.wordpiece import read_vocabulary, with_token_counts
from quayside.operators.running import RangePartitionedRows
from quayside.sources.files import StoragePath
from quayside.sources.scratch import session_folder

SHARD_WEIGHTS = (1.0,) * 40
QUALITY_PASS_MARK = 0.3
# The plain names of the three most common licenses.
BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(
        (StoragePath(spark, location) / f"{name}.parquet").pattern
    )


def token_store_checksums(
    spark: SparkSession, location: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read each back through its index.

    Returns each document's global token position (``start``), ``n_tokens`` (including the end
    token, id 0), ``ids_crc32`` over its token ids as little-endian 32-bit integers, ``shard`` and
    ``offset``. Rows with a duplicate or null document id are kept, each with its own tokens.
    """
    written = write_token_store(
        read_table(spark, location, "documents"),
        str(session_folder(spark)),
        tokenizer_file or _tokenizer("byte_bpe_50k.json"),
        end_id=0,
    )
    tokens = TokenStore.open(written.uri)

    def add_checksums(batches: Batches) -> Batches:
        for batch in batches:
            token_ids = batch["ids"].to_numpy(zero_copy_only=False)
            crcs = pa.array(
                [zlib.crc32(ids.astype("<u4")) for ids in token_ids], pa.int64()
            )
            yield batch.drop_columns("ids").append_column("ids_crc32", crcs)

    locations = tokens.locate_all(spark)
    schema = (
        "key long, shard int, offset long, n_tokens long, start long, ids_crc32 long"
    )
    result = map_batches(
        locations, lambda rows: add_checksums(tokens.read_located(rows)), schema
    )
    return result.selectExpr(
        "key AS doc_id", "start", "n_tokens", "ids_crc32", "shard", "offset"
    )


def word_piece_counts(
    spark: SparkSession, location: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Count each document's words, greedy WordPiece tokens and out-of-vocabulary words."""
    vocabulary = read_vocabulary(vocabulary_file or _tokenizer("piece_bpe_32k.model"))
    counts = with_token_counts(read_table(spark, location, "documents"), vocabulary)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def near_duplicate_components(spark: SparkSession, location: str) -> DataFrame:
    """Assign documents to connected components at 85% similarity over five-word shingles."""
    return find_near_duplicates(
        read_table(spark, location, "documents"), MinHash(threshold=0.85)
    )


def shard_placement(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's ``shard`` and ``slot`` with 40 shards, and ``grown_shard`` with 41.

    ``size`` is the text length in bytes plus a 16-byte record header. Null text is treated as
    empty, so its checksum is 0. ``law`` indicates that the shard depends only on the key.
    """
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = read_table(spark, location, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = rendezvous_shard(F.col("doc_id"), [*SHARD_WEIGHTS, 1.0])
    return assign_shards(records, SHARD_WEIGHTS).withColumn(
        "grown_shard", rebalanced_shard
    )


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3 round-robin to the sources in code point order, nulls last."""
    sources = RangePartitionedRows.of(
        docs.select("source").distinct(), F.col("source").asc_nulls_last()
    )
    ranked = sources.with_sums({"rank": "1"}).rows
    return ranked.selectExpr("source", "(rank - 1) % 3 + 1 AS weight")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the word count ``taken`` per document for a corpus-sized mix of up to three epochs."""
    docs = read_table(spark, location, "documents")
    sizes = store(docs.select("doc_id", "source", word_count("text").alias("size")))
    plan = plan_mix(sizes, cycling_weights(sizes), max_epochs=3)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "offset"
    )


def license_findings(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's base phrase positions and labels, plus ``labels`` for all findings.

    A base phrase is counted even if a longer detection suppresses it. ``score`` is the highest
    confidence among the detections behind the labels, or 0 if there are none.
    """
    scanned = with_licenses(
        read_table(spark, location, "documents").select("doc_id", "text")
    )
    base = F.filter(
        "detections", lambda detection: detection["phrase"].isin(*BASE_LICENSE_PHRASES)
    )
    scanned = scanned.withColumns(
        {"base": base, "evidence": F.concat(base, active_detections("detections"))}
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        _join_distinct_labels("base.label").alias("base_labels"),
        _join_distinct_labels("evidence.label").alias("labels"),
        F.coalesce(F.array_max("evidence.confidence"), F.lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's index entry."""
    output_dir = str(session_folder(spark))
    write_warc(read_table(spark, location, "pages"), output_dir)
    return build_capture_index(
        read_warc(spark, output_dir, with_payloads=False)
    ).selectExpr(
        "bigint(page_id) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(original_page_id) AS refers_to",
        "status",
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality ``score`` and whether it was ``held_out`` from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, location, "labels").filter(~held_out)
    docs = read_table(spark, location, "documents")
    return classify_quality(docs, labels, pass_mark=QUALITY_PASS_MARK).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.col("accepted").cast("int").alias("predicted"),
        "strength",
    )


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item that it contains."""
    docs, benchmark = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def trigram_classes(spark: SparkSession, location: str) -> DataFrame:
    """Cluster documents by exact Jaccard similarity of at least 90% over three-word shingles."""
    docs = read_table(spark, location, "documents")
    return jaccard_classes(docs, Similarity(threshold=0.9, shingle_words=3))


def source_divergences(spark: SparkSession, location: str) -> DataFrame:
    """Return each source's pairwise divergences and top 200 distinctive terms, per language."""
    return source_divergence(read_table(spark, location, "documents"))


def _join_distinct_labels(labels_col: str) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels_col)), ",")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
