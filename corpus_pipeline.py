"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the
session's checkpoint directory and read back, so executor loss never recomputes an earlier stage.

Every stage processes full texts of any length, passes extra columns through, accepts null and
duplicate ids, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.decontamination import drop_contaminated
from quayside.llm.frames import store, unique_column_name
from quayside.llm.minhash import MinHash
from quayside.llm.mixing import mix_documents
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.quality import drop_low_quality_documents
from quayside.llm.queries import SHARD_WEIGHTS, cycling_weights, read_table
from quayside.llm.sharding import assign_shards, number_repeats
from quayside.sources.scratch import session_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality ranker trained on the ``labels`` table.

    Null texts are scored as empty, and identical texts get the same result. If there are no labels,
    all rows are kept.
    """
    return drop_low_quality_documents(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Duplicate rows are reduced to one. Null texts and texts with no words are not clustered and are
    always kept.
    """
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with weights 1, 2, 3, 1, ..., using the input's total word count as the budget.

    A document appears once per epoch, for up to three epochs. ``n_chars`` is recomputed because
    each source's last document is truncated to fit the budget. A null source is treated as its own
    source, and texts with no words are dropped.
    """
    epoch_col = unique_column_name(docs, "epoch")
    mixed = mix_documents(
        docs, cycling_weights(docs), max_epochs=3, epoch_col=epoch_col
    )
    return mixed.drop(epoch_col).withColumn("n_chars", F.length("text").cast("long"))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` (one of 40) and a ``slot``.

    Rows with the same id, including null, share a shard. Each epoch of a document gets an
    independent slot, so a trainer does not read the copies consecutively.
    """
    repeat_col = unique_column_name(docs, "repeat")
    numbered = number_repeats(docs, repeat_col, tie_cols=["text"])
    return assign_shards(numbered, SHARD_WEIGHTS, tie_cols=[repeat_col]).drop(
        repeat_col
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, deleting each checkpoint once the next one is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        checkpoint_dir = session_folder(spark)
        docs = store(stage(spark, docs, sf_dir), checkpoint_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = checkpoint_dir
    return docs
