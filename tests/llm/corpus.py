"""Small test corpora. All texts, including the low-quality ones, are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.frames import create_small_df

_SYLLABLES = "ka lo mi ra te su no vé da ßi po an er ül".split()
_STOPWORDS = "the of and to in a is".split()

LONG_TEXT = " ".join(f"w{n * n % 50_021}" for n in range(150_000))

# Null, empty, blank and very long texts; a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r "),
    (4, "one"),
    (5, "Zébra 工房 \U0001f4e6\u00a0no break\x00nul"),
    (6, LONG_TEXT),
    (7, "x" * 30_000),
    (8, "a row that is there twice"),
    (8, "a row that is there twice"),
    (9, "two texts"),
    (9, "under one id"),
    (None, "a text without an id"),
    (None, None),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """identity _identity _measured _group _range _key _amount _carry _plan _copy key node
    row rank size offset taken target epoch shard slot fingerprint strength score n_words n_tokens
    detections kept doc payload name content position values id group weight""".split()


def prose(draw: random.Random, words: int) -> str:
    def generate_word() -> str:
        if draw.random() < 0.3:
            return draw.choice(_STOPWORDS)
        syllables = draw.choices(_SYLLABLES, k=draw.randint(2, 4))
        return "".join(syllables) + draw.choice([""] * 9 + ["."])

    return " ".join(generate_word() for _ in range(words))


def junk(draw: random.Random, words: int) -> str:
    text = prose(draw, words)
    uppercase_text = text.upper().replace(" ", "!! ")
    asterisk_text = text.replace(" ", "*** ")
    return draw.choice(
        [
            uppercase_text,
            asterisk_text,
            text.replace(" ", " | "),
            (prose(draw, 2) + " ") * words,
        ]
    )


def apply_random_edits(draw: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in draw.sample(range(len(words)), num_edits):
        words[index] = f"edit{draw.randrange(3)}"
    return " ".join(words)


def generate_templated_texts(
    draw: random.Random, count: int, slots: int, values: int
) -> list[str]:
    """Generate texts from one template of about 200 words, with ``values`` choices per slot."""
    *parts, suffix = [prose(draw, 200 // (slots + 1)) for _ in range(slots + 1)]
    filled_parts = (
        [f"{part} v{draw.randrange(values)}" for part in parts] for _ in range(count)
    )
    return [" ".join([*segments, suffix]) for segments in filled_parts]


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CONFLICTING_COLUMNS, "odd. name"]}
    )


def count_rows_per_task(df: DataFrame) -> list[int]:
    partition_ids_df = df.select(F.spark_partition_id().alias("task"))
    return [count for _, count in partition_ids_df.groupBy("task").count().collect()]


def write_table(folder: Path, name: str, rows, **column_types: pa.DataType) -> str:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(column_types)),
        folder / f"{name}.parquet",
    )
    return str(folder)


def write_corpus(folder: Path, docs=(), labels=(), benchmark=(), pages=()) -> str:
    """Write documents (id, text, source), labels (id, quality), benchmark items and pages."""
    long_type, string_type = pa.int64(), pa.string()
    rows = [
        (doc_id, text, "xx", source, text and len(text) or 0)
        for doc_id, text, source in docs
    ]
    column_types = {
        "doc_id": long_type,
        "text": string_type,
        "lang": string_type,
        "source": string_type,
        "n_chars": long_type,
    }
    write_table(folder, "documents", rows, **column_types)
    write_table(folder, "labels", labels, doc_id=long_type, quality=pa.int32())
    write_table(folder, "benchmark", benchmark, item_id=long_type, text=string_type)
    return write_table(
        folder, "pages", pages, page_id=long_type, url=string_type, html=string_type
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its component, using label propagation."""
    component_ids = {node: node for node in nodes}
    edges = list(edges)
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
