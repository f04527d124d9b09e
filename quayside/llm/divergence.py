"""Measure vocabulary divergence between the sources of a language and find their distinctive terms.

A *group* is a (language, source) pair. Each vocabulary term has a *share* in each group: its
smoothed relative frequency, as an integer scaled by 10^9. Shares are compared using Pearson's
chi-squared terms. All arithmetic uses integers, so results do not depend on partitioning.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.frames import broadcast_if_small, store
from quayside.llm.tasks import Batches, map_batches, sanitize_text, text_slices
from quayside.llm.term_sort import count_terms_in_long_text, count_terms
from quayside.operators.frames import union_all
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import temporary_folder

SCALE = 10**9
SORT_BUFFER_BYTES = 4 << 20
_GROUP_COLS = ["lang", "source"]


def term_counts(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    sorted_bytes: int = SORT_BUFFER_BYTES,
) -> DataFrame:
    """Return ``count`` and document frequency (``n_docs``) per ``lang``, ``source`` and ``term``.

    Tasks sort about ``sorted_bytes`` of text at a time, splitting longer texts, and only the counts
    are shuffled. Nulls and duplicate rows are handled as in ``source_divergence``.
    """
    texts = _select_text_columns(docs, lang=lang_col, source=source_col, text=text_col)
    schema = "lang string, source string, term string, count long, n_docs long"
    counts = map_batches(texts, partial(_count_batches, sorted_bytes), schema)
    sums = [F.sum(name).alias(name) for name in ("count", "n_docs")]
    return counts.groupBy(*_GROUP_COLS, "term").agg(*sums)


def source_divergence(
    docs: DataFrame,
    least_documents: int = 3,
    top_terms: int = 200,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Compute pairwise source divergence and each source's most overrepresented terms.

    Output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary is the V terms found in at least ``least_documents`` of its documents.
    Given N total occurrences of these terms, a term with count c has the share
    1 + floor(10^9 (c + 1) / (N + V)). The distance from a group's share p to another share q is
    floor((p - q)^2 / q).

    - When ``part`` is ``pair``, the item is another source of the same language, and the value is
      that distance summed over the vocabulary.
    - When ``part`` is ``term``, the item is a term with a higher share in the group than in the
      language overall, and the value is that distance. Only the ``top_terms`` largest are returned.

    Ranks start at 1 per group and part, ordered by value descending, then by item in byte order.
    Null texts, languages and sources are treated as empty strings, and groups with no terms are
    still compared. Texts are never truncated and rows are not deduplicated. Other columns are not
    read. Empty input produces an empty result.
    """
    with temporary_folder(docs.sparkSession) as tmp_dir:
        counts = term_counts(docs, text_col, lang_col, source_col)
        vocab_counts = store(_filter_by_doc_frequency(counts, least_documents), tmp_dir)
        groups = store(
            _group_stats(
                _select_text_columns(docs, lang=lang_col, source=source_col),
                vocab_counts,
            ),
            tmp_dir,
        )
        shares = lookup_join(vocab_counts, groups, _GROUP_COLS, "inner").selectExpr(
            "*",
            f"{_share('count', 'mass')} AS p",
            f"{_share('lang_count', 'lang_mass')} AS q",
        )
        term_scores = shares.filter("p > q").selectExpr(
            *_GROUP_COLS, "term AS item", f"{_chi_square_term_sql('p', 'q')} AS value"
        )
        distinctive_terms = _ranked(term_scores, "term").filter(
            F.col("rank") <= top_terms
        )
        return store(
            _ranked(_pair_distances(shares, groups), "pair").union(distinctive_terms)
        )


def _select_text_columns(docs: DataFrame, **columns: str) -> DataFrame:
    return docs.select(
        [sanitize_text(column).alias(name) for name, column in columns.items()]
    )


def _count_batches(sorted_bytes: int, batches: Batches) -> Batches:
    for batch in batches:
        is_long = pc.greater(pc.binary_length(batch["text"]), sorted_bytes)
        for idx in pc.indices_nonzero(is_long).to_pylist():
            yield from _with_group_labels(
                count_terms_in_long_text(batch["text"][idx], sorted_bytes), batch[idx:]
            )
        short_docs = batch.filter(pc.invert(is_long)).sort_by(
            [(name, "ascending") for name in _GROUP_COLS]
        )
        for chunk in (
            short_docs[span] for span in text_slices(short_docs["text"], sorted_bytes)
        ):
            langs, sources = (
                chunk[name].dictionary_encode().indices.to_numpy()
                for name in _GROUP_COLS
            )
            is_group_start = (np.diff(langs, prepend=-1) != 0) | (
                np.diff(sources, prepend=-1) != 0
            )
            group_starts = np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]
            yield from _with_group_labels(
                count_terms(chunk["text"].cast(pa.string()), group_starts), chunk
            )


def _with_group_labels(counts: pa.Table, batch: pa.RecordBatch) -> Batches:
    """Replace ``group``, a row index into ``batch``, with that row's language and source."""
    labels = pa.table(batch.select(_GROUP_COLS)).take(counts["group"])
    counts = counts.select(["term", "count", "n_docs"])
    return pa.table(
        labels.columns + counts.columns, _GROUP_COLS + counts.column_names
    ).to_batches()


def _filter_by_doc_frequency(counts: DataFrame, least_documents: int) -> DataFrame:
    """Keep terms that occur in at least ``least_documents`` documents of their language.

    Frequent terms do not cause skew: each window partition has at most one row per source.
    """
    by_lang_term = Window.partitionBy("lang", "term")
    totals = {
        "lang_count": F.sum("count").over(by_lang_term),
        "n_docs": F.sum("n_docs").over(by_lang_term),
        "is_first": F.col("source") == F.min("source").over(by_lang_term),
    }
    return (
        counts.withColumns(totals)
        .filter(F.col("n_docs") >= least_documents)
        .drop("n_docs")
    )


def _group_stats(labels: DataFrame, vocab_counts: DataFrame) -> DataFrame:
    """Return per-group stats: group and language ids, N + V of both, and an absent term's share."""
    group_totals = (
        union_all([labels, vocab_counts.select(*_GROUP_COLS, "count", "is_first")])
        .groupBy(_GROUP_COLS)
        .agg(
            F.expr("coalesce(sum(count), 0) AS total"),
            F.expr("count_if(is_first) AS firsts"),
        )
        .withColumn("group", F.monotonically_increasing_id())
    )
    over_lang = "OVER (PARTITION BY lang)"
    return group_totals.selectExpr(
        *_GROUP_COLS,
        "group",
        f"min(group) {over_lang} AS lang_no",
        f"sum(firsts) {over_lang} AS n_terms",
        f"total + sum(firsts) {over_lang} AS mass",
        f"sum(total + firsts) {over_lang} AS lang_mass",
    ).selectExpr("*", f"{_share('0L', 'greatest(mass, 1)')} AS absent")


def _pair_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the distance from each group to every other source (``item``) of its language.

    To avoid materializing absent terms, start from a baseline where both groups lack every term.
    A term present in either group adds a correction that depends only on its share, so terms are
    pre-aggregated by share. Only terms present in both groups are joined, to add the residual left
    by those two corrections.
    """
    left_cols = ["lang_no", "group", "absent", "p"]
    right_cols = ["lang_no", "group AS other", "absent AS other_absent", "p AS q"]
    baseline = _chi_square_term_sql("absent", "other_absent")
    left_delta = f"{_chi_square_term_sql('p', 'other_absent')} - {baseline}"
    right_delta = f"{_chi_square_term_sql('absent', 'q')} - {baseline}"
    residual = f"{_chi_square_term_sql('p', 'q')} - ({left_delta}) - ({right_delta}) - {baseline}"

    # The next joins fan out, so set an explicit partition count to prevent AQE coalescing.
    num_partitions = int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share_counts = (
        shares.groupBy(left_cols).count().repartition(num_partitions, "group", "p")
    )
    defaults = broadcast_if_small(
        groups.selectExpr(*left_cols[:3], "absent AS p", "n_terms")
    )

    def sum_by_pair(
        left: DataFrame, right: DataFrame, expr: str, *extra_keys: str
    ) -> DataFrame:
        joined = left.join(right, ["lang_no", *extra_keys]).filter("group != other")
        return joined.groupBy("group", "other").agg(F.expr(f"sum({expr}) AS value"))

    partial_sums = [
        sum_by_pair(defaults, defaults.selectExpr(right_cols), f"n_terms * {baseline}"),
        sum_by_pair(
            share_counts, defaults.selectExpr(right_cols), f"count * ({left_delta})"
        ),
        sum_by_pair(
            defaults,
            share_counts.selectExpr(*right_cols, "count"),
            f"count * ({right_delta})",
        ),
        sum_by_pair(
            shares.select(*left_cols, "term"),
            shares.selectExpr(*right_cols, "term"),
            residual,
            "term",
        ),
    ]
    sums = (
        union_all(partial_sums)
        .groupBy("group", "other")
        .agg(F.sum("value").alias("value"))
    )
    items = groups.selectExpr("group AS other", "source AS item")
    return (
        sums.join(groups, "group")
        .join(items, "other")
        .select(*_GROUP_COLS, "item", "value")
    )


def _ranked(df: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(_GROUP_COLS).orderBy(F.desc("value"), "item")
    )
    return df.select(
        *_GROUP_COLS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _share(count: str, denominator: str) -> str:
    """Build the SQL expression for a term's smoothed share.

    Decimal arithmetic is slow, so it is only used when the scaled count would overflow 64 bits.
    """
    long_sql, decimal_sql = (
        f"(({operand} + 1) * {SCALE}) DIV {denominator}"
        for operand in (count, f"CAST({count} AS DECIMAL(20, 0))")
    )
    return f"(1 + if({count} < {2**63 // SCALE - 1}, {long_sql}, {decimal_sql}))"


def _chi_square_term_sql(p: str, q: str) -> str:
    return f"((({p} - {q}) * ({p} - {q})) DIV {q})"
