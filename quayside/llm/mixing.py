"""Mix data sources to target weights with exact token counts.

Each source gets a token budget, which is filled with as many full epochs as fit. The remainder is a
prefix of the source in hash-shuffled order, truncated where the running total reaches the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import store, unique_column_name
from quayside.llm.prefix_sums import RandomOrder

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total: int | None = None,
    max_epochs: int = 3,
    size_col: str = "size",
    source_col: str = "source",
    id_cols: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens each document contributes to a mix of ``total`` tokens.

    ``weights`` has ``source`` and ``weight`` columns; ``total`` defaults to the corpus size. Each
    source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the other
    sources by weight. These columns are added, replacing any of the same name:

    - ``source_size`` and ``target``: the source's available and target token counts;
    - ``offset``: tokens before the document, in a random order based on ``id_cols`` and ``seed``;
    - ``taken``: the document's tokens across all epochs. Sums to the rounded target per source.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for one source are summed. A null or negative size counts as 0. Each row is a
    separate document, even if its id is null or duplicated. Empty input gives empty output.
    """
    if max_epochs < 1 or (total is not None and total < 0):
        raise ValueError(
            "max_epochs must be at least 1, and total must not be negative"
        )
    size = F.greatest(F.col(size_col).cast("long"), F.lit(0))
    order = RandomOrder(docs, source_col, [*id_cols, size_col], size, seed)
    plan_col = unique_column_name(docs, "_plan")
    targets = _allocate_token_budgets(
        order.totals(), weights, total, max_epochs
    ).select(F.struct("*").alias(plan_col))

    source_size = F.col(plan_col)["source_size"]
    target = F.col(plan_col)["target"]
    budget = F.round(target).cast("long")
    epoch_size = F.greatest(source_size, F.lit(1))
    remainder_tokens = F.least(
        size, F.greatest(budget % epoch_size - F.col("offset"), F.lit(0))
    )
    sampled_tokens = (
        F.call_function("div", budget, epoch_size) * size + remainder_tokens
    )
    return (
        order.with_sum_before("offset")
        .join(targets, F.col(source_col).eqNullSafe(F.col(plan_col)["source"]))
        .withColumns(
            {"source_size": source_size, "target": target, "taken": sampled_tokens}
        )
        .drop(plan_col)
    )


def _allocate_token_budgets(
    sizes: DataFrame, weights: DataFrame, total: int | None, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise tokens per unit weight until uncapped sources fill the mix."""
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = store(
        sizes.join(
            source_weights, F.col("group").eqNullSafe(F.col("source")), "left"
        ).selectExpr(
            "group AS source", "total AS source_size", "greatest(weight, 0d) AS weight"
        )
    )
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= capacity
        corpus_size, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        budget = corpus_size if total is None else total
        if (
            not uncapped_weight
            or (budget - capped_tokens) / uncapped_weight <= tokens_per_weight
        ):
            target = F.least(weight * tokens_per_weight, capacity.cast("double"))
            return sources.select("source", "source_size", target.alias("target"))
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    total: int | None = None,
    max_epochs: int = 3,
    text_col: str = "text",
    source_col: str = "source",
    id_cols: Sequence[str] = ("doc_id",),
    epoch_col: str = "epoch",
    seed: int = 0,
) -> DataFrame:
    """Build the mix, counting words as tokens, with one row per sampled document and epoch.

    The document that crosses a source's budget is truncated after the last word that fits. Null
    texts and texts with no words are dropped. ``epoch_col`` holds the zero-based epoch and replaces
    any column of the same name; other columns pass through. See ``plan_mix`` for other behaviour.
    """
    packed = docs.select(
        F.struct("*").alias("doc"),
        F.col(source_col).alias("source"),
        F.xxhash64(*id_cols, text_col).alias("doc_id"),
        word_count(text_col).alias("size"),
    )
    planned = plan_mix(packed, weights, total, max_epochs, seed=seed).filter(
        "taken > 0"
    )
    copy_col = unique_column_name(docs, "_copy")
    copies = planned.withColumn(
        "epoch", F.expr("explode(sequence(0, (taken - 1) div size))")
    )
    copies = copies.select(
        "doc.*",
        F.expr("struct(epoch, size, taken - epoch * size AS room)").alias(copy_col),
    )
    remaining_words = F.col(copy_col)["room"]
    truncated = F.array_join(
        F.slice(F.split(text_col, _WORD_END), 1, remaining_words.cast("int")), ""
    )
    text = F.when(remaining_words < F.col(copy_col)["size"], truncated).otherwise(
        F.col(text_col)
    )
    return copies.withColumns(
        {text_col: text, epoch_col: F.col(copy_col)["epoch"]}
    ).drop(copy_col)
