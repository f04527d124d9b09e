"""Document quality scoring, trained on pairwise preferences and thresholded at a corpus quantile.

In the Bradley-Terry model (1952), the odds that one document is preferred to another are the
exponential of the difference of their *strengths*. Here a strength is a sum of piecewise linear
functions, one per text feature, so it is fitted by logistic regression on feature differences.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import identity, join_on_identity, store
from quayside.llm.quality_features import FEATURES, text_features
from quayside.llm.tasks import with_text_fields
from quayside.operators.frames import create_small_df

log = logging.getLogger(__name__)

MAX_PAIRS = 20_000
_KNOT_QUANTILES = (0.0, 0.1, 0.3, 0.5, 0.7, 0.9, 1.0)
# Strengths are bounded and quantized to this resolution, which keeps their cardinality low.
_STEPS_PER_UNIT = 256


@dataclass(frozen=True)
class QualityRanker:
    """Piecewise linear model holding each feature's knots and its contribution at each knot."""

    knots: list[np.ndarray]
    heights: list[np.ndarray]

    def strengths(self, features: np.ndarray) -> np.ndarray:
        curves = zip(features.T, self.knots, self.heights, strict=True)
        total = sum(
            np.interp(values, knots, heights) for values, knots, heights in curves
        )
        return np.round(total * _STEPS_PER_UNIT) / _STEPS_PER_UNIT

    def with_strength(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``strength`` column, computed solely from the full text.

        Null text is treated as empty. Rows are scored independently and other columns are kept.
        """
        return with_text_fields(
            docs,
            text_col,
            lambda texts: [self.strengths(text_features(texts))],
            "strength double",
        )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    penalty: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityRanker:
    """Fit a ranker on preference pairs of ``winner`` and ``loser`` document ids.

    Pairs with a null or unknown id are skipped, and duplicate pairs are kept. At most ``max_pairs``
    are sampled by hash, and only their documents' features are collected to the driver.
    ``penalty`` is the L2 regularization weight. If several texts share an id, the one with the
    greatest feature array is used. With no valid pairs, a warning is logged and all strengths
    are 0.
    """
    pairs = preferences.select("winner", "loser")
    for side in pairs.columns:
        pairs = pairs.join(docs.select(F.col(id_col).alias(side)), side, "left_semi")
    pairs = (
        pairs.sort(F.xxhash64("winner", "loser"), "winner", "loser")
        .limit(max_pairs)
        .toArrow()
    )
    if not len(pairs):
        log.warning(
            "no preference is between two of these documents, so all of them rank alike"
        )
        return QualityRanker(
            [np.zeros(1)] * len(FEATURES), [np.zeros(1)] * len(FEATURES)
        )
    ids = pa.chunked_array(
        pairs["winner"].chunks + pairs["loser"].chunks, pairs["winner"].type
    )
    train_ids = F.broadcast(
        docs.sparkSession.createDataFrame(pa.table({"id": ids.unique()}))
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vectors = with_text_fields(
        texts.join(train_ids, "id", "left_semi"),
        "text",
        lambda texts: [pa.array(list(text_features(texts)))],
        "features array<double>",
    )
    deduped = (
        vectors.groupBy("id")
        .agg(F.max("features").alias("features"))
        .orderBy("id")
        .toArrow()
    )

    id_to_row = {doc_id: row for row, doc_id in enumerate(deduped["id"].to_pylist())}
    id_pairs = zip(pairs["winner"].to_pylist(), pairs["loser"].to_pylist(), strict=True)
    row_pairs = [(id_to_row[winner], id_to_row[loser]) for winner, loser in id_pairs]
    features = np.stack(deduped["features"].to_numpy())
    return _fit_curves(features, *np.array(row_pairs).T, penalty)


def _fit_curves(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, penalty: float
) -> QualityRanker:
    knots = [np.unique(np.quantile(values, _KNOT_QUANTILES)) for values in features.T]
    # Each interval between knots gets a 0-to-1 ramp basis function with its own coefficient.
    basis = np.hstack(
        [
            np.clip((values[:, None] - points[:-1]) / np.diff(points), 0, 1)
            for values, points in zip(features.T, knots, strict=True)
        ]
    )
    wins = np.ones(len(winners))
    coefficients = _logistic_fit(basis[winners] - basis[losers], wins, wins, penalty)
    per_feature = np.split(
        coefficients, np.cumsum([len(points) - 1 for points in knots])[:-1]
    )
    return QualityRanker(
        knots, [np.cumsum([0, *increments]) for increments in per_feature]
    )


def _logistic_fit(
    inputs: np.ndarray, successes: np.ndarray, trials: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression coefficients with the damped Newton method."""

    def loss(coefficients: np.ndarray) -> float:
        logits = inputs @ coefficients
        log_loss = trials @ np.logaddexp(0, logits) - successes @ logits
        return log_loss + penalty * coefficients @ coefficients / 2

    coefficients = np.zeros(inputs.shape[1])
    for _ in range(100):
        probs = _sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (trials * probs - successes) + penalty * coefficients
        hessian = (inputs.T * (trials * probs * (1 - probs))) @ inputs
        step = np.linalg.solve(hessian + penalty * np.eye(len(gradient)), gradient)
        if step @ gradient < 1e-8:
            break
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def preferences_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample up to ``max_pairs`` pairs of a ``winner`` (``quality`` 1) and a ``loser`` (0)."""
    valid_labels = _unanimous_labels(labels)
    positives, negatives = (
        valid_labels.filter(F.col("is_good") == is_good)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max(max_pairs // 4, 1))
        .toArrow()["doc_id"]
        .to_pylist()
        for is_good in (True, False)
    )
    n_pairs = len(positives) * len(negatives)
    sampled = np.random.default_rng(0).choice(
        n_pairs, min(n_pairs, max_pairs), replace=False
    )
    pairs = [
        (positives[i // len(negatives)], negatives[i % len(negatives)]) for i in sampled
    ]
    id_type = valid_labels.schema["doc_id"].dataType.simpleString()
    return create_small_df(
        labels.sparkSession, pairs, f"winner {id_type}, loser {id_type}"
    )


def _unanimous_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    label_means = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("mean"))
    return label_means.filter("mean IN (0, 1)").selectExpr(
        "doc_id", "mean = 1 AS is_good"
    )


def strength_quantile(scored: DataFrame, quantile: float) -> float:
    """Return the ``strength`` threshold at ``quantile``, as closely as ties allow.

    The threshold is computed from exact counts. It is the midpoint between two adjacent strengths,
    so tied rows fall on the same side.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("the share must lie in [0, 1]")
    strengths, counts = _strength_histogram(scored, F.count("*"))
    if not len(strengths):
        return 0.0
    padded = np.concatenate([[strengths[0] - 1], strengths, [strengths[-1] + 1]])
    split_index = np.abs(np.cumsum([0, *counts]) - quantile * counts.sum()).argmin()
    return float(padded[split_index] + padded[split_index + 1]) / 2


def estimate_low_quality_share(scored: DataFrame, labels: DataFrame) -> float:
    """Estimate the fraction of rows that would be labelled 0 by regressing labels on strength."""
    labelled = scored.join(_unanimous_labels(labels), "doc_id", "left")
    strengths, counts, trials, successes = _strength_histogram(
        labelled, F.count("*"), F.count("is_good"), F.count_if("is_good")
    )
    if not 0 < successes.sum() < trials.sum():
        return 0.0
    inputs = np.column_stack([strengths - strengths.mean(), np.ones(len(strengths))])
    low_quality_probs = _sigmoid(
        -inputs @ _logistic_fit(inputs, successes, trials, penalty=1e-3)
    )
    return float(np.clip(counts @ low_quality_probs / counts.sum(), 0, 1))


def _strength_histogram(scored: DataFrame, *agg_exprs: Column) -> list[np.ndarray]:
    table = (
        scored.groupBy("strength")
        .agg(*agg_exprs)
        .toArrow()
        .drop_null()
        .sort_by("strength")
    )
    return [column.to_numpy() for column in table.columns]


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    pass_mark: float = 0.5,
    max_pairs: int = MAX_PAIRS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score all documents and mark the lowest ranked as rejected.

    ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1. Other values, nulls, conflicting labels
    and labels for unknown documents are ignored. ``reject_share`` is the corpus quantile used as
    the threshold, and defaults to the low-quality fraction estimated from the labels. ``score`` is
    the sigmoid of the strength, shifted so that the threshold maps to ``pass_mark``.

    Returns ``doc_id``, ``strength``, ``score`` and ``accepted`` for every input row, regardless of
    its id, so empty input gives empty output. Texts are never truncated, identical texts get the
    same score, and null is treated as empty. Unless both classes are labelled, all documents tie
    and are accepted by default. Other columns are not read.
    """
    classified = _classify(
        docs, labels, reject_share, pass_mark, max_pairs, id_col, text_col
    )
    return classified.select("doc_id", "strength", "score", "accepted")


def drop_low_quality_documents(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``classify_quality`` accepts, with all their columns."""
    classified = _classify(docs, labels, reject_share, 0.5, max_pairs, id_col, text_col)
    rejected = classified.filter("NOT accepted").select("identity").distinct()
    return join_on_identity(docs, rejected, id_col, text_col, "left_anti")


def _classify(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None,
    pass_mark: float,
    max_pairs: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    doc_ids = docs.select(F.col(id_col).alias("doc_id"))
    labels = store(
        labels.select("doc_id", "quality").join(doc_ids, "doc_id", "left_semi")
    )
    preferences = preferences_from_labels(labels, max_pairs)
    ranker = fit_ranker(docs, preferences, max_pairs, id_col=id_col, text_col=text_col)
    texts = docs.select(identity(id_col, text_col), F.col(text_col).alias("text"))
    scored = store(
        ranker.with_strength(texts).select("identity", "identity.doc_id", "strength")
    )
    if reject_share is None:
        reject_share = estimate_low_quality_share(scored, labels)
    margin = F.col("strength") - strength_quantile(scored, reject_share)
    score = 1 / (1 + F.exp(-margin - math.log(pass_mark / (1 - pass_mark))))
    return scored.withColumns({"score": score, "accepted": margin > 0})
