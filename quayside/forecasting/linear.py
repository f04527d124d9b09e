"""Helpers for fitting MLlib linear models and evaluating their predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_score(
    estimator: Estimator, df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a linear or logistic regression on SQL ``features`` and return its linear predictor.

    The result is a column expression, so scoring needs no feature vectors. It is 0 for empty input.
    """
    if df.isEmpty():
        return F.lit(0.0)
    feature_array = F.expr(
        f"array({', '.join(f'double({feature})' for feature in features)})"
    )
    model = estimator.fit(
        df.withColumns(
            {
                "features": array_to_vector(feature_array),
                "label": F.expr(f"double({label})"),
            }
        )
    )
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    weighted_sum = " + ".join(
        f"{weight!r}D * double({feature})" for weight, feature in terms
    )
    return F.expr(weighted_sum) + model.intercept


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to the range ``[-limit, limit]``."""
    return F.greatest(F.lit(-limit), F.least(F.lit(limit), value))


def mean_absolute_errors(actual: str, baseline: str, predicted: str) -> list[Column]:
    """Return aggregate expressions for the evaluated row count, baseline MAE and model MAE."""
    return [
        F.count(actual).alias("test_rows"),
        F.expr(f"avg(abs(double({actual}) - {baseline})) AS baseline_mae"),
        F.expr(f"avg(abs(double({actual}) - {predicted})) AS model_mae"),
    ]
