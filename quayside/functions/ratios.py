"""Integer ratios with exact rounding.

A published KPI must not depend on floating-point error: 201/200 is 1.005 and rounds to 1.01, but
the nearest double is just below 1.005. Measures are therefore stored as integer totals and
divided once, using integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def widen_to_decimal(expr: str) -> str:
    """Return SQL that casts an integer to ``DECIMAL(38, 0)`` to avoid 64-bit overflow in products."""
    return f"CAST({expr} AS DECIMAL(38, 0))"


def rounded_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Return the ratio as a double, rounded half away from zero to ``places`` decimal places.

    Both operands are integer SQL expressions. The result is null if either is null or the
    denominator is 0. Uses the identity ``round(x) = trunc(2x) - trunc(x)``, valid for either sign.
    """
    scale = 10**places
    divisor = f"nullif({denominator}, 0)"
    trunc_2x = f"(({numerator}) * {2 * scale}L) DIV {divisor}"
    trunc_x = f"(({numerator}) * {scale}L) DIV {divisor}"
    return F.expr(f"({trunc_2x} - {trunc_x}) / {scale}")


def precise_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio of integers to 18 decimal places, for use in ``rounded_sum``."""
    return f"try_divide(CAST({numerator} AS DECIMAL(20, 0)), {widen_to_decimal(denominator)})"


def rounded_sum(terms: list[str], places: int) -> Column:
    """Sum ``precise_ratio`` terms to a double, rounded half away from zero to ``places`` decimals.

    Rounding to 12 places first restores exact ties lost to repeating decimals, as in 1/3 + 1/6.
    """
    total = " + ".join(f"({term})" for term in terms)
    return F.expr(f"CAST(round(round({total}, 12), {places}) AS DOUBLE)")
