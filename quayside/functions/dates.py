"""Date and time expressions and window specs that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = f"unix_micros({timestamp})"
    return F.expr(f"timestamp_micros({micros} - pmod({micros}, {MICROS_PER_HOUR}))")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def daily_window(by: str | list[str], day: str) -> WindowSpec:
    """Return a window partitioned on ``by`` and ordered by ``day``.

    The input should have at most one row per key and day. Partition size is then bounded by the
    date range, even for hot keys.
    """
    return Window.partitionBy(by).orderBy(day)


def trailing_sum(term: str, by: str, day: str, days: int, lag: int = 0) -> Column:
    """Return the rolling sum of ``term`` over ``days`` days, ending ``lag`` days before each row.

    ``term`` must be an exact numeric SQL expression; nulls count as 0. Spark recomputes a sliding
    frame for every row, so this subtracts two running totals instead, which makes the cost
    independent of the window length.
    """

    def running_total_sql(days_back: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {days_back} PRECEDING"
        return (
            f"coalesce(sum({term}) OVER (PARTITION BY {by} ORDER BY {day} {frame}), 0)"
        )

    return F.expr(f"{running_total_sql(lag)} - {running_total_sql(lag + days)}")


def days_so_far(by: str | list[str], day: str) -> WindowSpec:
    """Return a cumulative window from the start of a daily series through the current row."""
    return daily_window(by, day).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
