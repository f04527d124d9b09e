"""Default reporting period for jobs.

Jobs never read the system clock directly, so reruns on the same data are deterministic.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Horizon(NamedTuple):
    """A range of business dates from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    def contains(self, column: str) -> Column:
        return F.expr(
            f"{column} BETWEEN DATE '{self.start}' AND DATE '{self.last_day}'"
        )

    def may_contain(self, raw_column: str) -> Column:
        """Return the ``contains`` filter for a raw string column, allowing predicate pushdown.

        This relies on valid date strings sorting in chronological order.
        """
        return F.col(raw_column).between(
            self.start.isoformat(), self.last_day.isoformat()
        )


HORIZON = Horizon(date(2025, 1, 1), date(2025, 6, 30))

# Fixed timestamps for the period's freshness checks and for ingesting the feeds that follow it.
CHECK_CLOCK = datetime(2025, 6, 30, 12, tzinfo=UTC)
LOAD_CLOCK = datetime(2025, 7, 3, 12, tzinfo=UTC)
NIGHTLY_CLOCKS = tuple(datetime(2025, 7, day, 12, tzinfo=UTC) for day in (1, 2, 3, 6))

# Models are trained on dates before the cutoff and evaluated on dates on or after it.
ORDER_MODEL_CUTOFF = date(2025, 5, 1)
DEMAND_MODEL_CUTOFF = date(2025, 6, 2)
BACKTEST_MONTHS = (date(2025, 4, 1), date(2025, 5, 1), date(2025, 6, 1))
