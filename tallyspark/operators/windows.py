"""Running and trailing measures over one series per key.

Each series is ordered by a date and lives in one task. For daily data that
is bounded by the calendar (a location has at most one row per day and
revision), not by the table, so it holds at any table size.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def _day(date_col: str) -> Column:
    return F.unix_date(F.col(date_col))


def running_total(values: Column, partition: str, date_col: str) -> Column:
    """Sum of ``values`` from the start of the series up to and including this date.

    The frame is a RANGE frame, the SQL default for ``ORDER BY``: rows sharing
    a date share one total. NULL until the first non-NULL value, then NULLs
    carry the previous total.
    """
    w = (
        Window.partitionBy(partition)
        .orderBy(_day(date_col))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(values).over(w)


def trailing_days(partition: str, date_col: str, days: int):
    """Window over the ``days`` calendar days ending at this row's date.

    Calendar days, not rows: a missing date shrinks the window instead of
    stretching it back.
    """
    return Window.partitionBy(partition).orderBy(_day(date_col)).rangeBetween(-(days - 1), 0)


def previous_max(values: Column, partition: str, date_col: str) -> Column:
    """Largest non-NULL value of the series on strictly earlier dates."""
    w = Window.partitionBy(partition).orderBy(_day(date_col)).rangeBetween(Window.unboundedPreceding, -1)
    return F.max(values).over(w)
