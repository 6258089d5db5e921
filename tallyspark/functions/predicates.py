"""Comparisons with the NULL behaviour of a data frame library rather than of SQL.

SQL comparisons with NULL yield NULL, which a filter treats as false and a
grouping treats as a third value. Analyses written against in-memory frames
expect two-valued answers instead; these expressions give them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def differs_keep_null(c: Column | str, value) -> Column:
    """``c != value`` that is true for a NULL ``c``, so missing values pass the filter.

    Written as a negated null-safe equality, which Parquet still receives as a
    pushed-down filter.
    """
    return ~_col(c).eqNullSafe(F.lit(value))


def equals_or_false(a: Column | str, b: Column | str) -> Column:
    """``a == b`` that is false, never NULL, when either side is missing.

    Two NULLs are not equal here, unlike ``eqNullSafe``.
    """
    return F.coalesce(_col(a) == _col(b), F.lit(False))
