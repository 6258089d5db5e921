"""Dates stored as text.

A date is valid only when the trimmed text parses under the format and prints
back to the same text, so ``'2008-4-18'`` is not ``yyyy-MM-dd`` and
``'2015-02-30'`` is not a date at all. Invalid text becomes NULL instead of
failing the job; count the losses with the null profile before and after.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, fmt: str = ISO_DATE) -> Column:
    """The date written in ``c`` (trimmed) under ``fmt``, or NULL if it is not one."""
    t = F.trim(_col(c))
    parsed = F.try_to_date(t, fmt)
    return F.when(F.date_format(parsed, fmt) == t, parsed)


def year_of(c: Column | str, fmt: str = ISO_DATE) -> Column:
    """Calendar year of a text date as a 64-bit integer, NULL when the text is not a date."""
    return F.year(parse_date(c, fmt)).cast("bigint")
