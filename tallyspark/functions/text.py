"""Names as written by different hands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_name(c: Column | str) -> Column:
    """A name in the form in which names are compared: without surrounding spaces, in lower case. NULL stays NULL."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
